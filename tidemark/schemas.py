"""Explicit schemas for every input and output table.

Reads always pass one of these, so a file with a drifted or missing column fails or
fills with nulls predictably instead of changing the plan.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE_DECIMAL = DecimalType(18, 6)
RETURN_DECIMAL = DecimalType(28, 8)
RETURN_PCT_DECIMAL = DecimalType(28, 4)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


VENDOR_BARS = _schema(
    ("batch_id", LongType()),
    ("row_no", IntegerType()),
    ("ingest_date", DateType()),
    ("ticker", StringType()),
    ("bar_time", StringType()),
    ("period", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("dividends", DoubleType()),
    ("stock_splits", DoubleType()),
    ("extracted_at", TimestampNTZType()),
)

RAW_PRICES = _schema(
    ("date", DateType()),
    ("ticker", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("dividends", DoubleType()),
    ("stock_splits", DoubleType()),
    ("extracted_at", TimestampNTZType()),
)

# Landed vendor bars: accepted rows of the landing area.
LANDED_PRICES = _schema(
    ("batch_id", LongType()),
    ("row_no", IntegerType()),
    ("ingest_date", DateType()),
    ("date", DateType()),
    ("ticker", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("dividends", DoubleType()),
    ("stock_splits", DoubleType()),
    ("extracted_at", TimestampNTZType()),
)

# The stored raw price table has the raw price layout.
PRICE_STORE = RAW_PRICES

WATCHLIST = _schema(
    ("ticker", StringType()),
    ("asset_class", StringType()),
    ("display_name", StringType()),
    ("currency", StringType()),
    ("utc_offset", StringType()),
    ("listed_on", DateType()),
    ("delisted_on", DateType()),
    ("active", BooleanType()),
    ("added_at", TimestampNTZType()),
)

MACRO_CATALOG = _schema(
    ("series_id", StringType()),
    ("metric_name", StringType()),
    ("frequency", StringType()),
    ("units", StringType()),
    ("overlay_column", StringType()),
)

MACRO_PAYLOADS = _schema(
    ("fetch_id", LongType()),
    ("series_id", StringType()),
    ("run_date", DateType()),
    ("fetched_at", TimestampNTZType()),
    ("observation_start", StringType()),
    ("http_status", IntegerType()),
    ("payload", StringType()),
)

# The part of a macro API response body the jobs read. Other keys are ignored.
MACRO_RESPONSE = StructType(
    [
        StructField(
            "observations",
            ArrayType(
                StructType(
                    [
                        StructField("date", StringType(), True),
                        StructField("value", StringType(), True),
                    ]
                )
            ),
            True,
        )
    ]
)

RAW_MACRO = _schema(
    ("date", DateType()),
    ("series_id", StringType()),
    ("metric_name", StringType()),
    ("value", DoubleType()),
    ("extracted_at", TimestampNTZType()),
)

INPUT_SCHEMAS = {
    "vendor_bars": VENDOR_BARS,
    "price_store": PRICE_STORE,
    "watchlist": WATCHLIST,
    "macro_catalog": MACRO_CATALOG,
    "macro_payloads": MACRO_PAYLOADS,
}
