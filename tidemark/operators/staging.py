"""Staging: typed, filtered views of the raw tables.

Filters run on the raw doubles first and the casts come after, so a close of 1e-7
passes ``close > 0`` and stages as 0.000000. NaN is treated as null, so a NaN close,
high or low drops the bar. The ticker is normalized here; the raw key is not, so two
raw spellings of one ticker may share a staged (date, ticker) and both rows stay
(``check_unique`` reports them).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null, normalize_ticker, price_decimal

STG_PRICE_COLUMNS = [
    "date",
    "ticker",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "dividends",
    "stock_splits",
    "extracted_at",
]
STG_MACRO_COLUMNS = ["date", "series_id", "metric_name", "value", "extracted_at"]


def stage_prices(raw_prices: DataFrame) -> DataFrame:
    """``raw_prices`` → ``stg_prices``: usable bars with decimal(18,6) prices.

    Keeps rows with a date, a ticker, ``close > 0`` and ``high >= low``; a null open or
    volume does not drop a row. Null dividends and splits stage as 0.
    """
    close, high, low = nan_to_null("close"), nan_to_null("high"), nan_to_null("low")
    kept = raw_prices.where(
        F.col("date").isNotNull()
        & F.col("ticker").isNotNull()
        & (close > 0)
        & (high >= low)
    )
    return kept.select(
        "date",
        normalize_ticker("ticker").alias("ticker"),
        price_decimal(nan_to_null("open")).alias("open"),
        price_decimal("high").alias("high"),
        price_decimal("low").alias("low"),
        price_decimal("close").alias("close"),
        "volume",
        price_decimal(F.coalesce(nan_to_null("dividends"), F.lit(0.0))).alias("dividends"),
        price_decimal(F.coalesce(nan_to_null("stock_splits"), F.lit(0.0))).alias("stock_splits"),
        "extracted_at",
    )


def stage_macro(raw_macro: DataFrame) -> DataFrame:
    """``raw_macro`` → ``stg_macro``: rows with date, series and value; value as decimal(18,6).

    Negative values stay; ids are not normalized.
    """
    value = nan_to_null("value")
    kept = raw_macro.where(
        F.col("date").isNotNull() & F.col("series_id").isNotNull() & value.isNotNull()
    )
    return kept.select(
        "date", "series_id", "metric_name", price_decimal("value").alias("value"), "extracted_at"
    )
