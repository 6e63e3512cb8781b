"""Keyed upserts of the raw price and macro tables.

Parquet has no ``MERGE``; an upsert here is a pure function from (stored rows, incoming
rows) to the new table, computed with one shuffle on the key. Arrival order is data:
every price row carries one sequence number, and each merged column is the value at the
largest or smallest number of its key. All columns of one side therefore come from a single
row, identical copies are harmless (same number, same values) and the merge is associative, so applying batches one
at a time (see ``tidemark.streaming``) gives the same table as one merge of everything.

Numbers, dates and times fit a hash aggregate, so Spark combines map-side without sorting: a hot
key (an intraday crypto pair polled by every worker) collapses to one partial row per
map task instead of being shipped whole to one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.columns import bar_date, nan_to_null
from tidemark.sources.months import MonthTable

PRICE_KEY = ["date", "ticker"]
MACRO_KEY = ["date", "series_id"]

# Columns the price upsert overwrites on conflict (the last arriving row wins) ...
PRICE_UPDATED_COLUMNS = ["open", "high", "low", "close", "volume", "extracted_at"]
# ... and the ones it keeps from the first arriving row.
PRICE_INSERT_ONLY_COLUMNS = ["dividends", "stock_splits"]
RAW_PRICE_COLUMNS = [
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
RAW_MACRO_COLUMNS = ["date", "series_id", "metric_name", "value", "extracted_at"]

#: Merged rows that kept their arrival numbers, so that they can be merged again.
PRICE_STATE = (
    "date date, ticker string, open double, high double, low double, close double, volume long, dividends double, "
    "stock_splits double, extracted_at timestamp_ntz, last_seq long, first_seq long"
)
MACRO_STATE = (
    "date date, series_id string, metric_name string, value double, extracted_at timestamp_ntz, "
    "seq struct<batch:bigint,position:bigint>"
)

_DOUBLE_PRICE_COLUMNS = ["open", "high", "low", "close"]

#: Rows a landed file can hold so that its number and a row's position fit one long.
ROWS_PER_FILE = 1 << 22
#: Arrival number of stored rows, before that of every landed one.
STORED_FIRST = -(1 << 63)


def _landed_sequence() -> F.Column:
    """Arrival number of a landed row: by file, then by position. A number that does not fit fails the job."""
    position = F.col("row_no").cast("long")
    fits = position.between(0, ROWS_PER_FILE - 1) & F.col("batch_id").between(-(1 << 40), (1 << 40) - 1)
    return F.when(fits, F.col("batch_id") * ROWS_PER_FILE + position).otherwise(
        F.raise_error(F.concat(F.lit("landed file or row number out of range: "), F.concat_ws(", ", "batch_id", "row_no"))).cast("long")
    )


def stored_price_events(stored: DataFrame) -> DataFrame:
    """Rows of the stored raw table as merge events that precede every landed row.

    A stored row keeps its own dividends and splits, null included.
    """
    return stored.select(
        "date",
        "ticker",
        F.lit(STORED_FIRST).alias("seq"),
        *[nan_to_null(c).alias(c) for c in _DOUBLE_PRICE_COLUMNS],
        "volume",
        nan_to_null("dividends").alias("dividends"),
        nan_to_null("stock_splits").alias("stock_splits"),
        "extracted_at",
    )


def landed_price_events(bars: DataFrame) -> DataFrame:
    """Landed vendor bars as merge events, ordered by ``(batch_id, row_no)``.

    The bar date is the first ten characters of ``bar_time``; the ticker is kept exactly
    as landed. A landed row that inserts a key supplies 0 for missing dividends/splits.
    """
    return bars.select(
        bar_date("bar_time").alias("date"),
        "ticker",
        _landed_sequence().alias("seq"),
        *[nan_to_null(c).alias(c) for c in _DOUBLE_PRICE_COLUMNS],
        "volume",
        F.coalesce(nan_to_null("dividends"), F.lit(0.0)).alias("dividends"),
        F.coalesce(nan_to_null("stock_splits"), F.lit(0.0)).alias("stock_splits"),
        "extracted_at",
    )


def merge_price_events(events: DataFrame, keep_sequence: bool = False) -> DataFrame:
    """Fold price events into one row per ``(date, ticker)``.

    Rows with a null key are rejected. An event may carry boolean ``updates`` and
    ``inserts`` flags saying which half of it is a candidate (state rows from
    ``price_state_events`` do); without them every event is a candidate for both. With
    ``keep_sequence`` the result also carries ``last_seq`` and ``first_seq`` so that it
    can be merged again incrementally.
    """
    if "updates" in events.columns:
        last, first = F.when(F.col("updates"), F.col("seq")), F.when(F.col("inserts"), F.col("seq"))
    else:
        last = first = F.col("seq")
    merged = (
        events.where(F.col("date").isNotNull() & F.col("ticker").isNotNull())
        .groupBy(*PRICE_KEY)
        .agg(
            *[F.max_by(c, last).alias(c) for c in PRICE_UPDATED_COLUMNS],
            *[F.min_by(c, first).alias(c) for c in PRICE_INSERT_ONLY_COLUMNS],
            F.max(last).alias("last_seq"),
            F.min(first).alias("first_seq"),
        )
    )
    return merged.select(*RAW_PRICE_COLUMNS, *(["last_seq", "first_seq"] if keep_sequence else []))


def with_roles(events: DataFrame) -> DataFrame:
    """Mark plain events as candidates for both halves of the merge."""
    return events.withColumn("updates", F.lit(True)).withColumn("inserts", F.lit(True))


def price_state_events(state: DataFrame) -> DataFrame:
    """A merged table that kept its sequences, as events for a further merge.

    Each key yields two events: its last writer (a candidate for the updated columns
    only) and its first writer (for the insert-only columns only).
    """
    last = state.select(
        "date",
        "ticker",
        F.col("last_seq").alias("seq"),
        *_DOUBLE_PRICE_COLUMNS,
        "volume",
        F.lit(None).cast("double").alias("dividends"),
        F.lit(None).cast("double").alias("stock_splits"),
        "extracted_at",
        F.lit(True).alias("updates"),
        F.lit(False).alias("inserts"),
    )
    first = state.select(
        "date",
        "ticker",
        F.col("first_seq").alias("seq"),
        *[F.lit(None).cast("double").alias(c) for c in _DOUBLE_PRICE_COLUMNS],
        F.lit(None).cast("long").alias("volume"),
        "dividends",
        "stock_splits",
        F.lit(None).cast("timestamp_ntz").alias("extracted_at"),
        F.lit(False).alias("updates"),
        F.lit(True).alias("inserts"),
    )
    return last.unionByName(first)


def upsert_prices(stored: DataFrame, landed_bars: DataFrame) -> DataFrame:
    """The raw price table after applying landed vendor bars to the stored table.

    On a ``(date, ticker)`` conflict the last arriving row supplies open, high, low,
    close, volume and extracted_at (nulls included); dividends and stock_splits stay as
    the first arriving row gave them. ``extracted_at`` never decides the order.
    """
    events = stored_price_events(stored).unionByName(landed_price_events(landed_bars))
    return merge_price_events(events)


def macro_events(observations: DataFrame) -> DataFrame:
    """Accepted macro observations as merge events ordered by ``(fetch_id, position)``."""
    return observations.select(
        "date",
        "series_id",
        F.struct(F.col("fetch_id").alias("batch"), F.col("position").cast("long").alias("position")).alias("seq"),
        "metric_name",
        "value",
        "extracted_at",
    )


def merge_macro_events(events: DataFrame, keep_sequence: bool = False) -> DataFrame:
    """One row per ``(date, series_id)``; the last arriving observation supplies every column."""
    merged = (
        events.where(F.col("date").isNotNull() & F.col("series_id").isNotNull())
        .groupBy(*MACRO_KEY)
        .agg(F.max(F.struct("seq", "metric_name", "value", "extracted_at")).alias("last"))
    )
    cols = [
        "date",
        "series_id",
        F.col("last.metric_name").alias("metric_name"),
        F.col("last.value").alias("value"),
        F.col("last.extracted_at").alias("extracted_at"),
    ]
    if keep_sequence:
        cols.append(F.col("last.seq").alias("seq"))
    return merged.select(*cols)


def upsert_macro(observations: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The raw macro table after applying accepted observations (last write wins).

    ``stored`` is an optional earlier raw macro table; its rows precede every fetch.
    """
    events = macro_events(observations)
    if stored is not None:
        stored_events = stored.select(
            "date",
            "series_id",
            F.struct(F.lit(-1).cast("long").alias("batch"), F.lit(0).cast("long").alias("position")).alias("seq"),
            "metric_name",
            "value",
            "extracted_at",
        )
        events = stored_events.unionByName(events)
    return merge_macro_events(events)


# -- Tables kept by month ---------------------------------------------------------------


def price_months(spark: SparkSession, path: str) -> MonthTable:
    """The raw price table kept by month at ``path``. Its rows carry their arrival numbers."""
    return MonthTable(spark, path, StructType.fromDDL(PRICE_STATE))


def macro_months(spark: SparkSession, path: str) -> MonthTable:
    """The raw macro table kept by month at ``path``. Its rows carry their arrival numbers."""
    return MonthTable(spark, path, StructType.fromDDL(MACRO_STATE))


def upsert_price_months(table: MonthTable, events: DataFrame) -> list[str]:
    """Apply price events (``stored_price_events``, ``landed_price_events``) to the months they fall into.

    Rows keep their arrival numbers, so events may come in any order and repeatedly: the table
    always equals one upsert of everything applied so far. Returns the months that were written.
    """
    merge = lambda rows, new: merge_price_events(price_state_events(rows).unionByName(with_roles(new)), keep_sequence=True)
    return table.update(events, merge)


def upsert_macro_months(table: MonthTable, observations: DataFrame) -> list[str]:
    """Apply accepted macro observations to the months they fall into, as ``upsert_price_months`` does."""
    merge = lambda rows, new: merge_macro_events(rows.unionByName(new), keep_sequence=True)
    return table.update(macro_events(observations), merge)
