"""Daily returns from staged prices.

The return is simple (close over previous close minus one). Each output is rounded
from the exact decimal ratio; the percentage is never derived from the rounded
fraction. The previous close is that of the previous staged row of the ticker,
whatever the calendar gap, so bars dropped by staging are skipped.

The window is partitioned by ticker. After the upsert a ticker has at most one raw row
per date (two or three only where raw spellings collide), so a partition is bounded by
the calendar span, not by the volume of landed data: more data means more tickers,
hence more, not larger, partitions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import RETURN_DECIMAL, RETURN_PCT_DECIMAL

# Rows of a ticker are ordered by date; close and extracted_at break the ties that
# appear when two raw spellings of a ticker collide after normalization.
RETURN_ORDER = ["date", "close", "extracted_at"]

RETURN_COLUMNS = [
    "date",
    "ticker",
    "close",
    "prev_close",
    "daily_return",
    "daily_return_pct",
    "volume",
    "extracted_at",
]


def ticker_window():
    """The per-ticker ordering shared by returns and the rolling marts."""
    return Window.partitionBy("ticker").orderBy(*RETURN_ORDER)


def with_previous_close(prices: DataFrame, order_window=None) -> DataFrame:
    """Adds ``prev_close``: the close of the previous row of the same ticker."""
    w = order_window if order_window is not None else ticker_window()
    return prices.withColumn("prev_close", F.lag("close").over(w))


def daily_returns(stg_prices: DataFrame) -> DataFrame:
    """``stg_prices`` → ``fct_daily_returns``.

    ``daily_return`` is rounded half up to 8 places and ``daily_return_pct`` to 4, both
    from the exact ratio. A ticker's first row is dropped; a zero previous close keeps
    the row with null returns.
    """
    with_prev = with_previous_close(stg_prices)
    ratio = F.try_divide(F.col("close") - F.col("prev_close"), F.col("prev_close"))
    return with_prev.where(F.col("prev_close").isNotNull()).select(
        "date",
        "ticker",
        "close",
        "prev_close",
        F.round(ratio, 8).cast(RETURN_DECIMAL).alias("daily_return"),
        F.round(ratio * 100, 4).cast(RETURN_PCT_DECIMAL).alias("daily_return_pct"),
        "volume",
        "extracted_at",
    )
