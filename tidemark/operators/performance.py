"""Monthly performance of each ticker: return and decline from its highest close."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import RETURN_PCT_DECIMAL


def monthly_performance(stg_prices: DataFrame) -> DataFrame:
    """``stg_prices`` → one row per ticker and calendar month that has rows.

    ``return_pct`` compares the month's last close with that of the latest earlier month;
    ``drawdown_pct`` compares it with the highest close up to the month's end. Both are rounded
    from the exact ratio and null when it has no or a zero divisor. Where spellings of a ticker
    collide on a date, the day's highest close is its last.
    """
    days = stg_prices.groupBy("ticker", "date").agg(F.max("close").alias("close"))
    months = days.groupBy("ticker", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("trading_days"), F.max_by("close", "date").alias("close"), F.max("close").alias("high")
    )
    by_month = Window.partitionBy("ticker").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    framed = months.withColumn("prev_close", F.lag("close").over(by_month)).withColumn("peak", F.max("high").over(so_far))

    def change(since: str) -> F.Column:
        ratio = F.try_divide(F.col("close") - F.col(since), F.col(since))
        return F.round(ratio * 100, 4).cast(RETURN_PCT_DECIMAL)

    return framed.select(
        "month", "ticker", "trading_days", "close", "prev_close", change("prev_close").alias("return_pct"), change("peak").alias("drawdown_pct")
    )
