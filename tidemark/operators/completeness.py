"""Load completeness: watch-list tickers that landed no file on a run date.

The expected set is built without a non-equi join: each watch-list entry is expanded
into the days of its listing window that fall inside the landing span (``sequence`` +
``explode``), then equi-joined to the run dates. That grid is as large as the number
of files the run should have landed, and both joins against it are on equality keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expected_tickers(watchlist: DataFrame, run_dates: DataFrame) -> DataFrame:
    """``(ingest_date, ticker)`` for every active ticker listed on each run date."""
    span = run_dates.agg(F.min("ingest_date").alias("lo"), F.max("ingest_date").alias("hi")).first()
    if span["lo"] is None:
        return run_dates.select("ingest_date", F.lit(None).cast("string").alias("ticker")).where(F.lit(False))
    lo, hi = F.lit(span["lo"]).cast("date"), F.lit(span["hi"]).cast("date")
    start = F.greatest(F.col("listed_on"), lo)
    stop = F.least(F.coalesce(F.col("delisted_on"), hi), hi)
    days = watchlist.where(F.col("active") & F.col("listed_on").isNotNull()).select(
        "ticker",
        F.explode(
            F.when(start <= stop, F.sequence(start, stop, F.expr("interval 1 day"))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("ingest_date"),
    )
    return days.join(run_dates, "ingest_date").select("ingest_date", "ticker")


def load_completeness(vendor_bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Expected ``(ingest_date, ticker)`` pairs with no landed file; empty when complete.

    The ticker must match exactly (case and spaces matter).
    """
    landed = vendor_bars.select("ingest_date", "ticker").distinct()
    run_dates = landed.select("ingest_date").distinct()
    expected = expected_tickers(watchlist, run_dates)
    return expected.join(landed, ["ingest_date", "ticker"], "left_anti")
