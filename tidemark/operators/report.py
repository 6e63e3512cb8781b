"""Operations report: what each daily run landed, rejected and missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.completeness import expected_tickers
from tidemark.operators.gate import gate_aggregates

COUNTS = ["price_files", "rejected_price_files", "missing_tickers", "macro_fetches", "rejected_macro_fetches"]


def run_report(bars: DataFrame, watchlist: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row per run date of landed price files or macro fetches.

    ``fetches`` are distinct macro fetches with their verdict. The price load of a date is good
    when no file is rejected and no expected ticker is missing, as one bad ticker fails it; the
    macro load is good when any fetch is accepted.
    """
    files = bars.groupBy("ingest_date", "batch_id").agg(*gate_aggregates())
    prices = files.groupBy(F.col("ingest_date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("price_files"), F.count("reason").alias("rejected_price_files")
    )
    macro = fetches.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("macro_fetches"), F.count_if(~F.col("accepted")).alias("rejected_macro_fetches")
    )
    runs = prices.join(macro, "run_date", "full_outer")
    landed = bars.select("ingest_date", "ticker").distinct()
    days = landed.select("ingest_date").union(fetches.select("run_date")).distinct()
    missing = (
        expected_tickers(watchlist, days)
        .join(landed, ["ingest_date", "ticker"], "left_anti")
        .groupBy(F.col("ingest_date").alias("run_date"))
        .agg(F.count(F.lit(1)).alias("missing_tickers"))
    )
    report = runs.join(missing, "run_date", "left").select("run_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS])
    return report.select(
        "*",
        ((F.col("rejected_price_files") == 0) & (F.col("missing_tickers") == 0)).alias("prices_ok"),
        (F.col("macro_fetches") > F.col("rejected_macro_fetches")).alias("macro_ok"),
    )
