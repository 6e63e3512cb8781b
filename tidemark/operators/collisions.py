"""Raw ticker spellings that collide after staging normalization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import normalize_ticker


def ticker_key_collisions(raw_prices: DataFrame) -> DataFrame:
    """One row per ``(date, normalized ticker)`` shared by two or more raw rows.

    ``raw_tickers`` lists the distinct raw spellings in binary order. The set is
    collected per (date, ticker) group, which holds at most a handful of spellings.
    """
    grouped = raw_prices.groupBy("date", normalize_ticker("ticker").alias("norm")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.collect_set("ticker").alias("raw_tickers"),
    )
    return grouped.where(F.col("row_count") >= 2).select(
        "date",
        F.col("norm").alias("ticker"),
        F.array_sort("raw_tickers").alias("raw_tickers"),
        F.col("row_count").cast("long").alias("row_count"),
    )
