"""Whether a table fits the column sizes declared for it, before a load or a cast fails on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longest texts, in characters.
PRICE_LENGTHS = {"ticker": 20}
MACRO_LENGTHS = {"series_id": 20, "metric_name": 100}
#: The smallest number that a decimal with 18 digits, 6 of them behind the point, cannot hold.
TOO_LARGE = 1e12


def column_limits(name: str, table: DataFrame, lengths: dict[str, int], numbers: list[str]) -> DataFrame:
    """One row for each check: texts that are ``too_long``, numbers that are ``out_of_range``.

    Nulls never violate and an empty table passes. All checks are counted in one pass.
    """
    long = {("too_long", c): F.char_length(c) > n for c, n in lengths.items()}
    large = {("out_of_range", c): F.abs(c) >= TOO_LARGE for c in numbers}
    checks = {**long, **large}
    counts = table.agg(F.count(F.lit(1)).alias("row_count"), *[F.count_if(wrong).alias(f"wrong_{i}") for i, wrong in enumerate(checks.values())])
    rows = [
        F.struct(F.lit(check).alias("check"), F.lit(column).alias("column"), F.col(f"wrong_{i}").alias("unexpected_count"))
        for i, (check, column) in enumerate(checks)
    ]
    found = counts.select("row_count", F.explode(F.array(*rows)).alias("found"))
    return found.select(
        F.lit(name).alias("table_name"), "found.check", "found.column", "row_count", "found.unexpected_count", (F.col("found.unexpected_count") == 0).alias("success")
    )
