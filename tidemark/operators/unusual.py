"""Daily moves that are extreme for the ticker itself."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unusual_moves(returns: DataFrame, tail: str = "0.01", months: int = 12, min_returns: int = 30) -> DataFrame:
    """Returns outside the bounds that the ticker's own ``months`` before set, one pair of bounds a month.

    The bounds are order statistics: the smallest earlier return that a share ``tail``, or one less
    ``tail``, of them does not exceed. They never depend on the month they judge or on other tickers.
    Months with fewer than ``min_returns`` earlier returns are not judged.

    A ticker's returns are kept as one list for each month, of at most a month's rows, and a base is
    those lists joined, so bounds are exact and all steps share one shuffle on the ticker.
    """
    known = returns.where(F.col("daily_return").isNotNull())
    number = F.year("date") * 12 + F.month("date")
    by_month = known.groupBy("ticker", number.alias("month")).agg(F.collect_list(F.struct("date", "daily_return")).alias("moves"))
    earlier = Window.partitionBy("ticker").orderBy("month").rangeBetween(-months, -1)
    base = by_month.withColumn("base", F.array_sort(F.flatten(F.collect_list("moves.daily_return").over(earlier))))
    count = F.size("base")
    at = lambda share: F.element_at("base", F.greatest(F.ceil(count * F.lit(share)), F.lit(1)).cast("int"))
    judged = base.where(count >= min_returns).select(
        "ticker", "moves", at(Decimal(tail)).alias("lower_bound"), at(1 - Decimal(tail)).alias("upper_bound"), count.cast("long").alias("base_count")
    )
    moves = judged.select("*", F.explode("moves").alias("move")).select(
        "move.date", "ticker", "move.daily_return", "lower_bound", "upper_bound", "base_count"
    )
    return moves.where((F.col("daily_return") < F.col("lower_bound")) | (F.col("daily_return") > F.col("upper_bound")))
