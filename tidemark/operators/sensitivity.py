"""How instruments' monthly returns move with monthly changes of macro series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_MONTHS = 12


def _number(date: str) -> F.Column:
    """Months counted through, so that neighbours differ by one."""
    return F.year(date) * 12 + F.month(date)


def monthly_changes(stg_macro: DataFrame, last_month: int) -> DataFrame:
    """``(series_id, number, change)``: each series' level at the end of a month minus that of the month before.

    The level is the latest value observed by then, whatever its age, up to ``last_month``.
    """
    by_series = Window.partitionBy("series_id").orderBy("number")
    observed = stg_macro.groupBy("series_id", _number("date").alias("number")).agg(F.max_by("value", "date").alias("level"))
    until = F.coalesce(F.lead("number").over(by_series) - 1, F.greatest("number", F.lit(last_month)))
    levels = observed.withColumn("until", until).select("series_id", "level", F.explode(F.sequence("number", "until")).alias("number"))
    return levels.select("series_id", "number", (F.col("level") - F.lag("level").over(by_series)).alias("change"))


def macro_sensitivity(performance: DataFrame, stg_macro: DataFrame, series: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Slope and correlation of each ticker's monthly return against the changes of each of ``series``.

    ``performance`` is that of ``monthly_performance``. A month counts if the ticker also traded in the month
    before and the series had a level in both. Pairs with fewer than ``min_months`` give no row.
    """
    numbered = performance.select("ticker", "return_pct", _number("month").alias("number"))
    before = F.lag("number").over(Window.partitionBy("ticker").orderBy("number"))
    returns = numbered.withColumn("before", before).where((F.col("before") == F.col("number") - 1) & F.col("return_pct").isNotNull())
    last = performance.agg(F.max(_number("month"))).first()[0] or 0
    changes = monthly_changes(stg_macro.join(series.select("series_id").distinct(), "series_id", "left_semi"), last).where(F.col("change").isNotNull())
    x, y = F.col("change").cast("double"), F.col("return_pct").cast("double")
    moments = returns.join(changes, "number").groupBy("ticker", "series_id").agg(
        F.count(F.lit(1)).alias("months"),
        F.covar_samp(x, y).alias("xy"),
        F.when(F.min(x) < F.max(x), F.var_samp(x)).alias("xx"),
        F.when(F.min(y) < F.max(y), F.var_samp(y)).alias("yy"),
    )
    return moments.where(F.col("months") >= min_months).select(
        "ticker",
        "series_id",
        "months",
        (F.col("xy") / F.col("xx")).alias("slope"),
        F.round(F.col("xy") / (F.sqrt("xx") * F.sqrt("yy")), 4).alias("correlation"),
    )
