"""One continuous close per ticker, on one basis for splits and dividends.

Vendors adjust a delivery's closes for the splits and dividends known when it is made. A table
that keeps the latest delivery of each date therefore mixes bases: after a 2:1 split, dates
delivered only before it still show the doubled price, and the step between the two looks like
a fall by half. The step is measured right inside a delivery that holds both dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import bar_date, nan_to_null, normalize_ticker

STORED = -1  # the delivery number of the stored table, before all landed files


def _deliveries(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """Every row of every delivery: ticker, date, delivery, its run date, close, and whether it marks an event."""
    event = (F.coalesce(nan_to_null("dividends"), F.lit(0.0)) != 0) | (F.coalesce(nan_to_null("stock_splits"), F.lit(0.0)) != 0)
    close = F.when(nan_to_null("close").between(0, 1.7976931348623157e308) & (F.col("close") != 0), F.col("close"))
    shared = [normalize_ticker("ticker").alias("ticker"), close.alias("close"), event.alias("event")]
    first = stored.select(
        "date", *shared, F.lit(STORED).cast("long").alias("batch_id"), close.alias("order"), F.lit(None).cast("date").alias("ingest_date")
    )
    landed = bars.select(bar_date("bar_time").alias("date"), *shared, "batch_id", F.col("row_no").cast("double").alias("order"), "ingest_date")
    return first.unionByName(landed).where(F.col("date").isNotNull() & F.col("ticker").isNotNull())


def adjusted_prices(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """``(date, ticker, close, adjusted_close)`` over the stored table and all landed files.

    ``close`` is the latest delivery's; only finite closes above zero count. ``adjusted_close``
    equals it on a ticker's last date and keeps the ratio of neighbouring closes going back. The
    exception is a pair of neighbours between whose deliveries a dividend or split took effect:
    their ratio comes from the latest delivery holding both dates, if there is one.

    Rows collapse to one for each delivery and date before they are ordered, so an intraday ticker
    weighs no more than others; then a window holds one file or one ticker's calendar.
    """
    rows = _deliveries(stored, bars)
    events = rows.where("event").groupBy("ticker").agg(F.collect_set("date").alias("events"))  # dates of one calendar
    daily = (
        rows.where(F.col("close").isNotNull())
        .groupBy("ticker", "batch_id", "date")
        .agg(F.max_by("close", "order").alias("close"), F.max("ingest_date").alias("ingest_date"))
    )
    in_file = Window.partitionBy("ticker", "batch_id").orderBy("date")
    steps = daily.select("*", F.lead("date").over(in_file).alias("next"), (F.col("close") / F.lead("close").over(in_file)).alias("ratio"))
    # The nearest following date of any delivery is the ticker's next date, if some delivery holds both.
    near = steps.groupBy("ticker", "date", "next").agg(
        F.max("batch_id").alias("last"),
        *[F.max_by(c, "batch_id").alias(c) for c in ("close", "ingest_date", "ratio")],
    )
    dates = near.groupBy("ticker", "date").agg(
        F.max_by("close", "last").alias("close"),
        F.max_by("ingest_date", "last").alias("delivered"),
        F.min("next").alias("near"),
        F.min_by("ratio", "next").alias("ratio"),
    )
    ahead = Window.partitionBy("ticker").orderBy("date")
    pairs = dates.select(
        "*",
        F.lead("date").over(ahead).alias("next"),
        F.lead("close").over(ahead).alias("next_close"),
        F.lead("delivered").over(ahead).alias("next_delivered"),
    ).join(events, "ticker", "left")
    # The stored table was delivered before every event.
    start = F.when(F.col("delivered").isNotNull() & F.col("next_delivered").isNotNull(), F.least("delivered", "next_delivered"))
    end = F.greatest("delivered", "next_delivered")
    restated = F.exists("events", lambda e: (e < end) & (start.isNull() | (e >= start)))
    apart = ~F.col("delivered").eqNullSafe(F.col("next_delivered")) & F.coalesce(restated, F.lit(False)) & (F.col("near") == F.col("next"))
    factor = F.when(apart, F.col("ratio") * F.col("next_close") / F.col("close")).otherwise(F.lit(1.0))
    later = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pairs.withColumn("factor", factor).select(
        "date", "ticker", "close", (F.col("close") * F.product("factor").over(later)).alias("adjusted_close")
    )
