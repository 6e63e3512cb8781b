"""Sessions missing from the price history, as ranges to fetch again.

No holiday calendar is needed: a market's sessions are the dates on which at least half of its
listed tickers have a bar. Sessions are numbered, so a gap is a jump between the numbers of a
ticker's neighbouring bars, and no grid of tickers and dates is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import normalize_ticker


def market_sessions(watched: DataFrame, bars: DataFrame) -> DataFrame:
    """``(asset_class, date, session)``: the dates a market traded on, numbered from 0.

    ``watched`` holds one row for each ticker with its market and the dates it is expected from
    and to; ``bars`` the ``(asset_class, date)`` of every expected bar. All windows run over one
    market's calendar.
    """
    count = lambda frame, date, by: frame.groupBy("asset_class", F.col(date).alias("date")).agg(
        F.sum(F.lit(by[0])).alias("listed"), F.sum(F.lit(by[1])).alias("traded")
    )
    steps = count(watched, "start", (1, 0)).unionByName(
        count(watched.withColumn("after", F.date_add("end", 1)), "after", (-1, 0))
    ).unionByName(count(bars, "date", (0, 1)))
    so_far = Window.partitionBy("asset_class").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = steps.groupBy("asset_class", "date").agg(F.sum("listed").alias("listed"), F.sum("traded").alias("traded"))
    days = days.withColumn("expected", F.sum("listed").over(so_far))
    traded = days.where((F.col("traded") > 0) & (2 * F.col("traded") >= F.col("expected")))
    return traded.select("asset_class", "date", (F.row_number().over(Window.partitionBy("asset_class").orderBy("date")) - 1).alias("session"))


def price_gaps(stg_prices: DataFrame, watchlist: DataFrame, as_of) -> DataFrame:
    """Unbroken series of its market's sessions on which a listed ticker has no bar.

    A ticker is expected from ``listed_on`` to ``delisted_on`` or ``as_of``, whichever is earlier,
    both inclusive. Weekends and holidays neither count nor break a series. The calendar of a
    market travels with its tickers as an array of dates.
    """
    end = F.lit(as_of).cast("date")
    watched = watchlist.select(
        "ticker", "asset_class", normalize_ticker("ticker").alias("key"), F.col("listed_on").alias("start"), F.least(F.coalesce("delisted_on", end), end).alias("end")
    ).where(F.col("start") <= F.col("end"))
    bars = (
        stg_prices.select("date", normalize_ticker("ticker").alias("key"))
        .distinct()
        .join(watched, "key")
        .where(F.col("date").between(F.col("start"), F.col("end")))
        .select("ticker", "asset_class", "date")
    )
    sessions = market_sessions(watched, bars)
    calendars = sessions.groupBy("asset_class").agg(F.array_sort(F.collect_list("date")).alias("calendar"))
    # The sessions just outside a ticker's listing stand for its edges.
    before = F.size(F.filter("calendar", lambda d: d < F.col("start"))) - 1
    after = F.size(F.filter("calendar", lambda d: d <= F.col("end")))
    edges = watched.join(calendars, "asset_class").select("ticker", "asset_class", F.explode(F.array(before, after)).alias("session"))
    present = bars.join(sessions, ["asset_class", "date"]).select("ticker", "asset_class", "session")
    in_order = Window.partitionBy("ticker").orderBy("session")
    gaps = edges.unionByName(present).withColumn("next", F.lead("session").over(in_order)).where(F.col("next") - F.col("session") > 1)
    at = lambda session: F.get("calendar", session)
    return gaps.join(calendars, "asset_class").select(
        "ticker",
        "asset_class",
        at(F.col("session") + 1).alias("first_missing"),
        at(F.col("next") - 1).alias("last_missing"),
        (F.col("next") - F.col("session") - 1).cast("long").alias("missing_sessions"),
    )
