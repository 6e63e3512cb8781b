"""For every ticker, the others whose daily returns moved most closely with it.

Every pair is compared, but no pair's rows are ever formed. A ticker's year of returns is one short
array, and tickers are dealt into blocks. Each pair of blocks is one small task in which products of
two matrices give all correlations between them, and only the best peers of each ticker leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tickers in one block: a task holds two blocks' years of returns and a few square matrices.
BLOCK = 1000
PEERS = "ticker string, peer string, correlation double, shared_dates long"


def correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of every row of ``x`` with every row of ``y`` on the columns both have (not NaN), and their number.

    NaN where either row is flat on those columns. Rows are centred first, which keeps the sums small.
    """
    centred = [np.nan_to_num(m - np.nanmean(m, axis=1, keepdims=True)) for m in (x, y)]
    (a, b), (has_a, has_b) = centred, [(~np.isnan(m)).astype(float) for m in (x, y)]
    n = has_a @ has_b.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_a, sum_b = a @ has_b.T, has_a @ b.T
        squares_a, squares_b = (a * a) @ has_b.T, has_a @ (b * b).T
        spread_a, spread_b = squares_a - sum_a**2 / n, squares_b - sum_b**2 / n
        flat = (spread_a <= 1e-12 * squares_a) | (spread_b <= 1e-12 * squares_b)
        found = (a @ b.T - sum_a * sum_b / n) / np.sqrt(spread_a * spread_b)
    return np.where(flat, np.nan, found), n.astype("int64")


def closest_peers(returns: DataFrame, as_of, months: int = 12, peers: int = 5, min_shared: int = 30) -> DataFrame:
    """The ``peers`` tickers with the highest correlation to each ticker over ``months`` up to ``as_of``.

    Dates on which a ticker has several returns are left out for it. A pair needs ``min_shared`` shared
    dates; pairs with a flat leg do not count, so a ticker may have fewer peers or none.
    """
    end = F.lit(as_of).cast("date")
    year = returns.where(F.col("daily_return").isNotNull() & (F.col("date") > F.add_months(end, -months)) & (F.col("date") <= end))
    single = year.groupBy("ticker", "date").agg(F.max("daily_return").cast("double").alias("r"), F.count(F.lit(1)).alias("n")).where("n = 1")
    day = F.date_diff(end, "date")
    series = single.groupBy("ticker").agg(F.collect_list(F.struct(day.alias("day"), "r")).alias("moves")).where(F.size("moves") >= min_shared)
    names = single.agg(F.count_distinct("ticker")).first()[0]
    blocks = -(-names // BLOCK)
    own, other = F.pmod(F.xxhash64("ticker"), F.lit(max(1, blocks))), F.col("other")
    dealt = series.select("ticker", "moves.day", "moves.r", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1)))).alias("other"))
    dealt = dealt.withColumn("low", F.least("own", other)).withColumn("high", F.greatest("own", other))
    days = 31 * months + 1

    def best(group: pd.DataFrame) -> pd.DataFrame:
        def side(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
            table = np.full((len(rows), days), np.nan)
            for i, (at, r) in enumerate(zip(rows["day"], rows["r"])):
                table[i, at] = r
            return rows["ticker"].to_numpy(), table

        low, high = (side(group[group["own"] == group[k].iloc[0]]) for k in ("low", "high"))
        if not len(low[0]) or not len(high[0]):
            return pd.DataFrame(columns=["ticker", "peer", "correlation", "shared_dates"])
        found, shared = correlations(low[1], high[1])
        found[(shared < min_shared) | (low[0][:, None] == high[0])] = np.nan
        ways = [(low[0], high[0], found, shared)]
        if group["low"].iloc[0] != group["high"].iloc[0]:
            ways.append((high[0], low[0], found.T, shared.T))
        parts = []
        for tickers, others, c, n in ways:
            order = np.argsort(-c, axis=1, kind="stable")[:, :peers]  # NaN last
            at = np.arange(len(tickers))[:, None]
            parts.append(
                pd.DataFrame(
                    {"ticker": np.repeat(tickers, order.shape[1]), "peer": others[order].ravel(), "correlation": c[at, order].ravel(), "shared_dates": n[at, order].ravel()}
                )
            )
        return pd.concat(parts).dropna(subset=["correlation"])

    found = dealt.groupBy("low", "high").applyInPandas(best, PEERS)
    place = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer"))
    return found.withColumn("place", place).where(F.col("place") <= peers).select("ticker", "peer", F.round("correlation", 4).alias("correlation"), "shared_dates")
