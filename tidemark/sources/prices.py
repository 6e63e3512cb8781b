"""Price history views over the raw price table: single ticker, many tickers, dividends.

These re-aim a vendor "history" call at the merged raw table. Periods:

* ``Nd``: the last N bars of the ticker dated on or before ``as_of``;
* ``Nmo`` / ``Ny``: dates in ``(as_of - period, as_of]``;
* ``ytd``: January 1 of ``as_of``'s year to ``as_of``;
* ``max``: every bar dated on or before ``as_of``.

A ticker is accepted or dropped whole: it must have at least one selected bar, none
with high < low and none with close <= 0 (nulls never fail).
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.gate import bar_violations, gate_aggregates
from tidemark.operators.merge import RAW_PRICE_COLUMNS

# Periods the history views accept.
ALLOWED_PERIODS = ["1d", "5d", "1mo", "3mo", "6mo", "1y", "2y", "5y", "10y", "ytd", "max"]
DEFAULT_PERIOD = "1mo"
EMPTY = "empty"


class PriceHistoryError(ValueError):
    """A requested history is empty or fails the bar gate."""


def _parse_period(period: str) -> tuple[str, int]:
    if period not in ALLOWED_PERIODS:
        raise ValueError(f"period must be one of {', '.join(ALLOWED_PERIODS)}; got {period!r}")
    if period in ("ytd", "max"):
        return period, 0
    n, unit = re.fullmatch(r"(\d+)(d|mo|y)", period).groups()
    return unit, int(n)


def _date_bounds(as_of: Column, unit: str, n: int) -> Column:
    date = F.col("date")
    upper = date <= as_of
    if unit == "mo":
        return upper & (date > F.add_months(as_of, -n))
    if unit == "y":
        return upper & (date > F.add_months(as_of, -12 * n))
    if unit == "ytd":
        return upper & (date >= F.trunc(as_of, "year"))
    return upper


def select_period(raw_prices: DataFrame, period: str, as_of: dt.date | str) -> DataFrame:
    """Raw bars of every ticker that fall in ``period`` ending at ``as_of``."""
    unit, n = _parse_period(period)
    as_of_col = F.lit(as_of).cast("date")
    in_range = raw_prices.where(_date_bounds(as_of_col, unit, n))
    if unit != "d":
        return in_range
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    return in_range.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def price_history(
    raw_prices: DataFrame, ticker: str, period: str = DEFAULT_PERIOD, as_of: dt.date | str | None = None
) -> DataFrame:
    """Bars of one ticker (exact match) for a trailing period; raises when empty or invalid."""
    if as_of is None:
        raise ValueError("as_of is required")
    rows = select_period(raw_prices.where(F.col("ticker") == ticker), period, as_of)
    verdict = rows.agg(F.count(F.lit(1)).alias("n"), *gate_aggregates()).first()
    if verdict["n"] == 0:
        raise PriceHistoryError(f"no bars for {ticker!r} in period {period} ending {as_of}")
    if verdict["reason"] is not None:
        raise PriceHistoryError(f"bars of {ticker!r} fail the OHLCV gate: {verdict['reason']}")
    return rows.select(*RAW_PRICE_COLUMNS)


def _bulk_selection(raw_prices: DataFrame, tickers: DataFrame, period: str, as_of) -> DataFrame:
    wanted = (tickers.select("ticker").distinct())
    rows = select_period(raw_prices.join(wanted, "ticker", "left_semi"), period, as_of)
    # The verdict is a window over the ticker partitioning the period selection already
    # uses, so no second shuffle is needed to attach it.
    w = Window.partitionBy("ticker")
    flags = [F.max(test.cast("int")).over(w).alias(f"_{name}") for name, test in bar_violations()]
    return rows.select(*RAW_PRICE_COLUMNS, *flags)


def price_history_bulk(
    raw_prices: DataFrame,
    tickers: DataFrame,
    period: str = DEFAULT_PERIOD,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Bars of many tickers; a ticker that is empty or fails the gate is dropped whole."""
    if as_of is None:
        raise ValueError("as_of is required")
    sel = _bulk_selection(raw_prices, tickers, period, as_of)
    ok = F.lit(True)
    for name, _ in bar_violations():
        ok = ok & (F.coalesce(F.col(f"_{name}"), F.lit(0)) == 0)
    return sel.where(ok).select(*RAW_PRICE_COLUMNS)


def price_history_bulk_rejects(
    raw_prices: DataFrame,
    tickers: DataFrame,
    period: str = DEFAULT_PERIOD,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """The tickers ``price_history_bulk`` drops, with the reason: empty or the gate's."""
    if as_of is None:
        raise ValueError("as_of is required")
    wanted = tickers.select("ticker").distinct()
    rows = select_period(raw_prices.join(wanted, "ticker", "left_semi"), period, as_of)
    verdicts = rows.groupBy("ticker").agg(*gate_aggregates(), F.lit(True).alias("_selected"))
    reason = F.when(F.col("_selected").isNull(), F.lit(EMPTY)).otherwise(F.col("reason"))
    return (
        wanted.join(verdicts, "ticker", "left")
        .select("ticker", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def dividend_history(raw_prices: DataFrame) -> DataFrame:
    """Dividend events: raw rows whose dividends is non-null and not 0."""
    return raw_prices.where(F.col("dividends").isNotNull() & (F.col("dividends") != 0)).select(
        "date", F.col("dividends").alias("dividend"), "ticker", "extracted_at"
    )
