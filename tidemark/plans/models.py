"""The lineage from input tables to marts, as lazily composed DataFrames.

    price_store + vendor_bars ── raw_prices ─┬─ stg_prices ─ fct_daily_returns ─┬─ fct_volatility
                                             └─ anomalies                       ├─ fct_correlations
                                                                                └─┐
    macro_payloads + macro_catalog ── raw_macro ── stg_macro ─────────────────────┴─ fct_macro_overlay

Nothing here runs a job; Catalyst plans each query from the composed functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.operators.asof import macro_overlay
from tidemark.operators.merge import upsert_macro, upsert_prices
from tidemark.operators.returns import daily_returns
from tidemark.operators.rolling import rolling_correlation, rolling_volatility
from tidemark.operators.staging import stage_macro, stage_prices
from tidemark.sources.macro import fetch_observations, parse_fetches
from tidemark.sources.tables import MarketTables


def raw_prices(t: MarketTables) -> DataFrame:
    """Stored prices with every landed vendor bar applied (gate or not)."""
    return upsert_prices(t.price_store, t.vendor_bars)


def macro_fetches(t: MarketTables) -> DataFrame:
    """Every distinct macro fetch with its verdict."""
    return parse_fetches(t.macro_payloads, t.macro_catalog)


def accepted_observations(t: MarketTables) -> DataFrame:
    """Observations of accepted macro fetches, with fetch and position."""
    return fetch_observations(macro_fetches(t))


def raw_macro(t: MarketTables) -> DataFrame:
    """Raw macro table: accepted observations upserted, last write wins.

    Repeated fetch rows are not dropped first: their observations carry the same
    sequence and values, so the keyed merge absorbs them without a payload shuffle.
    """
    fetches = parse_fetches(t.macro_payloads, t.macro_catalog, distinct=False)
    return upsert_macro(fetch_observations(fetches))


def stg_prices(t: MarketTables) -> DataFrame:
    return stage_prices(raw_prices(t))


def stg_macro(t: MarketTables) -> DataFrame:
    return stage_macro(raw_macro(t))


def fct_daily_returns(t: MarketTables) -> DataFrame:
    return daily_returns(stg_prices(t))


def fct_volatility(t: MarketTables) -> DataFrame:
    return rolling_volatility(fct_daily_returns(t))


def fct_correlations(t: MarketTables) -> DataFrame:
    return rolling_correlation(fct_daily_returns(t))


def fct_macro_overlay(t: MarketTables) -> DataFrame:
    return macro_overlay(fct_daily_returns(t), stg_macro(t), t.macro_catalog)
