"""Named jobs over a folder of input tables, each ``(spark, root) -> DataFrame``.

``root`` holds ``vendor_bars``, ``price_store``, ``watchlist``, ``macro_catalog`` and
``macro_payloads`` as Parquet (see ``tidemark.sources.tables``). Each job uses the
library's defaults for its parameters; the underlying operators take them explicitly.
Jobs that must write (landing, marts, the daily refresh) write to a new folder under
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import bar_date, normalize_ticker
from tidemark.operators import limits, merge
from tidemark.operators import quality as q
from tidemark.operators.adjusted import adjusted_prices as _adjusted
from tidemark.operators.anomalies import anomaly_digest as _digest
from tidemark.operators.anomalies import price_anomalies as _anomalies
from tidemark.operators.anomalies import send_digest
from tidemark.operators.asof import asof_series
from tidemark.operators.collisions import ticker_key_collisions as _collisions
from tidemark.operators.completeness import load_completeness as _completeness
from tidemark.operators.gate import ohlcv_gate as _gate
from tidemark.operators.gaps import price_gaps as _gaps
from tidemark.operators.history import macro_vintages as _vintages
from tidemark.operators.history import price_revisions as _revisions
from tidemark.operators.merge import RAW_MACRO_COLUMNS, RAW_PRICE_COLUMNS
from tidemark.operators.asof import macro_overlay as macro_overlay_of
from tidemark.operators.asof import macro_overlay_as_known as _as_known
from tidemark.operators.peers import closest_peers as _peers
from tidemark.operators.performance import monthly_performance as _monthly
from tidemark.operators.returns import daily_returns as daily_returns_of
from tidemark.operators.report import run_report as _report
from tidemark.operators.rolling import correlation_vs_benchmark as _vs_benchmark
from tidemark.operators.rolling import rolling_correlation as rolling_correlation_of
from tidemark.operators.rolling import rolling_volatility as rolling_volatility_of
from tidemark.operators.sensitivity import macro_sensitivity as _sensitivity
from tidemark.operators.staging import stage_prices as stage_prices_of
from tidemark.operators.unusual import unusual_moves as _unusual
from tidemark.plans import marts as _marts
from tidemark.plans import models as m
from tidemark.plans import refresh as _refresh
from tidemark.plans import suites
from tidemark.plans.changes import MartStore
from tidemark.plans.workspace import new_run_folder, stored
from tidemark.sources import landing as _landing
from tidemark.sources import macro as _macro
from tidemark.sources import prices as _prices
from tidemark.sources.tables import MarketTables

DEFAULT_BENCHMARK = "ZNC-USD"


def _tables(spark: SparkSession, root: str) -> MarketTables:
    return MarketTables(spark, root)


def _default_ticker(t: MarketTables) -> str:
    """The first active watch-list ticker in binary order."""
    return t.watchlist.where("active").agg(F.min("ticker")).first()[0]


def _default_series(t: MarketTables) -> str:
    """The first catalog series in binary order."""
    return t.macro_catalog.agg(F.min("series_id")).first()[0]


# -- Landing and raw tables ---------------------------------------------------------


def land_price_files(spark: SparkSession, root: str) -> DataFrame:
    """Gate landed vendor files, quarantine rejects, land accepted bars; returns them."""
    t = _tables(spark, root)
    run = new_run_folder(spark, "land_price_files")
    landed = _landing.land_price_files(t.vendor_bars, f"{run}/landing/prices", f"{run}/quarantine/prices")
    return landed.select(*_landing.LANDED_PRICE_COLUMNS)


def land_macro_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Flatten and gate macro fetches, quarantine rejects, land accepted observations."""
    t = _tables(spark, root)
    run = new_run_folder(spark, "land_macro_payloads")
    _macro.land_macro_payloads(
        t.macro_payloads, t.macro_catalog, f"{run}/landing/macro", f"{run}/quarantine/macro"
    )
    return _macro.read_landed_macro(spark, f"{run}/landing/macro").select(*_macro.OBSERVATION_COLUMNS)


def load_raw_prices(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw price table, every landed bar upserted into the stored one, as a new version.

    Rows without a date or ticker have no key; they are written beside it instead of merged.
    """
    t = _tables(spark, root)
    unkeyed = t.vendor_bars.where(bar_date("bar_time").isNull() | F.col("ticker").isNull())
    unkeyed.write.parquet(f"{new_run_folder(spark, 'load_raw_prices')}/unkeyed")
    return stored(m.raw_prices(t).select(*RAW_PRICE_COLUMNS), "load_raw_prices")


def load_raw_macro(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw macro table, every accepted observation upserted, as a new version.

    Observations without a date are written beside it instead of merged.
    """
    t = _tables(spark, root)
    unkeyed = m.accepted_observations(t).where(F.col("date").isNull())
    unkeyed.write.parquet(f"{new_run_folder(spark, 'load_raw_macro')}/unkeyed")
    return stored(m.raw_macro(t).select(*RAW_MACRO_COLUMNS), "load_raw_macro")


def upsert_latest_run(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """The raw price table kept by month: all earlier runs, then one run's bars applied to their months alone.

    ``run`` is a run date, by default the latest; bars of later runs stay out.
    """
    t = _tables(spark, root)
    end = F.lit(run or t.latest_run_date()).cast("date")
    table = merge.price_months(spark, f"{new_run_folder(spark, 'upsert_latest_run')}/raw_prices")
    earlier = merge.landed_price_events(t.vendor_bars.where(F.col("ingest_date") < end))
    merge.upsert_price_months(table, merge.stored_price_events(t.price_store).unionByName(earlier))
    merge.upsert_price_months(table, merge.landed_price_events(t.vendor_bars.where(F.col("ingest_date") == end)))
    return table.read().select(*RAW_PRICE_COLUMNS)


def landed_prices(spark: SparkSession, root: str, ingest_date: str | None = None, ticker: str | None = None) -> DataFrame:
    """Land the vendor files and read bars back: all, or one run date's or ticker's (exactly as spelled)."""
    run = new_run_folder(spark, "landed_prices")
    _landing.write_price_files(_tables(spark, root).vendor_bars, f"{run}/landing", f"{run}/quarantine")
    found = _landing.read_landed_prices(spark, f"{run}/landing", ingest_date and [ingest_date], ticker and [ticker])
    if (ingest_date or ticker) and found.isEmpty():  # an empty landing as a whole was refused above
        raise _landing.EmptyLandingError(f"nothing landed for run date {ingest_date}, ticker {ticker}")
    return found


def price_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed price files that fail the bar gate, as recorded by run date."""
    bars, path = _tables(spark, root).vendor_bars, f"{new_run_folder(spark, 'price_quarantine')}/quarantine"
    _landing.replace_run_dates(_landing.rejected_files(bars), bars, path, "ingest_date")
    return _landing.read_price_quarantine(spark, path)


def macro_quarantine_run_dates(spark: SparkSession, root: str) -> DataFrame:
    """Run dates whose macro fetches were all rejected, with their number and reasons."""
    return _macro.failed_run_dates(m.macro_fetches(_tables(spark, root)))


def landing_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every landed price file with ticker, run date, period, rows and date range."""
    return _landing.landing_inventory(_tables(spark, root).vendor_bars)


def load_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Expected watch-list tickers with no landed file, per run date."""
    t = _tables(spark, root)
    return _completeness(t.vendor_bars, t.watchlist)


def ohlcv_gate(spark: SparkSession, root: str) -> DataFrame:
    """The ingest verdict of every landed price file."""
    return _gate(_tables(spark, root).vendor_bars)


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """What every daily run landed, rejected and missed, and whether its loads succeeded."""
    t = _tables(spark, root)
    verdicts = m.macro_fetches(t).select("fetch_id", "run_date", "accepted")
    return _report(t.vendor_bars, t.watchlist, stored(verdicts, "run_report"))


def price_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Closes the vendor restated after first delivery: how often, from what and to what."""
    t = _tables(spark, root)
    return _revisions(t.price_store, t.vendor_bars)


def macro_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every macro observation and when it was known, for analysis without hindsight."""
    t = _tables(spark, root)
    return _vintages(_macro.fetch_observations(_macro.parse_fetches(t.macro_payloads, t.macro_catalog, distinct=False)))


# -- Price views ---------------------------------------------------------------------


def price_history(
    spark: SparkSession, root: str, ticker: str | None = None, period: str = "1mo", as_of: str | None = None
) -> DataFrame:
    """One ticker's bars over a period ending at ``as_of``, by default the latest run date."""
    t = _tables(spark, root)
    end = dt.date.fromisoformat(as_of) if as_of else t.latest_run_date()
    return _prices.price_history(m.raw_prices(t), ticker or _default_ticker(t), period, as_of=end)


def price_history_bulk(spark: SparkSession, root: str, period: str = _prices.DEFAULT_PERIOD, as_of: str | None = None) -> DataFrame:
    """Every watch-list ticker's bars over a period ending at ``as_of``; bad tickers dropped whole."""
    t = _tables(spark, root)
    end = dt.date.fromisoformat(as_of) if as_of else t.latest_run_date()
    return _prices.price_history_bulk(m.raw_prices(t), t.watchlist, period, as_of=end)


def price_history_bulk_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The watch-list tickers the bulk history drops, with the reason."""
    t = _tables(spark, root)
    return _prices.price_history_bulk_rejects(m.raw_prices(t), t.watchlist, as_of=t.latest_run_date())


def macro_fetch_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct macro fetch with its verdict: accepted, or the reason it was rejected."""
    return m.macro_fetches(_tables(spark, root)).select(
        "fetch_id", "series_id", "run_date", "accepted", "reason"
    )


def dividend_history(spark: SparkSession, root: str) -> DataFrame:
    """Every dividend event of the raw price table."""
    return _prices.dividend_history(m.raw_prices(_tables(spark, root)))


def macro_series(
    spark: SparkSession, root: str, series: str | None = None, start: str = "2020-01-01", end: str | None = None
) -> DataFrame:
    """One series' observations from its latest accepted fetch, within inclusive dates."""
    t = _tables(spark, root)
    return _macro.macro_series(t.macro_payloads, t.macro_catalog, series or _default_series(t), start, end)


def ticker_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Raw ticker spellings that collide on one date after normalization."""
    return _collisions(m.raw_prices(_tables(spark, root)))


def adjusted_prices(spark: SparkSession, root: str) -> DataFrame:
    """One continuous close per ticker, adjusted for splits and dividends throughout."""
    t = _tables(spark, root)
    return _adjusted(t.price_store, t.vendor_bars)


def price_gaps(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Ranges of sessions missing from the price history, judged by each market's own trading days."""
    t = _tables(spark, root)
    staged = stored(m.stg_prices(t).select("date", "ticker"), "price_gaps")
    return _gaps(staged, t.watchlist, as_of or t.latest_run_date())


# -- Alerts --------------------------------------------------------------------------


def price_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Moves above 10% within the 3-day lookback before the latest run date."""
    t = _tables(spark, root)
    return _anomalies(m.raw_prices(t), t.latest_run_date())


def price_anomalies_history(spark: SparkSession, root: str) -> DataFrame:
    """Moves above 10% over the whole raw price history."""
    return _anomalies(m.raw_prices(_tables(spark, root)), lookback_days=None)


def unusual_moves(
    spark: SparkSession, root: str, tail: str = "0.01", months: int | str = 12, min_returns: int | str = 30
) -> DataFrame:
    """Daily moves outside the bounds of the ticker's own past year."""
    return _unusual(m.fct_daily_returns(_tables(spark, root)), tail, int(months), int(min_returns))


def anomaly_digest(spark: SparkSession, root: str, sink: Callable[[str], object] | None = None) -> DataFrame:
    """The alert message of the latest run's anomalies (no row when there are none).

    The message, if any, is handed to ``sink``.
    """
    t = _tables(spark, root)
    as_of = t.latest_run_date()
    digest = _digest(_anomalies(m.raw_prices(t), as_of), as_of)
    if sink is not None:
        digest = stored(digest, "anomaly_digest")
        send_digest(digest, sink)
    return digest


# -- Staging and marts ---------------------------------------------------------------


def stage_prices(spark: SparkSession, root: str) -> DataFrame:
    return m.stg_prices(_tables(spark, root))


def stage_macro(spark: SparkSession, root: str) -> DataFrame:
    return m.stg_macro(_tables(spark, root))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return m.fct_daily_returns(_tables(spark, root))


def monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's monthly return and its decline from the highest close so far."""
    return _monthly(m.stg_prices(_tables(spark, root)))


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    return m.fct_volatility(_tables(spark, root))


def rolling_correlation(spark: SparkSession, root: str) -> DataFrame:
    return m.fct_correlations(_tables(spark, root))


def correlation_vs_benchmark(spark: SparkSession, root: str, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Rolling correlation of every ticker with one benchmark ticker; both legs read the same stored returns."""
    return _vs_benchmark(stored(m.fct_daily_returns(_tables(spark, root)), "returns"), benchmark)


def rolling_correlation_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Rolling correlation of the pairs in ``pair_list``, whichever way round they were entered."""
    t = _tables(spark, root)
    legs = spark.read.parquet(f"{root}/pair_list.parquet").select(
        normalize_ticker("first_leg").alias("one"), normalize_ticker("second_leg").alias("two")
    )
    pairs = legs.where("one <> two").select(F.least("one", "two").alias("ticker_a"), F.greatest("one", "two").alias("ticker_b"))
    return rolling_correlation_of(stored(m.fct_daily_returns(t), "returns"), pairs=pairs)


def closest_peers(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """The five tickers whose daily returns moved most closely with each ticker over the past year."""
    t = _tables(spark, root)
    return _peers(stored(m.fct_daily_returns(t), "returns"), as_of or t.latest_run_date())


def macro_overlay(spark: SparkSession, root: str) -> DataFrame:
    return m.fct_macro_overlay(_tables(spark, root))


def macro_overlay_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns with the six macro values as they were known on each date."""
    t = _tables(spark, root)
    fetches = _macro.parse_fetches(t.macro_payloads, t.macro_catalog, distinct=False)  # copies change no maximum
    return _as_known(m.fct_daily_returns(t), fetches, t.macro_catalog)


def macro_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each ticker's monthly return moves with monthly changes of the main macro series."""
    t = _tables(spark, root)
    performance = stored(_monthly(m.stg_prices(t)), "monthly_performance")
    return _sensitivity(performance, m.stg_macro(t), t.macro_catalog.where("overlay_column is not null"))


def asof_join(spark: SparkSession, root: str, series_id: str | None = None) -> DataFrame:
    """Each daily return row with one series' value as of its date, by default the first catalog series'."""
    t = _tables(spark, root)
    return asof_series(m.fct_daily_returns(t), m.stg_macro(t), series_id or _default_series(t))


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild staging and the four marts; rows written per table."""
    t = _tables(spark, root)
    run = new_run_folder(spark, "build_marts")
    raw_prices, raw_macro = stored(m.raw_prices(t), "raw_prices"), stored(m.raw_macro(t), "raw_macro")
    models = _marts.build_marts(spark, raw_prices, raw_macro, t.macro_catalog, f"{run}/marts")
    return _marts.row_counts(models)


def refresh_changed_marts(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Marts of all earlier runs, brought up to date with one run's data: rows removed and added per mart and date.

    ``run`` is a run date, by default the latest; data of later runs stays out.
    """
    t = _tables(spark, root)
    end = dt.date.fromisoformat(run) if run else t.latest_run_date()
    store = MartStore(spark, new_run_folder(spark, "refresh_changed_marts"), t.macro_catalog)
    earlier = lambda column: F.col(column) < F.lit(end)
    observations = m.accepted_observations(t)
    first = merge.stored_price_events(t.price_store).unionByName(merge.landed_price_events(t.vendor_bars.where(earlier("ingest_date"))))
    store.refresh(first, observations.where(earlier("run_date")), end)
    bars = t.vendor_bars.where(F.col("ingest_date") == F.lit(end))
    return store.refresh(merge.landed_price_events(bars), observations.where(F.col("run_date") == F.lit(end)), end)


def daily_refresh(
    spark: SparkSession, root: str, block: bool = False, sink: Callable[[str], object] | None = None
) -> DataFrame:
    """The whole daily run; returns the combined quality report.

    With ``block`` a failed suite raises once all reports are written; alerts go to ``sink``.
    """
    t = _tables(spark, root)
    return _refresh.daily_refresh(t, new_run_folder(spark, "daily_refresh"), block=block, alert_sink=sink)


# -- Quality -------------------------------------------------------------------------


def validate_raw_prices(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return suites.validate_raw_prices(m.raw_prices(t), t.watchlist.select("ticker"), t.latest_run_date())


def validate_returns(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return suites.validate_returns(m.fct_daily_returns(t), t.watchlist.select("ticker"))


def validate_volatility(spark: SparkSession, root: str) -> DataFrame:
    return suites.validate_volatility(m.fct_volatility(_tables(spark, root)))


def _suite_reports(t: MarketTables) -> DataFrame:
    tickers = t.watchlist.select("ticker")
    returns = m.fct_daily_returns(t)
    return (
        suites.validate_raw_prices(m.raw_prices(t), tickers, t.latest_run_date())
        .unionByName(suites.validate_returns(returns, tickers))
        .unionByName(suites.validate_volatility(rolling_volatility_of(returns)))
    )


def validation_summary(spark: SparkSession, root: str, block: bool = False) -> DataFrame:
    """One verdict per suite with the failed checks listed; with ``block`` a failed suite raises."""
    summary = q.validation_summary(_suite_reports(_tables(spark, root)))
    if block:
        q.raise_on_failure(summary)
    return summary


def validate_model_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The 43 declared model tests. Raw tables and returns are written once and read by all that builds on them."""
    t = _tables(spark, root)
    stg_prices = stage_prices_of(stored(m.raw_prices(t), "raw_prices"))
    stg_macro = stored(m.stg_macro(t), "stg_macro")
    returns = stored(daily_returns_of(stg_prices), "returns")
    models = {
        "stg_prices": stg_prices,
        "stg_macro": stg_macro,
        "fct_daily_returns": returns,
        "fct_volatility": rolling_volatility_of(returns),
        "fct_correlations": rolling_correlation_of(returns),
        "fct_macro_overlay": macro_overlay_of(returns, stg_macro, t.macro_catalog),
    }
    contracts = suites.model_contracts(t.watchlist.select("ticker"), t.macro_catalog.select("series_id"))
    return suites.validate_model_contracts(models, contracts)


def validate_column_limits(spark: SparkSession, root: str) -> DataFrame:
    """Whether the raw tables fit the column sizes declared for them."""
    t = _tables(spark, root)
    prices = ["open", "high", "low", "close", "dividends", "stock_splits"]
    return limits.column_limits("raw_prices", m.raw_prices(t), limits.PRICE_LENGTHS, prices).unionByName(
        limits.column_limits("raw_macro", m.raw_macro(t), limits.MACRO_LENGTHS, ["value"])
    )


def _single_rule_report(table: DataFrame, rules: list[q.Rule]) -> DataFrame:
    return q.run_suite("rule", table, rules).select("column", "row_count", "unexpected_count", "success")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of every raw price column."""
    raw = m.raw_prices(_tables(spark, root)).select(*RAW_PRICE_COLUMNS)
    return _single_rule_report(raw, [q.not_null(c) for c in RAW_PRICE_COLUMNS])


def check_in_set(spark: SparkSession, root: str) -> DataFrame:
    """Raw tickers outside the watch list."""
    t = _tables(spark, root)
    return _single_rule_report(m.raw_prices(t), [q.in_set("ticker", t.watchlist.select("ticker"))])


def check_between(spark: SparkSession, root: str) -> DataFrame:
    """Raw close and open above 0, volume at least 0."""
    rules = [
        q.between("close", min_value=0, strict_min=True),
        q.between("open", min_value=0, strict_min=True),
        q.between("volume", min_value=0),
    ]
    return _single_rule_report(m.raw_prices(_tables(spark, root)), rules)


def check_unexpected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw price rows with high below low."""
    return q.failing_rows(m.raw_prices(_tables(spark, root)), F.col("high") < F.col("low")).select(
        *RAW_PRICE_COLUMNS
    )


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Staged (date, ticker) combinations occurring more than once."""
    return q.duplicate_keys(m.stg_prices(_tables(spark, root)), ["date", "ticker"])


def check_row_count(spark: SparkSession, root: str) -> DataFrame:
    """The daily returns mart holds more than 0 rows."""
    return q.row_count_check(m.fct_daily_returns(_tables(spark, root)), 0)
