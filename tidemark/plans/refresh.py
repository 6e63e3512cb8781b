"""The daily refresh: one Spark job from landed inputs to checked marts.

Steps, each writing under one run folder:

1. land vendor price files through the OHLCV gate (rejects to a quarantine);
2. land macro fetches (rejects to a quarantine; a run date with no accepted fetch is
   recorded as failed);
3. list expected tickers that landed no file;
4. upsert ``raw_prices`` and ``raw_macro`` as new versions;
5. run the raw price suite; write the anomalies and the alert digest;
6. rebuild staging and the four marts;
7. run the returns and volatility suites and the 43 model tests.

Raw checks do not stop the marts; with ``block=True`` a failed suite raises after all
reports are written. Scheduling and retries belong to the caller: a
rerun in the same folder writes new raw versions and replaces its reports and marts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import quality as q
from tidemark.operators.anomalies import anomaly_digest, price_anomalies, send_digest
from tidemark.operators.completeness import load_completeness
from tidemark.operators.merge import upsert_macro, upsert_prices
from tidemark.plans import suites
from tidemark.plans.marts import build_marts
from tidemark.sources.landing import write_price_files
from tidemark.sources.macro import land_macro_payloads, read_landed_macro
from tidemark.sources.tables import MarketTables


def daily_refresh(
    t: MarketTables,
    out_dir: str,
    as_of: dt.date | None = None,
    block: bool = False,
    alert_sink=None,
) -> DataFrame:
    """Run the whole daily job; returns the combined suite report as written."""
    spark: SparkSession = t.spark
    as_of = as_of or t.latest_run_date()
    bars = t.vendor_bars

    # 1. Land prices through the gate.
    write_price_files(bars, f"{out_dir}/landing/prices", f"{out_dir}/quarantine/prices")

    # 2. Land macro fetches.
    land_macro_payloads(
        t.macro_payloads, t.macro_catalog, f"{out_dir}/landing/macro", f"{out_dir}/quarantine/macro"
    )

    # 3. Completeness of the price landing.
    load_completeness(bars, t.watchlist).write.mode("overwrite").parquet(f"{out_dir}/checks/load_completeness")

    # 4. Upsert the raw tables as new versions.
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    upsert_prices(t.price_store, bars).write.parquet(f"{out_dir}/raw/{version}/raw_prices")
    raw_prices = spark.read.parquet(f"{out_dir}/raw/{version}/raw_prices")
    upsert_macro(read_landed_macro(spark, f"{out_dir}/landing/macro")).write.parquet(f"{out_dir}/raw/{version}/raw_macro")
    raw_macro = spark.read.parquet(f"{out_dir}/raw/{version}/raw_macro")

    # 5. Raw checks, anomalies and the alert digest.
    tickers = t.watchlist.select("ticker")
    suites.validate_raw_prices(raw_prices, tickers, as_of).write.mode("overwrite").parquet(
        f"{out_dir}/reports/raw_prices"
    )
    price_anomalies(raw_prices, as_of).write.mode("overwrite").parquet(f"{out_dir}/alerts/anomalies")
    digest_path = f"{out_dir}/alerts/digest"
    anomaly_digest(spark.read.parquet(f"{out_dir}/alerts/anomalies"), as_of).write.mode("overwrite").parquet(
        digest_path
    )
    if alert_sink is not None:
        send_digest(spark.read.parquet(digest_path), alert_sink)

    # 6. Marts.
    models = build_marts(spark, raw_prices, raw_macro, t.macro_catalog, f"{out_dir}/marts")

    # 7. Mart checks and model tests.
    suites.validate_returns(models["fct_daily_returns"], tickers).write.mode("overwrite").parquet(
        f"{out_dir}/reports/daily_returns"
    )
    suites.validate_volatility(models["fct_volatility"]).write.mode("overwrite").parquet(
        f"{out_dir}/reports/volatility"
    )
    contracts = suites.model_contracts(tickers, t.macro_catalog.select("series_id"))
    suites.validate_model_contracts(models, contracts).write.mode("overwrite").parquet(
        f"{out_dir}/reports/model_tests"
    )

    report = (
        spark.read.parquet(f"{out_dir}/reports/raw_prices")
        .unionByName(spark.read.parquet(f"{out_dir}/reports/daily_returns"))
        .unionByName(spark.read.parquet(f"{out_dir}/reports/volatility"))
        .select(*q.REPORT_COLUMNS)
    )
    if block:
        q.raise_on_failure(q.validation_summary(report))
    return report
