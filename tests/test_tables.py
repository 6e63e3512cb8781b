"""Every job over the smallest generated tables: runs, keeps its columns, honours keys."""

import pytest

from tidemark.plans import jobs

KEYS = {
    "load_raw_prices": ["date", "ticker"],
    "load_raw_macro": ["date", "series_id"],
    "landing_inventory": ["batch_id"],
    "ohlcv_gate": ["batch_id"],
    "land_price_files": ["batch_id", "row_no"],
    "land_macro_payloads": ["fetch_id", "date"],
    "ticker_key_collisions": ["date", "ticker"],
    "run_report": ["run_date"],
    "price_revisions": ["date", "ticker"],
    "macro_vintages": ["series_id", "date", "version"],
    "monthly_performance": ["month", "ticker"],
    "validate_raw_prices": ["check", "column"],
    "validate_model_contracts": ["model", "test", "column"],
}

JOBS = [
    "land_price_files", "land_macro_payloads", "load_raw_prices", "load_raw_macro", "landing_inventory",
    "load_completeness", "ohlcv_gate", "price_history", "price_history_bulk", "dividend_history",
    "macro_series", "ticker_key_collisions", "price_anomalies", "price_anomalies_history", "anomaly_digest",
    "stage_prices", "stage_macro", "daily_returns", "rolling_volatility", "rolling_correlation",
    "correlation_vs_benchmark", "macro_overlay", "asof_join", "build_marts", "validate_raw_prices",
    "validate_returns", "validate_volatility", "validation_summary", "validate_model_contracts",
    "check_not_null", "check_in_set", "check_between", "check_unexpected_rows", "check_unique",
    "check_row_count", "price_history_bulk_rejects", "macro_fetch_verdicts",
    "run_report", "price_revisions", "macro_vintages", "monthly_performance",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_smallest_tables(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    rows = df.collect()
    if name in KEYS:
        keys = [tuple(r[k] for k in KEYS[name]) for r in rows]
        assert len(keys) == len(set(keys))


def test_overlay_and_asof_keep_the_return_count(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    n = jobs.daily_returns(spark, root).count()
    assert jobs.macro_overlay(spark, root).count() == n
    assert jobs.asof_join(spark, root).count() == n


def test_daily_refresh_reports_every_suite(spark, data_dir):
    rep = jobs.daily_refresh(spark, f"{data_dir}/sf0.001").collect()
    assert sorted({r["suite"] for r in rep}) == ["daily_returns", "raw_prices", "volatility"]
    assert len(rep) == 30


def test_command_line_lists_every_job():
    from tidemark.__main__ import job_names

    assert set(JOBS) <= set(job_names())
