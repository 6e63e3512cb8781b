"""Plan shape: no Python evaluation, no nested-loop or Cartesian joins, partitioned
windows over fact rows, pruned scans and pushed filters."""

import json

import pytest
from tidemark.plans import jobs

PYTHON_NODES = {"BatchEvalPythonExec", "ArrowEvalPythonExec", "FlatMapGroupsInPandasExec", "MapInPandasExec"}
PAIRWISE_NODES = {"BroadcastNestedLoopJoinExec", "CartesianProductExec"}

# Jobs whose single unpartitioned window is the as-of calendar fill (distinct dates only).
CALENDAR_FILL_JOBS = {"asof_join", "macro_overlay"}

JOBS = [
    "load_raw_prices", "load_raw_macro", "landing_inventory", "ohlcv_gate", "load_completeness",
    "stage_prices", "stage_macro", "daily_returns", "rolling_volatility", "rolling_correlation",
    "correlation_vs_benchmark", "macro_overlay", "asof_join", "price_anomalies",
    "price_anomalies_history", "ticker_key_collisions", "validate_raw_prices", "validate_returns",
    "validate_volatility", "check_unique", "price_history_bulk", "dividend_history",
    "run_report", "price_revisions", "macro_vintages", "monthly_performance",
]


def _nodes(df):
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


def _short(node):
    return node["class"].rsplit(".", 1)[-1]


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, data_dir, name):
    nodes = _nodes(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    classes = {_short(n) for n in nodes}
    assert not classes & PYTHON_NODES
    assert not classes & PAIRWISE_NODES
    unpartitioned = [n for n in nodes if _short(n) == "WindowExec" and not n.get("partitionSpec")]
    assert len(unpartitioned) == (1 if name in CALENDAR_FILL_JOBS else 0)


def _scans(nodes, table):
    scans = [n for n in nodes if _short(n) == "FileSourceScanExec"]
    def fields(n):
        return {f["name"] for f in n["requiredSchema"]["fields"]}

    if table == "vendor_bars":
        return [n for n in scans if "bar_time" in fields(n)]
    return [n for n in scans if "date" in fields(n) and "bar_time" not in fields(n)]


def test_scans_read_only_needed_columns(spark, data_dir):
    nodes = _nodes(jobs.daily_returns(spark, f"{data_dir}/sf0.001"))
    (bars,) = _scans(nodes, "vendor_bars")
    read = {f["name"] for f in bars["requiredSchema"]["fields"]}
    assert not read & {"period", "ingest_date", "dividends", "stock_splits"}


def test_single_ticker_filters_reach_both_scans(spark, data_dir):
    nodes = _nodes(jobs.price_history(spark, f"{data_dir}/sf0.001"))
    for table in ["price_store", "vendor_bars"]:
        (scan,) = _scans(nodes, table)
        assert '"ticker"' in json.dumps(scan["dataFilters"])
