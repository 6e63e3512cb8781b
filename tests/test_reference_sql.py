"""Each job against its reference SQL run by DuckDB over the same tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from tidemark.plans import jobs
from tidemark.plans.reference_sql import reference_sql

TABLES = ["vendor_bars", "price_store", "watchlist", "macro_catalog", "macro_payloads"]


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 8)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 8)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def scale(request, data_dir):
    root = f"{data_dir}/{request.param}"
    if not os.path.isdir(root):
        pytest.skip(f"no tables at {root}")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


# The larger scale is kept to the marts, whose numeric rules gain most from more rows.
LARGER_SCALE_JOBS = {
    "load_raw_prices", "load_raw_macro", "daily_returns", "rolling_volatility", "rolling_correlation",
    "correlation_vs_benchmark", "macro_overlay", "validate_model_contracts", "land_macro_payloads",
    "macro_overlay_as_known", "adjusted_prices", "price_gaps", "unusual_moves", "closest_peers", "macro_sensitivity",
}


@pytest.mark.parametrize("name", sorted(n for n in reference_sql() if hasattr(jobs, n)))
def test_job_matches_reference_sql(spark, scale, name):
    root, con = scale
    if root.endswith("sf0.01") and name not in LARGER_SCALE_JOBS:
        pytest.skip("checked on the smallest tables and the odd tables")
    expected = _rows(con.execute(reference_sql()[name]).fetchall())
    df = getattr(jobs, name)(spark, root)
    got = _rows(df.collect())
    assert len(got) == len(expected)
    assert got == expected
