import datetime as dt
import json
import re

import pytest

from tests.helpers import D, TS, bar_rows, raw_rows
from tidemark.operators.completeness import load_completeness
from tidemark.schemas import MACRO_CATALOG, MACRO_PAYLOADS, WATCHLIST
from tidemark.sources.macro import MacroFetchError, land_macro_payloads, macro_bundle, macro_series, parse_fetches
from tidemark.sources.prices import PriceHistoryError, price_history, price_history_bulk, price_history_bulk_rejects


def _payloads(spark, rows):
    return spark.createDataFrame(
        [(fid, sid, run, TS, "2020-01-01", status, body) for fid, sid, run, status, body in rows], MACRO_PAYLOADS
    )


def _body(values):
    return json.dumps({"count": len(values), "observations": [{"date": d, "value": v, "realtime_start": d} for d, v in values]})


CATALOG_ROWS = [("S1", "one", "D", "u", "gdp"), ("S2", "two", "D", "u", None)]


def test_macro_fetches_are_rejected_whole(spark, scratch):
    run = D(2024, 2, 1)
    payloads = _payloads(
        spark,
        [
            (1, "S1", run, 200, _body([("2024-01-01", "1.5"), ("2024-01-02", "."), ("2024-01-03", " -2e1 ")])),
            (2, "S2", run, 200, _body([("2024-01-01", "2"), ("2024-01-02", "n/a")])),
            (3, "S2", run, 500, json.dumps({"error_code": 500})),
            (4, "S2", run, 200, _body([])),
            (5, "s1", run, 200, _body([("2024-01-01", "1")])),
            (6, "S1", run, 200, _body([("2024-01-05", ".")])),
            (7, "S2", run, 200, _body([("2024-01-01", "1,204.5")])),
            (8, "S2", run, 200, _body([("2024-01-01", "NaN")])),
            (1, "S1", run, 200, _body([("2024-01-01", "1.5"), ("2024-01-02", "."), ("2024-01-03", " -2e1 ")])),
        ],
    )
    catalog = spark.createDataFrame(CATALOG_ROWS, MACRO_CATALOG)
    verdicts = {r["fetch_id"]: r["reason"] for r in parse_fetches(payloads, catalog).collect()}
    assert verdicts == {1: None, 2: "invalid_value", 3: "no_observations", 4: "empty_observations",
                        5: "unknown_series", 6: None, 7: "invalid_value", 8: "invalid_value"}
    rows = sorted((r["fetch_id"], r["date"], r["value"], r["metric_name"]) for r in macro_bundle(payloads, catalog).collect())
    assert rows == [(1, D(2024, 1, 1), 1.5, "one"), (1, D(2024, 1, 3), -20.0, "one")]

    series = macro_series(payloads, catalog, "S1", observation_start="2024-01-02")
    assert series.count() == 0  # the latest accepted S1 fetch (6) holds only "."
    with pytest.raises(MacroFetchError):
        macro_series(payloads, catalog, "S2")

    failed = land_macro_payloads(payloads, catalog, f"{scratch}/landing", f"{scratch}/quarantine")
    assert failed.count() == 0
    bad_day = _payloads(spark, [(9, "S2", D(2024, 2, 2), 500, "{}")])
    with pytest.raises(MacroFetchError, match="2024-02-02"):
        land_macro_payloads(payloads.unionByName(bad_day), catalog, f"{scratch}/l2", f"{scratch}/q2", strict=True)


def test_price_history_periods_and_failures(spark):
    days = [D(2024, 1, d) for d in (2, 3, 4, 5, 8, 9, 10)]
    raw = raw_rows(spark, [(d, "A", 10.0 + i) for i, d in enumerate(days)] + [(D(2024, 1, 9), "B", 0.0), (D(2023, 12, 1), "A", 9.0)])
    got = [r["date"] for r in price_history(raw, "A", "5d", as_of=D(2024, 1, 9)).orderBy("date").collect()]
    assert got == [D(2024, 1, 3), D(2024, 1, 4), D(2024, 1, 5), D(2024, 1, 8), D(2024, 1, 9)]
    assert price_history(raw, "A", "1mo", as_of=D(2024, 1, 9)).count() == 6
    assert price_history(raw, "A", "ytd", as_of=D(2024, 1, 9)).count() == 6
    assert price_history(raw, "A", "max", as_of=D(2024, 1, 9)).count() == 7
    with pytest.raises(PriceHistoryError):
        price_history(raw, "B", "1mo", as_of=D(2024, 1, 9))
    with pytest.raises(PriceHistoryError):
        price_history(raw, "a", "1mo", as_of=D(2024, 1, 9))
    with pytest.raises(ValueError):
        price_history(raw, "A", "7w", as_of=D(2024, 1, 9))

    tickers = spark.createDataFrame([("A",), ("B",), ("C",)], "ticker string")
    kept = price_history_bulk(raw, tickers, "5d", as_of=D(2024, 1, 9))
    assert {r["ticker"] for r in kept.collect()} == {"A"} and kept.count() == 5
    rejects = {r["ticker"]: r["reason"] for r in price_history_bulk_rejects(raw, tickers, "5d", D(2024, 1, 9)).collect()}
    assert rejects == {"B": "non_positive_close", "C": "empty"}


def test_load_completeness(spark):
    wl = spark.createDataFrame(
        [
            ("A", "equity", "a", "USD", "-05:00", D(2023, 1, 1), None, True, TS),
            ("B", "equity", "b", "USD", "-05:00", D(2024, 1, 4), None, True, TS),
            ("C", "equity", "c", "USD", "-05:00", D(2023, 1, 1), D(2024, 1, 3), False, TS),
            ("D", "equity", "d", "USD", "-05:00", D(2023, 1, 1), D(2024, 1, 3), True, TS),
        ],
        WATCHLIST,
    )
    bars = bar_rows(
        spark,
        [
            (1, 0, D(2024, 1, 3), "A", "2024-01-02 00:00:00-05:00", 1.0),
            (2, 0, D(2024, 1, 4), " A", "2024-01-03 00:00:00-05:00", 1.0),
            (3, 0, D(2024, 1, 4), "B", "2024-01-03 00:00:00-05:00", 1.0),
        ],
    )
    got = sorted(tuple(r) for r in load_completeness(bars, wl).collect())
    assert got == [(D(2024, 1, 3), "D"), (D(2024, 1, 4), "A")]


def test_macro_reruns_keep_the_failures_of_other_dates(spark, scratch):
    from tidemark.sources.macro import read_failed_run_dates, read_landed_macro

    catalog = spark.createDataFrame(CATALOG_ROWS, MACRO_CATALOG)
    fine, broken = _body([("2024-01-01", "1")]), "{}"
    first, second, third = D(2024, 2, 1), D(2024, 2, 2), D(2024, 2, 3)
    where = f"{scratch}/landing", f"{scratch}/quarantine"
    failed = lambda: [(r["run_date"], r["fetch_count"], r["reasons"]) for r in read_failed_run_dates(spark, where[1]).collect()]
    land_macro_payloads(_payloads(spark, [(1, "S1", first, 500, broken), (2, "S1", second, 200, fine)]), catalog, *where)
    land_macro_payloads(_payloads(spark, [(3, "S1", third, 200, fine)]), catalog, *where)
    assert failed() == [(first, 1, ["no_observations"])]
    land_macro_payloads(_payloads(spark, [(1, "S1", first, 200, fine)]), catalog, *where)
    assert failed() == [] and read_landed_macro(spark, where[0]).count() == 3


def test_macro_series_end_is_inclusive(spark):
    catalog = spark.createDataFrame(CATALOG_ROWS, MACRO_CATALOG)
    payloads = _payloads(spark, [(1, "S1", D(2024, 2, 1), 200, _body([("2024-01-01", "1"), ("2024-01-02", "2"), ("2024-01-03", "3")]))])
    got = macro_series(payloads, catalog, "S1", "2024-01-02", "2024-01-02").collect()
    assert [r["value"] for r in got] == [2.0]
