"""Raw tables kept by month: equal to one upsert of everything, and only touched months are written."""

import datetime as dt

from tests.helpers import bar_rows, raw_rows
from tidemark.operators import merge
from tidemark.plans import jobs

D = dt.date


def _bar(batch, row, day, close, ticker="A", **more):
    return (batch, row, D(2024, 5, 1), ticker, f"{day} 00:00:00-05:00", close)


def test_only_months_with_new_rows_are_written(spark, scratch):
    table = merge.price_months(spark, scratch)
    stored = raw_rows(spark, [(D(2024, 1, 31), "A", 1.0), (D(2024, 2, 1), "A", 2.0), (D(2024, 3, 1), "B", 3.0)])
    assert merge.upsert_price_months(table, merge.stored_price_events(stored)) == ["2024-01", "2024-02", "2024-03"]
    before = table.folders()
    late = bar_rows(spark, [_bar(5, 0, "2024-02-01", 2.5), _bar(5, 1, "2024-04-02", 4.0)])
    assert merge.upsert_price_months(table, merge.landed_price_events(late)) == ["2024-02", "2024-04"]
    after = table.folders()
    assert {m for m in after if after[m] != before.get(m)} == {"2024-02", "2024-04"}
    closes = {(r.date, r.ticker): r.close for r in table.read().collect()}
    assert closes[D(2024, 2, 1), "A"] == 2.5 and len(closes) == 4
    assert {(r.date): r.close for r in table.read(["2024-02"], version=1).collect()} == {D(2024, 2, 1): 2.0}
    opened = table.read(["2024-02"]).inputFiles()
    assert opened and all("month=2024-02" in f for f in opened)


def test_batches_in_any_order_and_repeated_equal_one_upsert(spark, scratch):
    stored = raw_rows(spark, [(D(2024, 1, 2), "A", 1.0, 2.0, 0.5, 1.0, 5, None)])
    files = [
        [_bar(1, 0, "2024-01-02", 1.5), _bar(1, 1, "2024-02-02", float("nan"))],
        [_bar(2, 0, "2024-01-02", 1.7), _bar(2, 1, "2024-02-02", 9.0), _bar(2, 2, "2024-02-02", None)],
        [_bar(3, 0, "2024-02-02", 8.0, " a "), (3, 1, D(2024, 5, 1), "A", "no date", 1.0)],
    ]
    expected = merge.upsert_prices(stored, bar_rows(spark, sum(files, [])))
    table = merge.price_months(spark, scratch)
    merge.upsert_price_months(table, merge.stored_price_events(stored))
    for i in (2, 0, 1, 0):
        merge.upsert_price_months(table, merge.landed_price_events(bar_rows(spark, files[i])))
    got = table.read().select(*merge.RAW_PRICE_COLUMNS)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.select(*merge.RAW_PRICE_COLUMNS).collect()))


def test_macro_months_equal_one_upsert(spark, scratch):
    schema = "fetch_id long, position int, date date, series_id string, metric_name string, value double, extracted_at timestamp_ntz"
    known = dt.datetime(2024, 5, 1)
    first = [(1, 0, D(2024, 1, 1), "S", "s", 1.0, known), (1, 1, D(2024, 2, 1), "S", "s", 2.0, known)]
    second = [(2, 0, D(2024, 2, 1), "S", "s", 2.5, known), (2, 1, None, "S", "s", 9.0, known)]
    table = merge.macro_months(spark, scratch)
    for batch in second, first:
        merge.upsert_macro_months(table, spark.createDataFrame(batch, schema))
    expected = merge.upsert_macro(spark.createDataFrame(first + second, schema)).select(*merge.RAW_MACRO_COLUMNS)
    assert sorted(map(repr, table.read().select(*merge.RAW_MACRO_COLUMNS).collect())) == sorted(map(repr, expected.collect()))


def test_latest_run_applied_by_month_equals_the_whole_load(spark, data_dir):
    for scale in "sf0.001", "odd":
        root = f"{data_dir}/{scale}"
        whole = jobs.load_raw_prices(spark, root).collect()
        assert sorted(map(repr, jobs.upsert_latest_run(spark, root).collect())) == sorted(map(repr, whole))
