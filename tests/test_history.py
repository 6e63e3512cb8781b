from decimal import Decimal

from tests.helpers import TS, D, bar_rows, raw_rows
from tidemark import schemas
from tidemark.operators.history import macro_vintages, price_revisions
from tidemark.operators.performance import monthly_performance
from tidemark.operators.report import run_report
from tidemark.operators.staging import stage_prices
from tidemark.streaming.alerts import stream_price_alerts

NAN = float("nan")


def test_revisions_count_changed_sources_only(spark):
    stored = raw_rows(spark, [(D(2024, 1, 2), "A", 10.0), (D(2024, 1, 3), "A", 7.0)])
    day = "2024-01-02 00:00:00+09:00"
    bars = [
        (1, 0, D(2024, 1, 3), "A", day, 99.0), (1, 1, D(2024, 1, 3), "A", day, 10.0),  # the file's last row repeats the close
        (2, 0, D(2024, 1, 4), "A", day, NAN, 1.0, 1.0), (2, 0, D(2024, 1, 4), "A", day, NAN, 1.0, 1.0),  # landed twice
        (3, 0, D(2024, 1, 5), "A", day, None), (4, 0, D(2024, 1, 6), "A", day, 11.0),
        (5, 0, D(2024, 1, 7), "a", day, 50.0), (6, 0, D(2024, 1, 7), "A", "no date", 50.0),
    ]
    got = price_revisions(stored, bar_rows(spark, bars)).collect()
    assert [tuple(r) for r in got] == [(D(2024, 1, 2), "A", 5, 2, 10.0, 11.0, D(2024, 1, 6))]


def test_a_value_that_comes_back_is_a_new_version(spark):
    day, rows = D(2024, 1, 1), []
    for fetch, value in [(1, 5.0), (2, 5.0), (4, 6.0), (5, 5.0), (5, 5.0)]:
        rows.append((fetch, 3, day, "S", value, TS.replace(day=fetch)))
    rows += [(4, 1, day, "S", 9.0, TS.replace(day=4)), (3, 0, None, "S", 1.0, TS)]  # an earlier position; no date
    seen = spark.createDataFrame(rows, "fetch_id long, position int, date date, series_id string, value double, extracted_at timestamp_ntz")
    got = sorted((r.version, r.value, r.known_from.day, r.known_until and r.known_until.day) for r in macro_vintages(seen).collect())
    assert got == [(1, 5.0, 1, 4), (2, 6.0, 4, 5), (3, 5.0, 5, None)]


def test_months_skip_gaps_and_measure_from_the_peak(spark):
    prices = [(D(2024, 1, 2), "A", 200.0), (D(2024, 1, 3), "A", 100.0), (D(2024, 4, 1), "A", 150.0), (D(2024, 4, 1), " a", 50.0)]
    got = sorted(monthly_performance(stage_prices(raw_rows(spark, prices))).collect())
    assert [(r.month, r.trading_days, r.return_pct, r.drawdown_pct) for r in got] == [
        (D(2024, 1, 1), 2, None, Decimal("-50.0000")), (D(2024, 4, 1), 1, Decimal("50.0000"), Decimal("-25.0000")),
    ]


def test_report_covers_days_with_macro_fetches_only(spark):
    bars = bar_rows(spark, [(1, 0, D(2024, 1, 3), "A", "2024-01-02", 5.0), (2, 0, D(2024, 1, 3), "b", "2024-01-02", 0.0)])
    listed = [(t, "equity", t, "USD", "-05:00", D(2020, 1, 1), None, True, TS) for t in "AB"]
    fetches = spark.createDataFrame([(1, D(2024, 1, 4), True), (2, D(2024, 1, 4), False)], "fetch_id long, run_date date, accepted boolean")
    got = run_report(bars, spark.createDataFrame(listed, schemas.WATCHLIST), fetches).collect()
    assert sorted(map(tuple, got)) == [(D(2024, 1, 3), 2, 1, 1, 0, 0, False, False), (D(2024, 1, 4), 0, 0, 2, 2, 1, False, True)]


def test_alerts_survive_a_stop_and_come_once(spark, scratch):
    friday, monday, run = "2024-01-05 00:00-05:00", "2024-01-08 00:00-05:00", D(2024, 1, 9)
    sent = []

    def stream(sink):
        out = stream_price_alerts(spark, f"{scratch}/landed", f"{scratch}/alerts", f"{scratch}/checkpoint", sink, 1)
        return [(r.ticker, r.date, r.batch_id, float(r.return_pct)) for r in out.collect()]

    def interrupted(alerts, epoch):
        raise OSError("sink is down")

    def land(*rows):
        bar_rows(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/landed")

    land((1, 0, run, " a", friday, 100.0), (1, 1, run, " a", monday, 120.0), (2, 0, run, "R", friday, 1.0), (2, 1, run, "R", monday, 0.0))
    try:
        stream(interrupted)
    except Exception:
        pass
    keep = lambda alerts, epoch: sent.extend((epoch, r.ticker, r.batch_id) for r in alerts.collect())
    expected = [("A", D(2024, 1, 8), 1, 20.0)]
    assert stream(keep) == expected
    # A later file restates the move, and one moves by exactly the threshold.
    land((3, 0, run, "A", friday, 100.0), (3, 1, run, "A", monday, 150.0), (4, 0, run, "E", friday, 100.0), (4, 1, run, "E", monday, 110.0))
    assert stream(keep) == expected
    assert sent == [(0, "A", 1)]
