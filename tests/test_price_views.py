"""Adjusted prices, missing sessions, unusual moves and macro values as known, on small made-up inputs."""

import datetime as dt
from decimal import Decimal

from tests.helpers import bar_rows, raw_rows, trading_days
from tidemark import schemas
from tidemark.operators.adjusted import adjusted_prices
from tidemark.operators.anomalies import price_anomalies
from tidemark.operators.gaps import price_gaps
from tidemark.operators.returns import daily_returns
from tidemark.operators.staging import stage_prices
from tidemark.operators.unusual import unusual_moves
from tidemark.sources.macro import parse_fetches

D = dt.date


def file_rows(batch, run, ticker, closes, split_on=None):
    """One landed file; a split on ``split_on`` is marked in its own bar."""
    rows = []
    for i, (day, close) in enumerate(closes):
        rows.append((batch, i, run, ticker, f"{day} 00:00:00-05:00", close, None, None, None, 100, 0.5 if day == split_on else 0.0))
    return rows


def test_a_split_gives_no_false_return(spark):
    days = trading_days(D(2024, 1, 1), 8)
    stored = raw_rows(spark, [(d, "A", 100.0 + i) for i, d in enumerate(days[:3])])
    before = file_rows(1, days[4], " a", [(d, 100.0 + i) for i, d in enumerate(days[:5])][1:])
    # The split takes effect on the sixth day: that file's bars, and later ones, are halved.
    after = file_rows(2, days[6], "A", [(d, (100.0 + i) / 2) for i, d in enumerate(days[:7])][3:], split_on=days[5])
    got = {r.date: r for r in adjusted_prices(stored, bar_rows(spark, before + after)).collect()}
    assert [got[d].close for d in days[:7]] == [100.0, 101.0, 102.0, 51.5, 52.0, 52.5, 53.0]
    steps = [got[b].adjusted_close / got[a].adjusted_close - 1 for a, b in zip(days, days[1:7])]
    # No delivery holds both the third and fourth day on the new basis but the first file holds both.
    assert all(abs(s) < 0.02 for s in steps)
    assert got[days[6]].adjusted_close == 53.0
    plain = raw_rows(spark, [(d, "A", r.close) for d, r in got.items()])
    smooth = raw_rows(spark, [(d, "A", r.adjusted_close) for d, r in got.items()])
    assert price_anomalies(plain, lookback_days=None).count() == 1
    assert price_anomalies(smooth, lookback_days=None).count() == 0


def test_a_real_fall_without_an_event_stays(spark):
    days = trading_days(D(2024, 1, 1), 4)
    stored = raw_rows(spark, [(days[0], "A", 100.0), (days[1], "A", 100.0)])
    bars = bar_rows(spark, file_rows(1, days[3], "A", [(days[1], 100.0), (days[2], 50.0)]) + file_rows(2, days[3], "A", [(days[3], float("inf"))]))
    got = {r.date: r.adjusted_close for r in adjusted_prices(stored, bars).collect()}
    assert got == {days[0]: 100.0, days[1]: 100.0, days[2]: 50.0}
    assert adjusted_prices(stored.limit(0), bars.limit(0)).count() == 0


def test_gaps_are_ranges_of_sessions(spark):
    days = trading_days(D(2024, 1, 1), 15)
    holiday = days[4]
    have = {"A": set(days) - {holiday}, "B": set(days) - {holiday, *days[1:4], days[5], days[14]}, "C": set(days[6:]) - {days[8]}}
    staged = stage_prices(raw_rows(spark, [(d, f" {t.lower()}", 10.0) for t, ds in have.items() for d in ds]))
    listed = [("A", D(2023, 1, 1), None), ("B", D(2024, 1, 1), None), ("C", days[7], days[12]), ("NEVER", D(2025, 1, 1), None)]
    rows = [(t, "equity", t, "USD", "-05:00", a, b, True, dt.datetime(2023, 1, 1)) for t, a, b in listed]
    watch = spark.createDataFrame(rows, schemas.WATCHLIST)
    got = sorted((r.ticker, r.first_missing, r.last_missing, r.missing_sessions) for r in price_gaps(staged, watch, days[14]).collect())
    # The holiday lies inside B's gap without counting; C is missing one session while it is listed.
    assert got == [("B", days[1], days[5], 4), ("B", days[14], days[14], 1), ("C", days[8], days[8], 1)]
    assert price_gaps(staged.limit(0), watch, days[14]).count() == 0


def test_each_ticker_has_its_own_bounds(spark):
    rows = []
    for ticker, scale in (("QUIET", 1), ("WILD", 50)):
        rows += [(D(2024, 1, 1) + dt.timedelta(days=i), ticker, Decimal(i + 1) * scale / 100000) for i in range(100)]
        rows += [(D(2024, 5, 6), ticker, Decimal("0.01000")), (D(2024, 5, 7), ticker, None)]
    returns = spark.createDataFrame(rows, "date date, ticker string, daily_return decimal(28,8)")
    got = unusual_moves(returns).where("date >= '2024-05-01'").collect()
    assert [(r.ticker, r.date, r.base_count) for r in got] == [("QUIET", D(2024, 5, 6), 100)]
    assert (got[0].lower_bound, got[0].upper_bound) == (Decimal("0.00001"), Decimal("0.00099"))
