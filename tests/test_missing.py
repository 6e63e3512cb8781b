"""Alerts on tickers that a finished run did not deliver, and closest peers, on small made-up inputs."""

import datetime as dt
import random

import numpy as np

from tests.helpers import bar_rows, trading_days
from tidemark import schemas
from tidemark.operators.peers import closest_peers
from tidemark.streaming.missing import stream_missing_tickers

D = dt.date
RUNS = [D(2024, 1, d) for d in (2, 3, 4, 5, 6, 9)]


def land(spark, folder, number, day, ticker):
    """One landed file of one run date."""
    bar_rows(spark, [(number, 0, day, ticker, f"{day} 00:00:00-05:00", 1.0)]).coalesce(1).write.mode("append").parquet(folder)


def test_missing_runs_are_counted_and_survive_a_stop(spark, scratch):
    listed = [("A", D(2023, 1, 1), None, True), ("B", RUNS[0], None, True), ("LATE", RUNS[2], RUNS[3], True), ("OFF", D(2023, 1, 1), None, False)]
    rows = [(t, "equity", t, "USD", "-05:00", a, b, on, dt.datetime(2023, 1, 1)) for t, a, b, on in listed]
    watch = spark.createDataFrame(rows, schemas.WATCHLIST)
    sent = {}

    def run():
        found = stream_missing_tickers(
            spark, f"{scratch}/landed", watch, f"{scratch}/table", f"{scratch}/checkpoint",
            sink=lambda alerts, epoch: sent.__setitem__(epoch, [tuple(r) for r in alerts.collect()]), max_files_per_trigger=2,
        )
        return sorted(tuple(r) for r in found.collect())

    for i, day in enumerate(RUNS[:3]):
        land(spark, f"{scratch}/landed", i, day, "A")
        if i == 0:
            land(spark, f"{scratch}/landed", 10, day, "B")
    assert run() == [(RUNS[1], "B", 1)]
    for i, day in enumerate(RUNS[3:], 3):  # a stop, then the other runs
        land(spark, f"{scratch}/landed", i, day, "A")
        if i == 3:
            land(spark, f"{scratch}/landed", 11, day, "B")
            land(spark, f"{scratch}/landed", 0, RUNS[0], "A")  # a file of a finished run lands again
    expected = [(RUNS[1], "B", 1), (RUNS[2], "B", 2), (RUNS[2], "LATE", 1), (RUNS[3], "LATE", 2), (RUNS[4], "B", 1)]
    assert run() == expected and run() == expected
    assert sorted(sum(sent.values(), [])) == expected


def test_peers_match_plain_correlations(spark, monkeypatch):
    monkeypatch.setattr("tidemark.operators.peers.BLOCK", 5)
    draw, days = random.Random(8), trading_days(D(2024, 1, 1), 60)
    market = {d: draw.gauss(0, 0.01) for d in days}
    rows = []
    for i in range(14):
        for d in days:
            if draw.random() < 0.9:
                rows.append((d, f"T{i:02}", round((i - 3) / 5 * market[d] + draw.gauss(0, 0.01), 8)))
    rows += [(d, "FLAT", 0.001) for d in days] + [(d, "NEW", 0.01 * i) for i, d in enumerate(days[:20])] + [(days[0], "T00", 5.0), (days[1], "T00", None)]
    frame = spark.createDataFrame(rows, "date date, ticker string, daily_return double")
    series = {}
    for d, t, r in rows:
        if r is not None:
            series.setdefault(t, {}).setdefault(d, []).append(r)
    series = {t: {d: r[0] for d, r in s.items() if len(r) == 1} for t, s in series.items()}
    expected = set()
    for t in series:
        found = []
        for p in series:
            shared = sorted(series[t].keys() & series[p].keys())
            if p != t and len(shared) >= 30 and "FLAT" not in (t, p):
                found.append((-np.corrcoef([series[t][d] for d in shared], [series[p][d] for d in shared])[0, 1], p, len(shared)))
        expected |= {(t, p, n) for _, p, n in sorted(found)[:5]}
    assert {(r.ticker, r.peer, r.shared_dates) for r in closest_peers(frame, days[-1]).collect()} == expected
    assert closest_peers(frame.limit(0), days[-1]).count() == 0
