from decimal import Decimal

from tests.helpers import D, raw_rows
from tidemark.operators.anomalies import anomaly_digest, price_anomalies, send_digest


def _pairs(spark, moves):
    rows = []
    for i, (ticker, prev, cur) in enumerate(moves):
        rows += [(D(2024, 1, 8), ticker, prev), (D(2024, 1, 9), ticker, cur)]
    return raw_rows(spark, rows)


def test_threshold_is_strict_on_the_double_ratio(spark):
    raw = _pairs(spark, [("A", 100.0, 110.0), ("B", 100.0, 111.0), ("C", 1.0, 1.1), ("D", 0.0, 5.0), ("E", None, 5.0)])
    out = {r["ticker"]: r["return_pct"] for r in price_anomalies(raw, D(2024, 1, 10)).collect()}
    assert out == {"B": Decimal("11.00"), "C": Decimal("10.00")}


def test_lookback_filters_before_the_lag(spark):
    # Friday 2024-01-05 100, Monday 01-08 150, as_of Tuesday 01-09.
    raw = raw_rows(spark, [(D(2024, 1, 5), "A", 100.0), (D(2024, 1, 8), "A", 150.0)])
    assert price_anomalies(raw, D(2024, 1, 9), lookback_days=3).count() == 0
    assert price_anomalies(raw, D(2024, 1, 9), lookback_days=4).count() == 1
    assert price_anomalies(raw, lookback_days=None).count() == 1


def test_digest_format_and_order(spark):
    raw = raw_rows(
        spark,
        [
            (D(2024, 1, 8), "B", 100.0), (D(2024, 1, 9), "B", 120.0),
            (D(2024, 1, 8), "A", 1.0), (D(2024, 1, 9), "A", 0.5),
            (D(2024, 1, 7), "C", 10.0), (D(2024, 1, 8), "C", 12.125),
        ],
    )
    digest = anomaly_digest(price_anomalies(raw, D(2024, 1, 10)), D(2024, 1, 10)).collect()
    assert len(digest) == 1 and digest[0]["event_count"] == 3
    assert digest[0]["message"] == (
        "Price anomaly detected (3 event(s)):\n"
        "  A on 2024-01-09: -50.00% (close=0.50, prev=1.00)\n"
        "  B on 2024-01-09: 20.00% (close=120.00, prev=100.00)\n"
        "  C on 2024-01-08: 21.25% (close=12.13, prev=10.00)"
    )
    sent = []
    assert send_digest(anomaly_digest(price_anomalies(raw, D(2024, 1, 10)), D(2024, 1, 10)), sent.append) == 1


def test_no_anomalies_no_digest_row(spark):
    raw = raw_rows(spark, [(D(2024, 1, 8), "A", 100.0), (D(2024, 1, 9), "A", 101.0)])
    digest = anomaly_digest(price_anomalies(raw, D(2024, 1, 10)), D(2024, 1, 10))
    assert digest.count() == 0
    assert send_digest(digest, lambda m: None) == 0
