import datetime as dt
import random


from tests.helpers import D, TS, bar_rows, raw_rows
from tidemark.operators.merge import (
    RAW_PRICE_COLUMNS,
    landed_price_events,
    merge_price_events,
    price_state_events,
    stored_price_events,
    upsert_macro,
    upsert_prices,
    with_roles,
)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*RAW_PRICE_COLUMNS).collect())


def test_conflict_updates_prices_but_keeps_first_dividends(spark):
    stored = raw_rows(spark, [(D(2024, 1, 2), "AAPL", 100.0, 101.0, 99.0, 100.0, 10, 0.0)])
    landed = bar_rows(
        spark, [(5, 0, D(2024, 1, 3), "AAPL", "2024-01-02 00:00:00-05:00", 101.0, 102.0, 100.0, 100.5, 11, 0.25)]
    )
    out = upsert_prices(stored, landed).collect()
    assert len(out) == 1
    assert out[0]["close"] == 101.0 and out[0]["volume"] == 11
    assert out[0]["dividends"] == 0.0


def test_later_batch_wins_even_with_older_extracted_at_and_null_open(spark):
    later = dt.datetime(2024, 1, 1)
    landed = bar_rows(
        spark,
        [
            (1, 0, D(2024, 1, 3), "AAPL", "2024-01-02T00:00:00-05:00", 100.0, 101.0, 99.0, 100.0, 5, 0.0, TS),
            (2, 0, D(2024, 1, 4), "AAPL", "2024-01-02T00:00:00-05:00", 102.0, 103.0, 101.0, None, 6, 0.0, later),
        ],
    )
    stored = raw_rows(spark, [])
    out = upsert_prices(stored, landed).collect()
    assert len(out) == 1
    assert out[0]["close"] == 102.0 and out[0]["open"] is None
    assert out[0]["extracted_at"] == later


def test_landed_insert_gives_zero_for_null_dividends_stored_keeps_null(spark):
    stored = raw_rows(spark, [(D(2024, 1, 2), "MSFT", 50.0, 51.0, 49.0, 50.0, 1, None)])
    landed = bar_rows(
        spark,
        [
            (1, 0, D(2024, 1, 4), "AAPL", "2024-01-03 00:00:00-05:00", 100.0, 101.0, 99.0, 100.0, 5, None),
            (1, 1, D(2024, 1, 4), "MSFT", "2024-01-02 00:00:00-05:00", 52.0, 53.0, 51.0, 52.0, 5, 0.3),
        ],
    )
    out = {r["ticker"]: r for r in upsert_prices(stored, landed).collect()}
    assert out["AAPL"]["dividends"] == 0.0
    assert out["MSFT"]["dividends"] is None and out["MSFT"]["close"] == 52.0


def test_nan_becomes_null_and_null_keys_are_rejected(spark):
    landed = bar_rows(
        spark,
        [
            (1, 0, D(2024, 1, 4), "AAPL", "2024-01-03 00:00:00-05:00", float("nan")),
            # Made-up malformed bar time: the key date is unparseable.
            (1, 1, D(2024, 1, 4), "AAPL", "garbage", 10.0),
        ],
    )
    out = upsert_prices(raw_rows(spark, []), landed).collect()
    assert len(out) == 1 and out[0]["close"] is None


def test_offset_never_shifts_the_bar_date(spark):
    landed = bar_rows(spark, [(1, 0, D(2024, 1, 3), "X.KX", "2024-01-02T00:00:00+09:00", 10.0)])
    assert upsert_prices(raw_rows(spark, []), landed).first()["date"] == D(2024, 1, 2)


def _random_bars(spark, seed=7):
    rnd = random.Random(seed)
    rows = []
    for batch in range(30):
        ticker = rnd.choice(["AAPL", "MSFT", " aapl"])
        for pos in range(5):
            day = D(2024, 1, 1) + dt.timedelta(days=rnd.randrange(12))
            close = rnd.choice([None, float("nan"), rnd.uniform(1, 100)])
            rows.append((batch, pos, D(2024, 1, 20), ticker, f"{day} 00:00:00-05:00", close, 200.0, 0.5,
                         rnd.uniform(1, 100), rnd.randrange(1000), rnd.choice([None, 0.0, 0.1])))
    return rows


def test_merge_ignores_input_order_partitioning_and_copies(spark):
    rows = _random_bars(spark)
    stored = raw_rows(spark, [(D(2024, 1, 3), "AAPL", 10.0), (D(2024, 1, 4), "MSFT", 20.0, 21.0, 19.0, 20.0, 1, None)])
    expected = _rows(upsert_prices(stored, bar_rows(spark, rows)))
    shuffled = rows + rows[:40]  # a file landed twice
    random.Random(3).shuffle(shuffled)
    landed = bar_rows(spark, shuffled).repartition(5)
    assert _rows(upsert_prices(stored, landed)) == expected


def test_incremental_merge_equals_one_batch_and_replay_changes_nothing(spark):
    rows = _random_bars(spark, seed=11)
    stored = raw_rows(spark, [(D(2024, 1, 3), "AAPL", 10.0)])
    expected = _rows(upsert_prices(stored, bar_rows(spark, rows)))

    state = merge_price_events(stored_price_events(stored), keep_sequence=True)
    # Apply batches out of order, then replay the latest one.
    chunks = [rows[75:], rows[:40], rows[40:75], rows[75:]]
    for chunk in chunks:
        events = price_state_events(state).unionByName(with_roles(landed_price_events(bar_rows(spark, chunk))))
        state = merge_price_events(events, keep_sequence=True)
        state = spark.createDataFrame(state.collect(), state.schema)
    assert _rows(state) == expected


def test_macro_upsert_last_fetch_and_position_win(spark):
    obs = spark.createDataFrame(
        [
            (10, 0, D(2024, 1, 1), "GDP", "gdp", 1.0, TS),
            (12, 3, D(2024, 1, 1), "GDP", "gdp", 2.0, TS),
            (11, 9, D(2024, 1, 1), "GDP", "gdp", 3.0, TS),
            (11, 0, D(2024, 2, 1), "GDP", "gdp", -4.0, TS),
        ],
        "fetch_id long, position int, date date, series_id string, metric_name string, value double, extracted_at timestamp_ntz",
    )
    out = {r["date"]: r["value"] for r in upsert_macro(obs).collect()}
    assert out == {D(2024, 1, 1): 2.0, D(2024, 2, 1): -4.0}
