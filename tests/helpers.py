"""Small builders for test inputs."""

import datetime as dt

from tidemark import schemas

D = dt.date
TS = dt.datetime(2024, 1, 10, 1, 0, 0)


def raw_rows(spark, rows):
    """Raw price rows from (date, ticker, close[, high, low, open, volume, dividends])."""
    full = []
    for r in rows:
        date, ticker, close = r[0], r[1], r[2]
        high = r[3] if len(r) > 3 else (None if close is None else close + 1.0)
        low = r[4] if len(r) > 4 else (None if close is None else close - 1.0)
        open_ = r[5] if len(r) > 5 else close
        volume = r[6] if len(r) > 6 else 100
        div = r[7] if len(r) > 7 else 0.0
        full.append((date, ticker, open_, high, low, close, volume, div, 0.0, TS))
    return spark.createDataFrame(full, schemas.RAW_PRICES)


def bar_rows(spark, rows):
    """Vendor bars from (batch_id, row_no, ingest_date, ticker, bar_time, close[, high, low, open, volume, div, extracted_at])."""
    full = []
    for r in rows:
        batch, row_no, ingest, ticker, bar_time, close = r[:6]
        high = r[6] if len(r) > 6 else (None if close is None else close + 1.0)
        low = r[7] if len(r) > 7 else (None if close is None else close - 1.0)
        open_ = r[8] if len(r) > 8 else close
        volume = r[9] if len(r) > 9 else 100
        div = r[10] if len(r) > 10 else 0.0
        extracted = r[11] if len(r) > 11 else TS
        full.append(
            (batch, row_no, ingest, ticker, bar_time, "5d", open_, high, low, close, volume, div, 0.0, extracted)
        )
    return spark.createDataFrame(full, schemas.VENDOR_BARS)


def trading_days(start: dt.date, n: int):
    """The first n weekdays from start."""
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out
