import datetime as dt
import glob
import math
from decimal import Decimal

import pandas as pd
import numpy as np
import pyarrow.parquet as pq

from tests.helpers import D, raw_rows, trading_days
from tidemark.operators.returns import daily_returns
from tidemark.operators.staging import stage_macro, stage_prices
from tidemark.schemas import RAW_MACRO


def _series(spark, ticker, closes, start=D(2024, 1, 1)):
    days = trading_days(start, len(closes))
    return raw_rows(spark, [(d, ticker, c) for d, c in zip(days, closes)])


def test_staging_normalizes_and_filters(spark):
    raw = raw_rows(
        spark,
        [
            (D(2024, 1, 2), " aapl ", 10.0, 11.0, 9.0, None, None, None),
            (D(2024, 1, 3), "AAPL", 0.0),
            (D(2024, 1, 4), "AAPL", 10.0, None, 9.0),
            (D(2024, 1, 5), "AAPL", 10.0, 9.0, 11.0),
            (D(2024, 1, 8), "AAPL", 10.0, 10.0, 10.0),
            (D(2024, 1, 9), "AAPL", float("nan")),
            (None, "AAPL", 10.0),
        ],
    )
    out = {r["date"]: r for r in stage_prices(raw).collect()}
    assert sorted(out) == [D(2024, 1, 2), D(2024, 1, 8)]
    first = out[D(2024, 1, 2)]
    assert first["ticker"] == "AAPL" and first["open"] is None and first["volume"] is None
    assert first["dividends"] == Decimal("0.000000")


def test_returns_examples(spark):
    out = daily_returns(stage_prices(_series(spark, "A", [100.0, 110.0, 99.0]))).orderBy("date").collect()
    assert [r["daily_return"] for r in out] == [Decimal("0.10000000"), Decimal("-0.10000000")]
    assert [r["daily_return_pct"] for r in out] == [Decimal("10.0000"), Decimal("-10.0000")]

    out = daily_returns(stage_prices(_series(spark, "A", [1000.0, 1001.234496]))).collect()
    assert out[0]["daily_return"] == Decimal("0.00123450")
    assert out[0]["daily_return_pct"] == Decimal("0.1234")


def test_tiny_close_stages_as_zero_and_gives_null_returns(spark):
    out = daily_returns(stage_prices(_series(spark, "A", [1e-7, 5.0]))).collect()
    assert len(out) == 1
    assert out[0]["prev_close"] == Decimal("0.000000")
    assert out[0]["daily_return"] is None and out[0]["daily_return_pct"] is None


def _macro(spark, rows):
    return stage_macro(spark.createDataFrame(
        [(d, s, s.lower(), v, dt.datetime(2024, 2, 1)) for d, s, v in rows], RAW_MACRO))


def _returns_on(spark, days):
    closes = [10.0 + i for i in range(len(days) + 1)]
    all_days = [days[0] - dt.timedelta(days=7)] + list(days)
    return daily_returns(stage_prices(raw_rows(spark, [(d, "A", c) for d, c in zip(all_days, closes)])))
