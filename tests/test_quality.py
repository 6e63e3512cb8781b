import pytest

from tests.helpers import D, raw_rows


def _report(df):
    return {(r["check"], r["column"]): (r["unexpected_count"], r["success"]) for r in df.collect()}


def test_no_dividends_gives_no_rows_with_four_columns(spark):
    from tidemark.sources.prices import dividend_history

    out = dividend_history(raw_rows(spark, [(D(2024, 1, 2), "A", 10.0, 11.0, 9.0, 10.0, 1, 0.0),
                                            (D(2024, 1, 3), "A", 10.0, 11.0, 9.0, 10.0, 1, None)]))
    assert out.count() == 0 and out.columns == ["date", "dividend", "ticker", "extracted_at"]
