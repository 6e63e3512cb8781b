"""Column-level building blocks shared by the operators (all JVM-side expressions)."""

from tidemark.functions.columns import (
    bar_date,
    nan_to_null,
    normalize_ticker,
    price_decimal,
)

__all__ = [
    "bar_date",
    "nan_to_null",
    "normalize_ticker",
    "price_decimal",
]
