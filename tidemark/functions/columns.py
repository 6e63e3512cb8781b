"""Scalar column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen;
none needs a Python UDF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import PRICE_DECIMAL

# A decimal number as macro providers write it: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, surrounding white space allowed.
# Empty text, 'n/a', 'NaN', 'Infinity' and thousands separators do not match.
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# The value macro providers use for "no observation on this date".
MISSING_VALUE_MARKER = "."


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null, so that it never passes a comparison or orders above numbers."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def bar_date(bar_time: Column | str) -> Column:
    """Exchange-local date of a vendor bar time such as ``2024-01-02T00:00:00+09:00``.

    The date is the first ten characters, so the UTC offset never shifts it; a
    malformed value gives null rather than failing the job.
    """
    c = F.col(bar_time) if isinstance(bar_time, str) else bar_time
    return F.substring(c, 1, 10).try_cast("date")


def normalize_ticker(ticker: Column | str) -> Column:
    """Upper case with leading and trailing white space removed."""
    c = F.col(ticker) if isinstance(ticker, str) else ticker
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def price_decimal(col: Column | str) -> Column:
    """A raw double as ``decimal(18,6)``, rounded half up."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(PRICE_DECIMAL)
