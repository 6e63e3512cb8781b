"""Normalizing a vendor price frame to the raw price layout.

Vendor history frames name their columns ``Date`` or ``Datetime``, ``Open``, ``High``,
``Low``, ``Close``, ``Volume`` and, optionally, ``Dividends`` and ``Stock Splits``. The
normalized frame has the raw price layout; the bar date is exchange-local (the first
ten characters of the time text, so a UTC offset never shifts it); the caller supplies
the ticker and the extraction timestamp; absent optional columns become 0 and unknown
columns are dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import bar_date
from tidemark.operators.gate import MissingColumnsError

# Vendor column names and the raw price columns they become.
VENDOR_COLUMNS = {
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
    "Dividends": "dividends",
    "Stock Splits": "stock_splits",
}
REQUIRED_VENDOR_COLUMNS = ["Open", "High", "Low", "Close", "Volume"]


def normalize_history(bars: DataFrame, ticker: str, extracted_at: dt.datetime) -> DataFrame:
    """A vendor history frame of one ticker in the raw price layout."""
    time_column = next((c for c in ("Date", "Datetime") if c in bars.columns), None)
    missing = [c for c in REQUIRED_VENDOR_COLUMNS if c not in bars.columns]
    if time_column is None or missing:
        raise MissingColumnsError(
            "vendor frame lacks " + ", ".join(([] if time_column else ["Date or Datetime"]) + missing)
        )

    def value(name: str, dtype: str, default=None):
        if name in bars.columns:
            return F.col(f"`{name}`").cast(dtype)
        return F.lit(default).cast(dtype)

    return bars.select(
        bar_date(F.col(time_column).cast("string")).alias("date"),
        F.lit(ticker).alias("ticker"),
        value("Open", "double").alias("open"),
        value("High", "double").alias("high"),
        value("Low", "double").alias("low"),
        value("Close", "double").alias("close"),
        value("Volume", "long").alias("volume"),
        value("Dividends", "double", 0.0).alias("dividends"),
        value("Stock Splits", "double", 0.0).alias("stock_splits"),
        F.lit(extracted_at).cast("timestamp_ntz").alias("extracted_at"),
    )
