"""Price-move alerts over the raw price table.

The anomaly scan reads raw doubles (tickers as stored) and uses a strict ``>`` on the
unrounded double ratio, so 100 → 110 is not flagged while 1.0 → 1.1 is. With a
lookback, rows are filtered *before* the lag, so the first bar inside the lookback has
no predecessor and is never flagged: with a 3-day lookback on a Tuesday, an equity's
Friday-to-Monday move is not reported. Pass ``lookback_days=None`` to scan all history.

The digest folds the anomalies of one run into a single alert message. It is one row
by definition; what reaches that row is only the formatted line of each anomaly (the
anomalies of a few days, bounded by the number of tickers), never the price history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.10
DEFAULT_LOOKBACK_DAYS = 3

ANOMALY_COLUMNS = ["ticker", "date", "close", "prev_close", "return_pct"]


def price_anomalies(
    raw_prices: DataFrame,
    as_of: dt.date | str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    lookback_days: int | None = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Bars whose absolute close-to-previous-close move exceeds ``threshold``.

    ``return_pct`` is the ratio times 100, rounded half up to 2 places.
    """
    rows = raw_prices.select("ticker", "date", "close")
    if lookback_days is not None:
        if as_of is None:
            raise ValueError("as_of is required with a lookback")
        rows = rows.where(F.col("date") >= F.date_sub(F.lit(as_of).cast("date"), lookback_days))
    w = Window.partitionBy("ticker").orderBy("date")
    with_prev = rows.withColumn("prev_close", F.lag("close").over(w))
    ratio = (F.col("close") - F.col("prev_close")) / F.col("prev_close")
    flagged = with_prev.where(
        F.col("prev_close").isNotNull() & (F.col("prev_close") != 0) & (F.abs(ratio) > threshold)
    )
    return flagged.select(
        "ticker",
        "date",
        "close",
        "prev_close",
        F.round(ratio * 100, 2).cast("decimal(38,2)").alias("return_pct"),
    )


def _two_places(col: str) -> F.Column:
    return F.format_string("%.2f", F.round(F.col(col), 2))


def anomaly_digest(anomalies: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One alert row (as_of, event_count, message) when there are anomalies, else none.

    Lines run newest date first, ties by ticker in binary order; every anomaly is listed.
    """
    line = F.format_string(
        "  %s on %s: %s%% (close=%s, prev=%s)",
        F.col("ticker"),
        F.date_format("date", "yyyy-MM-dd"),
        F.col("return_pct").cast("string"),
        _two_places("close"),
        _two_places("prev_close"),
    )
    # Sort key: date descending (as negated epoch days), then ticker ascending.
    entries = anomalies.select(
        F.struct(
            (-F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))).alias("k1"),
            F.col("ticker").alias("k2"),
            line.alias("line"),
        ).alias("e")
    )
    folded = entries.agg(
        F.count(F.lit(1)).alias("event_count"),
        F.array_sort(F.collect_list("e")).alias("entries"),
    ).where(F.col("event_count") > 0)
    header = F.format_string("Price anomaly detected (%d event(s)):", F.col("event_count"))
    message = F.concat_ws(
        "\n", header, F.array_join(F.transform("entries", lambda e: e["line"]), "\n")
    )
    return folded.select(
        F.lit(as_of).cast("date").alias("as_of"),
        F.col("event_count").cast("long").alias("event_count"),
        message.alias("message"),
    )


def send_digest(digest: DataFrame, sink) -> int:
    """Hand each digest message to ``sink`` (a callable taking the message text).

    Nothing is sent when there is no row. Returns the number of messages sent.
    """
    sent = 0
    for row in digest.select("message").toLocalIterator():
        sink(row["message"])
        sent += 1
    return sent
