"""Alert on large session moves as price files land, each move once.

A landed file holds a ticker's last few bars, so each file is judged alone and weekend gaps are
seen. Micro-batches write their alerts as ``{table}/deltas/epoch={e}``; the alert of a ticker and
date is the one from the smallest file number, whatever the micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import bar_date, nan_to_null, normalize_ticker
from tidemark.operators.anomalies import DEFAULT_LOOKBACK_DAYS, DEFAULT_THRESHOLD
from tidemark.operators.gate import gate_aggregates
from tidemark.schemas import VENDOR_BARS
from tidemark.streaming.ingest import DEFAULT_MAX_FILES_PER_TRIGGER, exists, run_stream

ALERTS = "ticker string, date date, batch_id bigint, close double, prev_close double, return_pct decimal(38,2)"
ALERT_KEY = ["ticker", "date"]


def first_alerts(alerts: DataFrame) -> DataFrame:
    """One alert per ticker and date, from the smallest file number."""
    values = ["close", "prev_close", "return_pct"]
    return alerts.groupBy(*ALERT_KEY).agg(
        F.min("batch_id").alias("batch_id"), *[F.min_by(c, "batch_id").alias(c) for c in values]
    )


def file_alerts(
    bars: DataFrame, threshold: float = DEFAULT_THRESHOLD, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Moves above ``threshold`` between neighbouring dates of each accepted file.

    Only dates from ``lookback_days`` before the file's run date alert. The last row of a date
    counts; files that fail the bar gate and null closes give no alert.
    """
    days = bars.groupBy("batch_id", bar_date("bar_time").alias("date")).agg(
        F.min("ticker").alias("ticker"),
        F.min("ingest_date").alias("ingest_date"),
        F.max_by(nan_to_null("close"), "row_no").alias("close"),
        *gate_aggregates(),
    )
    in_file = Window.partitionBy("batch_id")
    accepted = days.withColumn("rejects", F.count("reason").over(in_file)).where((F.col("rejects") == 0) & F.col("date").isNotNull())
    moves = accepted.withColumn("prev_close", F.lag("close").over(in_file.orderBy("date")))
    ratio = F.try_divide(F.col("close") - F.col("prev_close"), F.col("prev_close"))
    found = moves.where((F.col("date") >= F.date_sub("ingest_date", lookback_days)) & (F.abs(ratio) > threshold))
    return first_alerts(
        found.select(
            normalize_ticker("ticker").alias("ticker"),
            "date",
            "batch_id",
            "close",
            "prev_close",
            F.round(ratio * 100, 2).cast("decimal(38,2)").alias("return_pct"),
        )
    )


def stream_price_alerts(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    sink: Callable[[DataFrame, int], object] | None = None,
    max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Alerts of every landed vendor bar file (``vendor_bars`` layout), one per ticker and date.

    ``sink`` gets the alerts that no earlier micro-batch gave, with the micro-batch's number.
    After a stop between delivery and its record, the same alerts come again under the same
    number, so a sink that overwrites by number neither repeats nor loses any. Rows of one file
    number must land in one file.
    """

    def written() -> DataFrame:
        if not exists(spark, f"{table_dir}/deltas"):  # no file has landed yet
            return spark.createDataFrame([], f"{ALERTS}, epoch int")
        return spark.read.schema(f"{ALERTS}, epoch int").parquet(f"{table_dir}/deltas")

    def deliver(epoch: int) -> None:
        known = written().where(F.col("epoch") < epoch)
        sink(written().where(F.col("epoch") == epoch).drop("epoch").join(known, ALERT_KEY, "left_anti"), epoch)

    source = (
        spark.readStream.schema(VENDOR_BARS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    )
    run_stream(source, table_dir, checkpoint_dir, lambda batch, _epoch: file_alerts(batch), deliver if sink else None)
    return first_alerts(written()).select(*[c.split()[0] for c in ALERTS.split(", ")])
