"""Alert on expected tickers that a finished run did not deliver, as files land.

A run date is finished once a file of a later one arrives. Each micro-batch reads the state that the one
before it left, judges the run dates it finishes and writes its alerts and the new state as
``{table}/deltas/epoch={e}``. The state is what landed on the open run date and how many runs in a row each
missing ticker has been missing, so it is as small as one run, however long the stream has been going.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.completeness import expected_tickers
from tidemark.schemas import VENDOR_BARS
from tidemark.streaming.ingest import DEFAULT_MAX_FILES_PER_TRIGGER, exists, run_stream

ROWS = "kind string, ingest_date date, ticker string, missed_runs bigint"
#: An alert; a ticker that landed on a run date still open; a ticker missing on the last finished run date.
ALERT, LANDED, MISSING = "alert", "landed", "missing"
#: The last finished run date.
FINISHED = "finished"


def judge(landed: DataFrame, state: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Alerts of the run dates that newly ``landed`` files finish, and the state after them.

    Files of run dates finished before change nothing.
    """
    known = lambda kind: state.where(F.col("kind") == kind)
    done = known(FINISHED).agg(F.max("ingest_date")).first()[0]
    fresh = landed.select("ingest_date", "ticker")
    if done is not None:
        fresh = fresh.where(F.col("ingest_date") > F.lit(done))
    files = fresh.union(known(LANDED).select("ingest_date", "ticker")).distinct()
    last = files.agg(F.max("ingest_date")).first()[0]
    if last is None:  # nothing but files of finished run dates
        return state.where(F.col("kind") != ALERT)
    row = lambda kind, rows, missed=F.lit(None): rows.select(
        F.lit(kind).alias("kind"), "ingest_date", "ticker", missed.cast("bigint").alias("missed_runs")
    )
    is_open = F.col("ingest_date") == F.lit(last)
    closed = files.where(~is_open)
    runs = closed.select("ingest_date").distinct()
    if runs.isEmpty():
        return row(LANDED, files).unionByName(state.where(F.col("kind").isin(MISSING, FINISHED)))
    numbered = runs.withColumn("run", F.row_number().over(Window.orderBy("ingest_date")))  # one micro-batch's run dates
    absent = expected_tickers(watchlist, runs).join(closed, ["ingest_date", "ticker"], "left_anti").join(numbered, "ingest_date")
    by_ticker = Window.partitionBy("ticker").orderBy("run")
    streak = absent.withColumn("before", F.col("run") - F.row_number().over(by_ticker))  # alike within unbroken runs
    in_row = F.row_number().over(Window.partitionBy("ticker", "before").orderBy("run"))
    carried = known(MISSING).select("ticker", F.col("missed_runs").alias("carried"))
    missed = F.col("in_row") + F.when(F.col("before") == 0, F.coalesce("carried", F.lit(0))).otherwise(0)
    alerts = row(ALERT, streak.withColumn("in_row", in_row).join(carried, "ticker", "left"), missed)
    end = runs.agg(F.max("ingest_date").alias("ingest_date")).withColumn("ticker", F.lit(None).cast("string"))
    still = alerts.join(end.select("ingest_date"), "ingest_date", "left_semi")
    return alerts.unionByName(row(MISSING, still, F.col("missed_runs"))).unionByName(row(FINISHED, end)).unionByName(row(LANDED, files.where(is_open)))


def stream_missing_tickers(
    spark: SparkSession,
    landing_dir: str,
    watchlist: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    sink: Callable[[DataFrame, int], object] | None = None,
    max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """``(ingest_date, ticker, missed_runs)`` for each expected ticker that a finished run did not deliver.

    Files must land run date by run date. ``missed_runs`` counts the runs in a row up to this one on which the
    ticker was expected and missing. ``sink`` gets each micro-batch's alerts with the micro-batch's number; after a
    stop between delivery and its record, the same alerts come again under the same number, so a sink that
    overwrites by number neither repeats nor loses any.
    """
    of_epoch = lambda epoch: f"{table_dir}/deltas/epoch={epoch}"
    columns = ["ingest_date", "ticker", "missed_runs"]

    def read(path: str) -> DataFrame:
        return spark.read.schema(ROWS).parquet(path) if exists(spark, path) else spark.createDataFrame([], ROWS)

    def delta_of(batch: DataFrame, epoch: int) -> DataFrame:
        return judge(batch.select("ingest_date", "ticker").distinct(), read(of_epoch(epoch - 1)), watchlist)

    def deliver(epoch: int) -> None:
        sink(read(of_epoch(epoch)).where(F.col("kind") == ALERT).select(*columns), epoch)

    source = spark.readStream.schema(VENDOR_BARS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    run_stream(source, table_dir, checkpoint_dir, delta_of, deliver if sink else None)
    return read(f"{table_dir}/deltas").where(F.col("kind") == ALERT).select(*columns)
