"""Apply landed files to the raw tables incrementally, exactly once per file.

A file stream (``readStream.parquet``) over the landing folder feeds ``foreachBatch``.
The stream's checkpoint records which files were applied, so a restart resumes at the
first unapplied file and a file already seen is not read again.

Storage is a base plus one delta per micro-batch:

* ``{table}/base``: the table the stream started from;
* ``{table}/deltas/epoch={e}``: the rows of micro-batch ``e``, already merged on the key.

Every stored row keeps its key's arrival sequence (last writer and first writer), so the
merge is associative and order-independent: the table is the merge of the base and all
deltas, whatever the micro-batch boundaries or file order, and it equals the one-shot
batch upsert of everything. A micro-batch therefore writes only its own delta, work
proportional to the batch rather than to the table; a replayed micro-batch rewrites the
same delta, and replaying a file changes nothing. Reading merges base and deltas in one
aggregation; ``compact_*`` folds them into a new base folder. The table as of epoch
``e`` is the base plus the deltas up to ``e``.

A write counts only once it is marked as complete under ``{table}/complete``: a base whose
write was interrupted is written again, and readers never see part of a delta.

No watermark is used: an old date may be revised at any time, so nothing is ever
dropped as late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.operators.merge import (
    MACRO_STATE,
    RAW_MACRO_COLUMNS,
    RAW_PRICE_COLUMNS,
    landed_price_events,
    macro_events,
    merge_macro_events,
    merge_price_events,
    price_state_events,
    stored_price_events,
    with_roles,
)
from tidemark.schemas import MACRO_PAYLOADS, VENDOR_BARS
from tidemark.sources.macro import fetch_observations, parse_fetches

DEFAULT_MAX_FILES_PER_TRIGGER = 64
#: Stands for the base where epochs are marked as complete.
BASE = -1


def exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def complete(spark: SparkSession, table_dir: str, epoch: int) -> bool:
    """Whether a base (epoch -1) or a delta was written to its end."""
    mark = f"{table_dir}/complete/epoch={epoch}"
    return exists(spark, mark) and not spark.read.parquet(mark).isEmpty()


def write_marked(
    state: DataFrame,
    table_dir: str,
    path: str,
    epoch: int,
    mode: str = "overwrite",
    deliver: Callable[[int], object] | None = None,
) -> None:
    """Write a base or delta, deliver it if asked to, then write the mark that makes it count."""
    state.write.mode(mode).parquet(path)
    if deliver is not None:
        deliver(epoch)
    mark = state.sparkSession.range(1).coalesce(1)
    mark.write.mode("overwrite").parquet(f"{table_dir}/complete/epoch={epoch}")


def _stored_state(spark: SparkSession, table_dir: str, up_to_epoch: int | None) -> DataFrame:
    """Base and complete deltas (up to an epoch, if given) as one sequence-carrying state."""
    state = spark.read.parquet(f"{table_dir}/base")
    deltas_path = f"{table_dir}/deltas"
    if exists(spark, deltas_path):
        marks = spark.read.parquet(f"{table_dir}/complete").select(F.col("epoch").cast("int").alias("epoch")).distinct()
        deltas = spark.read.schema(f"{state.schema.toDDL()}, epoch int").parquet(deltas_path).join(marks, "epoch", "left_semi")
        if up_to_epoch is not None:
            deltas = deltas.where(F.col("epoch") <= up_to_epoch)
        state = state.unionByName(deltas.drop("epoch"))
    return state


def run_stream(
    source: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    delta_of: Callable[[DataFrame, int], DataFrame],
    deliver: Callable[[int], object] | None = None,
) -> None:
    """Drive ``source`` to completion (available-now trigger), one delta per micro-batch.

    ``deliver`` is called with the epoch of each written delta before that delta counts as complete.
    """

    def apply(batch: DataFrame, epoch_id: int) -> None:
        if complete(batch.sparkSession, table_dir, epoch_id):  # replayed after its delta was written
            return
        write_marked(delta_of(batch, epoch_id), table_dir, f"{table_dir}/deltas/epoch={epoch_id}", epoch_id, deliver=deliver)

    query = (
        source.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- Prices --------------------------------------------------------------------------


def read_price_table(spark: SparkSession, table_dir: str, up_to_epoch: int | None = None) -> DataFrame:
    """The streamed raw price table (base merged with its deltas), raw price layout."""
    events = price_state_events(_stored_state(spark, table_dir, up_to_epoch))
    return merge_price_events(events).select(*RAW_PRICE_COLUMNS)


def compact_price_table(spark: SparkSession, table_dir: str, out_dir: str) -> None:
    """Fold base and deltas into a new base at ``out_dir`` (never over the folder read)."""
    events = price_state_events(_stored_state(spark, table_dir, None))
    write_marked(merge_price_events(events, keep_sequence=True), out_dir, f"{out_dir}/base", BASE, "errorifexists")


def stream_price_files(
    spark: SparkSession,
    landing_dir: str,
    stored: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Merge landed vendor bar files (``vendor_bars`` layout) into the raw price table.

    ``stored`` is the raw table before any landed file; it becomes the base the first
    time the stream runs against ``table_dir``. Returns the table after every file.
    """
    if not complete(spark, table_dir, BASE):
        write_marked(merge_price_events(stored_price_events(stored), keep_sequence=True), table_dir, f"{table_dir}/base", BASE)

    def delta_of(batch: DataFrame, _epoch: int) -> DataFrame:
        return merge_price_events(with_roles(landed_price_events(batch)), keep_sequence=True)

    source = (
        spark.readStream.schema(VENDOR_BARS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    run_stream(source, table_dir, checkpoint_dir, delta_of)
    return read_price_table(spark, table_dir)


# -- Macro ---------------------------------------------------------------------------


def _macro_state_events(state: DataFrame) -> DataFrame:
    return state.select("date", "series_id", "seq", "metric_name", "value", "extracted_at")


def read_macro_table(spark: SparkSession, table_dir: str, up_to_epoch: int | None = None) -> DataFrame:
    """The streamed raw macro table (base merged with its deltas), raw macro layout."""
    events = _macro_state_events(_stored_state(spark, table_dir, up_to_epoch))
    return merge_macro_events(events).select(*RAW_MACRO_COLUMNS)


def compact_macro_table(spark: SparkSession, table_dir: str, out_dir: str) -> None:
    """Fold base and deltas into a new base at ``out_dir`` (never over the folder read)."""
    events = _macro_state_events(_stored_state(spark, table_dir, None))
    write_marked(merge_macro_events(events, keep_sequence=True), out_dir, f"{out_dir}/base", BASE, "errorifexists")


def stream_macro_fetches(
    spark: SparkSession,
    payload_dir: str,
    catalog: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    quarantine_dir: str,
    max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Merge landed macro responses (``macro_payloads`` layout) into the raw macro table.

    Each micro-batch gates its fetches, writes the rejected ones to
    ``{quarantine_dir}/epoch={e}`` and writes its accepted observations, merged on the key
    (last fetch and payload position win), as its delta. Returns the table after every
    fetch.
    """
    if not complete(spark, table_dir, BASE):
        write_marked(spark.createDataFrame([], MACRO_STATE), table_dir, f"{table_dir}/base", BASE)

    def delta_of(batch: DataFrame, epoch: int) -> DataFrame:
        fetches = parse_fetches(batch, catalog)
        (
            fetches.where(~F.col("accepted"))
            .select("fetch_id", "series_id", "run_date", "reason")
            .write.mode("overwrite")
            .parquet(f"{quarantine_dir}/epoch={epoch}")
        )
        return merge_macro_events(macro_events(fetch_observations(fetches)), keep_sequence=True)

    source = (
        spark.readStream.schema(MACRO_PAYLOADS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(payload_dir)
    )
    run_stream(source, table_dir, checkpoint_dir, delta_of)
    return read_macro_table(spark, table_dir)
