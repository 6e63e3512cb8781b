"""Shared helpers: reading the text tables and cutting lineage with written tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.workspace import new_run_folder

KEY = "_document_key"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


#: Stands for a missing id inside Python steps, where pandas would turn whole numbers with a null
#: among them into floats and so change long ids.
NO_ID = -(1 << 63)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def texts(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text)`` alone, null texts as empty and null ids as ``NO_ID``, whatever else the table holds."""
    return documents.select(id_or_none(key).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))


def id_or_none(key: str) -> Column:
    """An id as a long, with ``NO_ID`` for null."""
    return F.coalesce(F.col(key).cast("long"), F.lit(NO_ID))


def identified(frame: DataFrame, key: str = "doc_id") -> DataFrame:
    """``frame`` with ``NO_ID`` as null again."""
    return frame.withColumn(key, F.nullif(F.col(key), F.lit(NO_ID)))


def keyed(documents: DataFrame) -> DataFrame:
    """All columns and a ``KEY``: the doc_id, or for a row without one a large number made from its text."""
    of_text = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    return documents.withColumn(KEY, F.coalesce(F.col("doc_id").cast("long"), of_text))


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` once to a fresh shared folder and read it back.

    Later steps neither recompute it nor depend on the executor that made it.
    """
    folder = new_run_folder(frame.sparkSession, job)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def ascii_lower(column):
    """Lower-case A-Z only."""
    return F.translate(column, UPPER, LOWER)
