"""Where jobs write: a fresh folder under the cluster's shared checkpoint folder.

Jobs that write tables take an explicit output folder; when none is given they use a new
folder under ``spark.checkpoint.dir``, which a cluster points at shared storage. The
setting is read from the session, never invented here.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


class WorkspaceError(RuntimeError):
    """The session names no shared folder to write to."""


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise WorkspaceError("spark.checkpoint.dir is not set; pass an output folder explicitly")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used: ``{shared}/tidemark/{job}/{utc-stamp}-{random}``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/tidemark/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` as a new version in a folder no earlier run used, and read it back."""
    folder = new_run_folder(frame.sparkSession, job)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
