"""Where jobs keep intermediate tables, checkpoints and result folders.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (the same place ``DataFrame.checkpoint`` writes), so
any executor can read what another wrote and lost executors can be replaced
without losing data.  Only a session running in local mode without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions if missing."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="linkpred-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used for the de-duplicated edge set that every later branch of a job
    reads (both sides of the two-hop join, degrees, link markers): the
    source is scanned and parsed once instead of once per branch, and the
    lineage is cut, so a lost executor is recovered from the written files.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_read(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read from there.

    For loops of many rounds: a checkpoint keeps what the planner has derived
    about its columns, which can double from round to round.  A file table
    starts afresh.
    """
    folder = new_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
