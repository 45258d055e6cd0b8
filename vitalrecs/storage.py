"""Shared folders for checkpoints and job outputs, and checked broadcasts.

Lineage is cut with reliable checkpoints in the folder the session names in
``spark.checkpoint.dir``; job outputs that a report writes as a side effect go
to fresh sub-folders of the same shared folder unless the caller names one.
When the setting is missing, a session on a local master gets a private
temporary folder; on a cluster the setting is required, because a folder on
one machine's disk is not visible to the executors of another.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a small side may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 100_000


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, making it the context's checkpoint dir."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    base = tempfile.mkdtemp(prefix="vitalrecs-")
    spark.conf.set("spark.checkpoint.dir", base)
    sc.setCheckpointDir(base)
    return base


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job, under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/outputs/{job}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame with a reliable checkpoint, fixing its partitions.

    The frame is persisted first so that writing the checkpoint reads the
    computed partitions instead of computing them a second time; the
    persisted copy is released once the checkpoint exists.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Hint a broadcast only after counting that the side holds at most ``max_rows`` rows.

    Returns the (possibly hinted) frame and whether it was hinted.
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False
