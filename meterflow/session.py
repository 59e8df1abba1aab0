"""Session settings and shared folders.

Calendar buckets (hour, day, month, year) follow ``spark.sql.session.timeZone``;
the jobs pin it to UTC. Folders written by jobs live under the cluster's
``spark.checkpoint.dir``, which must be a shared file system on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC calendars, adaptive execution that
# coalesces small shuffle partitions and splits skewed join partitions, and
# microsecond timestamps in the Parquet files the store writes. Readings are long
# texts that compress about twentyfold, so a task is given few compressed bytes:
# that bounds the memory its aggregations and sorts take.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# Stored bytes per partition that a shuffle starts with. Adaptive execution joins
# small partitions but cannot split those of an aggregation or a window.
PARTITION_BYTES = 8_000_000


# A saved frame with no more rows than this is sent whole to every task that joins it.
FEW_ROWS = 100_000

# Context settings, fixed when the session starts: let Spark remove the
# checkpoint files a session saved once nothing refers to them any more.
CONTEXT_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "meterflow", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**CONTEXT_DEFAULTS, **SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def size_shuffles(spark: SparkSession, root: str) -> int:
    """Let shuffles start with partitions in proportion to the files under ``root``; returns their number.

    With a fixed number, the rows of one task would grow with the tables. Only file sizes are read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    stored = files.agg(F.sum("length")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-stored // PARTITION_BYTES))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(parts))
    return parts


def shared_root(spark: SparkSession) -> str:
    """Folder for tables, quarantines and streaming checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without either gets a fresh temporary folder;
    on a cluster an unset value is an error, since executors need a shared path.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="meterflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "lineage"))
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root, unique to this run."""
    return os.path.join(shared_root(spark), "meterflow", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(spark: SparkSession, df, keep_partitioning: bool = False):
    """Write ``df`` to the reliable checkpoint folder and return the saved copy.

    Used where several outputs branch from one expensive frame: they then read
    the saved copy instead of recomputing it, and a lost executor does not
    send the work back to the raw scan.

    An adaptive plan does not pass its final partitioning on to the saved copy.
    With ``keep_partitioning`` the save runs with adaptive execution off, so the
    copy keeps the hash partitioning of the frame (for rollups: by contract) and
    every level computed from it needs no new shuffle. Only for frames without
    joins: adaptive execution is what splits a join's skewed keys. The session
    setting is restored right after.
    """
    shared_root(spark)
    if not keep_partitioning:
        return df.checkpoint(eager=True)
    key = "spark.sql.adaptive.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set(key, previous)


def sent_if_few(df, saved):
    """``df`` for a join: sent whole to every task if the saved frame ``saved`` that it derives from has few rows.

    Spark does not know how small a saved frame is, and would shuffle the large table it meets.
    """
    return F.broadcast(df) if saved.limit(FEW_ROWS + 1).count() <= FEW_ROWS else df
