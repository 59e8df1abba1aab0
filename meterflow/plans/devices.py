"""Storing device readings: the shared batch step and incremental pulls.

Store layout under ``store``:

* ``device_readings``: contract, ts, kwh, msg_id, partitioned by ``month``
  (month of ts). Of the rows that share contract and ts, readers take the one
  with the smallest msg_id, so batches may arrive in any order
* ``quarantine/device_messages``: resolved messages with an unreadable time
  or value, in one folder per ``batch``
* ``reports/orphan_device_keys``: customer_key, n_messages, in one folder per ``batch``
* ``progress/device_pull``: the ids of all messages that pulls have covered

The source table is only read, never modified. Every step is idempotent: a
batch processed twice adds no reading (candidates are anti-joined with the
stored instants of the months they touch) and no second report.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from meterflow.functions.parse import device_instant
from meterflow.operators import devices
from meterflow.session import materialize
from meterflow.sources.store import append_records, read_table, restrict_to_partitions

READINGS = "device_readings"
QUARANTINE = os.path.join("quarantine", "device_messages")
ORPHANS = os.path.join("reports", "orphan_device_keys")
PROGRESS = os.path.join("progress", "device_pull")

STORED_SCHEMA = StructType([
    StructField("contract", StringType()),
    StructField("ts", TimestampType()),
    StructField("kwh", DoubleType()),
    StructField("msg_id", LongType()),
    StructField("month", DateType()),
])


def stored_readings(spark: SparkSession, store: str) -> DataFrame:
    """The stored device readings (contract, ts, kwh, msg_id), one per contract and instant."""
    table = read_table(spark, os.path.join(store, READINGS), STORED_SCHEMA)
    if table is None:
        table = spark.createDataFrame([], STORED_SCHEMA)
    return devices.first_per_instant(table)


def store_batch(spark: SparkSession, rows: DataFrame, contract_docs: DataFrame, store: str,
                batch: str) -> int:
    """Process one batch of device rows; returns the number of readings added.

    Contracts are looked up afresh from ``contract_docs`` on every call. The
    extracted messages feed three outputs, so they are kept (memory, then
    disk) for the duration of the batch instead of being re-read three times.
    """
    extracted = devices.extract_device_readings(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _store_extracted(spark, extracted, contract_docs, store, batch)
    finally:
        extracted.unpersist()


def _store_extracted(spark: SparkSession, extracted: DataFrame, contract_docs: DataFrame, store: str,
                     batch: str) -> int:
    resolved = devices.resolved_messages(extracted, contract_docs)
    candidates = devices.first_per_instant(devices.device_readings(resolved)).withColumn(
        "month", F.trunc("ts", "month"))
    path = os.path.join(store, READINGS)
    existing = read_table(spark, path, STORED_SCHEMA)
    if existing is not None:
        known = restrict_to_partitions(existing, candidates, ("month",)).alias("known")
        same = [F.col(f"known.{c}") == F.col(f"new.{c}") for c in ("month", "contract", "ts")]
        candidates = candidates.alias("new").join(known, [*same, F.col("known.msg_id") <= F.col("new.msg_id")], "left_anti")
    added = append_records(candidates.select("contract", "ts", "kwh", "msg_id", "month"), path, ("month",))

    _report_once(spark, devices.rejected_device_messages(resolved), os.path.join(store, QUARANTINE), batch)
    _report_once(spark, devices.orphan_device_keys(extracted, contract_docs), os.path.join(store, ORPHANS), batch)
    return added


def _report_once(spark: SparkSession, rows: DataFrame, path: str, batch: str) -> None:
    """Write a batch's report to its own folder, unless an earlier attempt did."""
    folder = os.path.join(path, f"batch={batch}")
    written = read_table(spark, folder, rows.schema)
    if written is None or written.isEmpty():
        append_records(rows, folder)


QUARANTINE_SCHEMA = StructType([StructField("msg_id", LongType())] + [
    StructField(name, StringType()) for name in ("contract", "ts_text", "consumption", "reason", "batch")])
ORPHANS_SCHEMA = StructType([
    StructField("customer_key", StringType()), StructField("n_messages", LongType()),
    StructField("batch", StringType())])
PROGRESS_SCHEMA = StructType([StructField("msg_id", LongType())])


def quarantined_messages(spark: SparkSession, store: str) -> DataFrame | None:
    """Rows of the device-message quarantine."""
    return read_table(spark, os.path.join(store, QUARANTINE), QUARANTINE_SCHEMA)


def orphan_reports(spark: SparkSession, store: str) -> DataFrame | None:
    """Orphan key counts of every batch."""
    return read_table(spark, os.path.join(store, ORPHANS), ORPHANS_SCHEMA)


def pull_new_device_rows(spark: SparkSession, device_rows: DataFrame, contract_docs: DataFrame,
                         store: str) -> DataFrame:
    """Load the device rows not loaded by earlier pulls; return the stored table.

    Rows may be committed late with smaller ids than rows already loaded, so
    every covered id is kept, not just the largest. The rows to load are saved
    first: those that arrive during the pull wait for the next one. Progress is
    recorded only after the rows are stored; a pull that fails half-way is
    simply repeated.
    """
    progress = os.path.join(store, PROGRESS)
    covered = read_table(spark, progress, PROGRESS_SCHEMA)
    pending = materialize(spark, device_rows if covered is None else device_rows.join(covered, "msg_id", "left_anti"))
    rows = pending.agg(F.count("msg_id").alias("n"), F.bit_xor(F.xxhash64("msg_id")).alias("ids")).first()
    if rows["n"]:
        # The same rows make the same name, so a repeated pull does not report twice.
        store_batch(spark, pending, contract_docs, store, f"pull-{rows['n']}-{rows['ids'] % 2**64:x}")
        append_records(pending.select("msg_id"), progress)
    return stored_readings(spark, store)


def pull_device_rows_since(spark: SparkSession, device_rows: DataFrame, contract_docs: DataFrame,
                           store: str, since: dt.datetime) -> DataFrame:
    """Load the device rows whose valid time is at or after ``since`` (UTC).

    Older rows are not loaded however late they arrive. A rerun adds nothing.
    A naive ``since`` is read as UTC, whatever the local zone of the caller.
    """
    if since.tzinfo is None:
        since = since.replace(tzinfo=dt.timezone.utc)
    recent = device_rows.where(device_instant("ts") >= F.lit(since))
    store_batch(spark, recent, contract_docs, store, f"since-{since.astimezone(dt.timezone.utc):%Y%m%dT%H%M%S.%f}")
    return stored_readings(spark, store)
