"""Continuous ingestion of device messages with Structured Streaming.

``ingest_device_stream`` reads new device-message files as they land and
stores each micro-batch with the same idempotent step as the batch pulls
(``foreachBatch``): contracts are looked up afresh in every batch, late
messages are always accepted (there is no watermark), and a batch replayed
after a failure adds nothing.

``hourly_device_means`` follows the stored readings as a second stream. Each
batch computes the contract-hours it has readings for anew from all their stored
readings and adds the new means; readers take the newest mean of an hour. So a
late reading updates its hour whatever its delay, no state grows with time, and
a batch run again changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType, TimestampType

from meterflow.functions.periods import hour_of
from meterflow.operators.devices import first_per_instant
from meterflow.operators.rollups import avg_hour
from meterflow.plans.devices import READINGS, STORED_SCHEMA, store_batch
from meterflow.sources import schemas
from meterflow.sources.store import append_records, read_table, restrict_to_partitions

HOURLY = "device_hourly"

HOURLY_SCHEMA = StructType([
    StructField("contract", StringType()),
    StructField("period", TimestampType()),
    StructField("value", DoubleType()),
    StructField("computed_at", TimestampType()),
    StructField("month", DateType()),
])


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def ingest_device_stream(spark: SparkSession, source: str, contract_docs_path: str, store: str,
                         checkpoint: str, available_now: bool = True, interval: str = "5 minutes",
                         files_per_batch: int | None = None, glob: str | None = None) -> StreamingQuery:
    """Start the ingestion stream from the Parquet files under ``source``.

    ``glob`` restricts the files read (``pathGlobFilter``). With
    ``available_now`` the stream processes what is there and stops; otherwise
    it polls every ``interval``.
    """
    reader = spark.readStream.schema(schemas.DEVICE_MESSAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(source)

    def process(batch: DataFrame, batch_id: int) -> None:
        contracts = spark.read.schema(schemas.CONTRACT_DOCS).parquet(contract_docs_path)
        store_batch(spark, batch, contracts, store, f"stream-{batch_id}")

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def hourly_device_means(spark: SparkSession, store: str, checkpoint: str,
                        available_now: bool = True, interval: str = "5 minutes") -> StreamingQuery:
    """Start the stream that keeps the hourly means of the stored readings."""
    source = os.path.join(store, READINGS)

    def renew(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("contract", hour_of("ts").alias("hour")).distinct()
        readings = restrict_to_partitions(read_table(spark, source, STORED_SCHEMA), batch, ("month",)).withColumn(
            "hour", hour_of("ts")).join(touched, ["contract", "hour"], "left_semi")
        hours = avg_hour(first_per_instant(readings)).withColumns({
            "computed_at": F.current_timestamp(), "month": F.trunc("period", "month").cast("date")})
        append_records(hours, os.path.join(store, HOURLY), ("month",))

    writer = (
        spark.readStream.schema(STORED_SCHEMA).parquet(source)
        .writeStream.foreachBatch(renew)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def hourly_means(spark: SparkSession, store: str) -> DataFrame:
    """contract, period, value of the hourly table kept by ``hourly_device_means``."""
    table = read_table(spark, os.path.join(store, HOURLY), HOURLY_SCHEMA)
    if table is None:
        table = spark.createDataFrame([], HOURLY_SCHEMA)
    return table.groupBy("contract", "period").agg(F.max_by("value", "computed_at").alias("value"))
