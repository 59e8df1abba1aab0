"""The devices' SQL table, read over JDBC.

Only consumption messages are fetched: the two payload markers are pushed to
the database as ``LIKE '%…%'`` predicates, and ``msg_id`` ranges split the
read into parallel partitions. An optional lower bound on ``msg_id`` is pushed
as well, for incremental pulls. The table is only read, never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.devices import KEY_NAME, VALUE_NAME

COLUMNS = ("msg_id", "email", "project_id", "device_id", "pin", "pintype", "ts", "stringvalue", "doublevalue")


def read_device_rows(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                     num_partitions: int | None = None, lower_id: int | None = None,
                     upper_id: int | None = None, after_id: int | None = None) -> DataFrame:
    """Consumption messages of the device table at ``url``.

    With ``num_partitions`` and the id bounds, the read is split into
    ``msg_id`` ranges read in parallel. ``after_id`` keeps rows with a larger id.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if num_partitions and lower_id is not None and upper_id is not None:
        reader = (
            reader.option("partitionColumn", "msg_id")
            .option("lowerBound", lower_id)
            .option("upperBound", upper_id)
            .option("numPartitions", num_partitions)
        )
    rows = reader.load().select(*COLUMNS)
    payload = F.col("stringvalue")
    rows = rows.where(payload.contains(KEY_NAME) & payload.contains(VALUE_NAME))
    if after_id is not None:
        rows = rows.where(F.col("msg_id") > F.lit(after_id))
    return rows.withColumn("ts", F.col("ts").cast("string"))
