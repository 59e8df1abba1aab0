"""Device readings that never reached the reading store: found, added, and reflected in the stored totals."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.periods import month_stamp
from meterflow.operators import devices, readings
from meterflow.operators.devices import STORED_DEVICE_READINGS_SQL
from meterflow.operators.readings import TYPED_READINGS_SQL
from meterflow.plans.refresh import contract_rollups, refresh_months
from meterflow.session import materialize
from meterflow.sources import schemas
from meterflow.sources.store import append_records

ADDED = "reading_docs"
READING_TYPE = "enercons:EnergyConsumption_0"


def missing_readings(device_rows: DataFrame, contract_docs: DataFrame, typed: DataFrame) -> DataFrame:
    """contract, ts, kwh of device readings whose contract has no reading at that instant."""
    return devices.stored_device_readings(device_rows, contract_docs).join(
        typed.select("contract", "ts"), ["contract", "ts"], "left_anti").select("contract", "ts", "kwh")


def as_documents(found: DataFrame) -> DataFrame:
    """Readings (contract, ts, kwh) as documents of the reading store."""
    uri = F.concat_ws("/", "contract", F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
    return found.select(
        uri.alias("_uri"), F.array(F.lit(READING_TYPE)).alias("_t"),
        F.struct("contract", F.col("ts").alias("date"), F.col("kwh").cast("string").alias("global_kwh")).alias("_p"),
    ).to(schemas.READING_DOCS)


def backfill_device_readings(spark: SparkSession, device_rows: DataFrame, contract_docs: DataFrame, reading_docs: DataFrame,
                             city_contracts: DataFrame, former: str, store: str) -> DataFrame:
    """Add the missing device readings to the new folder ``store`` and refresh the rollups of ``former`` there.

    The documents added lie in ``reading_docs`` under ``store``; together with
    the given ones they are the reading store from now on. Existing readings
    never change. Returns each contract-month that gained readings, with its
    total before and after.
    """
    added_path = os.path.join(store, ADDED)
    append_records(as_documents(missing_readings(device_rows, contract_docs, readings.typed_readings(reading_docs))), added_path)
    added_docs = spark.read.schema(schemas.READING_DOCS).parquet(added_path)
    added = readings.typed_readings(added_docs)
    gained = materialize(spark, added.groupBy("contract", F.trunc("ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("added")))
    refresh_months(spark, readings.typed_readings(reading_docs).unionByName(added), gained.select("contract", "month"),
                   city_contracts, former, store)

    def totals(run: str, name: str) -> DataFrame:
        return contract_rollups(spark, run).where("metric = 'sum' and grain = 'month'").select(
            "contract", "period", F.col("value").alias(name))

    return (gained.select("contract", month_stamp("month").alias("period"), "added")
            .join(totals(store, "total_after"), ["contract", "period"])
            .join(totals(former, "total_before"), ["contract", "period"], "left")
            .select("contract", "period", "added", "total_before", "total_after"))


# The same result in SQL (DuckDB).
BACKFILL_DEVICE_READINGS_SQL = f"""
WITH typed AS ({TYPED_READINGS_SQL}), device AS ({STORED_DEVICE_READINGS_SQL}),
added AS (SELECT contract, ts, kwh FROM device d
          WHERE NOT EXISTS (SELECT 1 FROM typed t WHERE t.contract = d.contract AND t.ts = d.ts)),
every AS (SELECT contract, ts, kwh, true AS old FROM typed UNION ALL SELECT contract, ts, kwh, false FROM added),
hourly AS (SELECT contract, date_trunc('hour', ts) AS h, avg(kwh) AS after, avg(kwh) FILTER (old) AS before,
                  count(*) FILTER (NOT old) AS n FROM every GROUP BY 1, 2)
SELECT contract, CAST(date_trunc('month', h) AS DATE) + 1 AS period, CAST(sum(n) AS BIGINT) AS added,
       sum(before) AS total_before, sum(after) AS total_after
FROM hourly GROUP BY 1, 2 HAVING sum(n) > 0"""
