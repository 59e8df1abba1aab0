"""Erasing people from every stored table at their request."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.parse import stripped
from meterflow.operators import devices, readings
from meterflow.plans.refresh import refresh_months
from meterflow.session import materialize, sent_if_few
from meterflow.sources.store import append_records

TABLES = ("consumer_docs", "contract_docs", "reading_docs", "device_messages")


def same_form(email: Column) -> Column:
    """An e-mail as compared: without surrounding white space, in lower case."""
    return F.lower(stripped(email))


def erase_people(spark: SparkSession, tables: dict[str, DataFrame], emails: list[str | None], city_contracts: DataFrame,
                 former: str, store: str) -> DataFrame:
    """Write the four tables to the new folder ``store`` without the people of these e-mails; return what went.

    A person takes along their contracts, those contracts' readings, and the
    device messages that name the e-mail or a contract. The rollups of ``former``
    are refreshed in ``store`` for the periods and cities concerned. The given
    tables stay as they are. Returns, per e-mail and table, the rows removed.
    """
    people_docs, contract_docs, reading_docs, messages = (tables[name] for name in TABLES)
    asked = spark.createDataFrame([(e,) for e in emails], "given string").select(
        same_form(F.col("given")).alias("email")).where("email is not null").distinct()
    people = materialize(spark, people_docs.select(same_form(F.col("_p.email")).alias("email"), F.col("_uri").alias("person")).join(
        asked, "email"))
    contracts = materialize(spark, contract_docs.select(F.col("_uri").alias("contract"), F.col("_p.consumer").alias("person")).join(
        people, "person").select("email", "contract").distinct())
    by_contract = devices.resolve_device_contracts(devices.extract_device_readings(messages), contract_docs).join(
        contracts, "contract").select("email", "msg_id")
    named = messages.select(same_form(F.col("email")).alias("email"), "msg_id").join(asked, "email")
    sent = materialize(spark, by_contract.unionByName(named).distinct())

    def without(name: str, column: str, gone: DataFrame) -> DataFrame:
        keys = sent_if_few(gone.toDF("_key").distinct(), gone)
        kept = tables[name].withColumn("_key", F.col(column)).join(keys, "_key", "left_anti").drop("_key")
        path = os.path.join(store, f"{name}.parquet")
        append_records(kept, path)
        return spark.read.schema(tables[name].schema).parquet(path)

    without("consumer_docs", "_uri", people.select("person"))
    without("contract_docs", "_p.consumer", people.select("person"))
    left = without("reading_docs", "_p.contract", contracts.select("contract"))
    without("device_messages", "msg_id", sent.select("msg_id"))

    gone = sent_if_few(contracts.select("contract").distinct(), contracts)
    touched = readings.typed_readings(reading_docs).select("contract", F.trunc("ts", "month").alias("month")).distinct().join(
        gone, "contract", "left_semi")
    refresh_months(spark, readings.typed_readings(left), touched, city_contracts.join(gone, "contract", "left_anti"), former,
                   store, former_city_contracts=city_contracts)

    per_contract = reading_docs.groupBy(F.col("_p.contract").alias("contract")).agg(F.count(F.lit(1)).alias("n"))
    one = F.lit(1).alias("n")
    removed = (
        people.select("email", F.lit("consumer_docs").alias("table_name"), one)
        .unionByName(contracts.select("email", F.lit("contract_docs").alias("table_name"), one))
        .unionByName(per_contract.join(sent_if_few(contracts, contracts), "contract").select("email", F.lit("reading_docs").alias("table_name"), "n"))
        .unionByName(sent.select("email", F.lit("device_messages").alias("table_name"), one))
        .groupBy("email", "table_name").agg(F.sum("n").alias("removed"))
    )
    every = asked.select("email", F.explode(F.array(*map(F.lit, TABLES))).alias("table_name"))
    return every.join(removed, ["email", "table_name"], "left").select(
        "email", "table_name", F.coalesce("removed", F.lit(0)).cast("long").alias("removed"))
