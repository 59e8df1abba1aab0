"""Flattened views of the store's documents.

Documents share an envelope: ``_uri`` is the key, ``_t`` lists type names and
``_p`` holds the properties. These helpers select only the fields the jobs
use, so the Parquet scan reads just those nested columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.text import last_segment
from meterflow.sources import schemas


def scan_documents(spark: SparkSession, path: str, kind: str, fmt: str = "parquet") -> DataFrame:
    """Read documents of one kind ('reading_docs', 'contract_docs', ...) from
    Parquet or JSON with the explicit envelope schema."""
    return spark.read.format(fmt).schema(schemas.TABLE_SCHEMAS[kind]).load(path)


def reading_fields(reading_docs: DataFrame) -> DataFrame:
    """uri, contract, ts and the raw measure text of each reading document."""
    return reading_docs.select(
        F.col("_uri").alias("uri"),
        F.col("_p.contract").alias("contract"),
        F.col("_p.date").alias("ts"),
        F.col("_p.global_kwh").alias("raw"),
    )


def contract_fields(contract_docs: DataFrame) -> DataFrame:
    """contract, consumer, customer_key, provider and display name of each contract."""
    return contract_docs.select(
        F.col("_uri").alias("contract"),
        F.col("_p.consumer").alias("consumer"),
        F.col("_p.customer_key").alias("customer_key"),
        F.col("_p.provider").alias("provider"),
        F.col("_p.display_name").alias("display_name"),
    )


def consumer_fields(consumer_docs: DataFrame) -> DataFrame:
    """consumer URI, e-mail, address area URI and country URI, plus the
    city name and country code taken from their last segments."""
    return consumer_docs.select(
        F.col("_uri").alias("consumer"),
        F.col("_p.email").alias("email"),
        F.col("_p.post_name").alias("post_name"),
        F.col("_p.country").alias("country_uri"),
        last_segment(F.col("_p.post_name")).alias("city"),
        last_segment(F.col("_p.country")).alias("country"),
    )


def area_fields(areas: DataFrame) -> DataFrame:
    """area URI, type names, country URI and name list of each area."""
    return areas.select(
        F.col("_uri").alias("area"),
        F.col("_t").alias("types"),
        F.col("_p.country").alias("country_uri"),
        F.col("_p.name").alias("names"),
    )
