"""Access to the input tables of one dataset folder.

A dataset folder holds one Parquet table per input, named ``{table}.parquet``
(a file or a folder of part files). Tables are read with explicit schemas so
that column pruning reaches the scan, including nested ``_p`` fields.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterflow.sources import schemas


class Tables:
    """Lazy readers for the tables of one dataset folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.{self.fmt}")

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        schema = schemas.TABLE_SCHEMAS.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(name))

    @property
    def reading_docs(self) -> DataFrame:
        return self.read("reading_docs")

    @property
    def contract_docs(self) -> DataFrame:
        return self.read("contract_docs")

    @property
    def consumer_docs(self) -> DataFrame:
        return self.read("consumer_docs")

    @property
    def areas(self) -> DataFrame:
        return self.read("areas")

    @property
    def device_messages(self) -> DataFrame:
        return self.read("device_messages")

    @property
    def consumer_rows(self) -> DataFrame:
        return self.read("consumer_rows")

    @property
    def contract_rows(self) -> DataFrame:
        return self.read("contract_rows")

    @property
    def consumption_rows(self) -> DataFrame:
        return self.read("consumption_rows")
