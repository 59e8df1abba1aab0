"""Fixtures for the tests of the training-data operators."""

from __future__ import annotations

import pytest


@pytest.fixture
def saved(spark, tmp_path):
    """Save rows as a named Parquet table; returns the folder that holds the tables."""

    def save(name: str, rows, schema: str) -> str:
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return save
