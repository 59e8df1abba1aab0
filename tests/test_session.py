"""Where jobs keep their folders: under the session's checkpoint folder."""

from __future__ import annotations

import os

import pytest
from meterflow import jobs
from meterflow.session import run_folder, shared_root
from meterflow.sources import schemas


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == (spark.conf.get("spark.checkpoint.dir", None) or root)
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    assert os.path.commonpath([first, root]) == os.path.normpath(root)
    assert spark.sparkContext.getCheckpointDir() is not None


@pytest.fixture
def stored_readings(spark, tmp_path):
    """A folder with one day of readings of 40 contracts."""
    rows = spark.range(960).selectExpr(
        "concat('c', id % 40, '/', id) as _uri", "array('reading') as _t",
        "named_struct('contract', concat('c', id % 40), 'date', timestamp '2024-01-01' + make_interval(0, 0, 0, 0, id div 40), "
        "'global_kwh', '1.5') as _p")
    rows.to(schemas.READING_DOCS).write.parquet(str(tmp_path / "reading_docs.parquet"))
    return str(tmp_path)


GROWING = ["peak_day"]


@pytest.mark.parametrize("name", GROWING)
def test_shuffles_grow_with_the_stored_tables(spark, stored_readings, monkeypatch, name):
    monkeypatch.setattr("meterflow.session.PARTITION_BYTES", 100)
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    try:
        found = getattr(jobs, name)(spark, stored_readings)
        found.collect()
        parts = int(spark.conf.get(key))
        assert parts > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert f", {parts})" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(key)
