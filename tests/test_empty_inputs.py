"""Every named query runs on a dataset whose tables are all empty."""

from __future__ import annotations

import inspect
import os
import tempfile

import pytest

from meterflow import jobs
from meterflow.plans import erasure
from meterflow.sources import schemas

NAMES = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    and name not in ("busiest_city", "listed_city_contracts", "contract_rollup", "city_avg", "erase_people")
]


@pytest.fixture(scope="module")
def empty_root(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in schemas.TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", NAMES)
def test_query_runs_on_empty_tables(spark, empty_root, name):
    assert getattr(jobs, name)(spark, empty_root).count() == (3 if name in ("import_dataset", "strict_import") else 0)


def test_nobody_is_erased_from_empty_tables(spark, empty_root):
    removed = jobs.erase_people(spark, empty_root, ["nobody@example.org"])
    assert sorted((r["table_name"], r["removed"]) for r in removed.collect()) == [(name, 0) for name in sorted(erasure.TABLES)]
