"""Corrections of the stored tables: readings added from devices, people erased."""

from __future__ import annotations

import tempfile

import pytest

from meterflow import jobs
from meterflow.operators import readings
from meterflow.plans import backfill
from support import assert_matches_sql, data_dir


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfill_matches_sql(spark, scale):
    assert_matches_sql(jobs.backfill_device_readings(spark, data_dir(scale)), backfill.BACKFILL_DEVICE_READINGS_SQL, data_dir(scale))


def matches(row, emails):
    return row["email"] is not None and row["email"].strip().lower() in emails
