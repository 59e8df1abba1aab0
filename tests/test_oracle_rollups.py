"""Readings and contract rollups agree with SQL statements of the same results on the small
dataset and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from support import assert_matches_sql
from meterflow import jobs
from meterflow.operators import readings as R
from meterflow.operators import rollups as U

CASES = {
    "typed_readings": (jobs.typed_readings, R.TYPED_READINGS_SQL),
    "rejected_readings": (jobs.rejected_readings, R.REJECTED_READINGS_SQL),
    "duplicate_reading_ids": (jobs.duplicate_reading_ids, R.DUPLICATE_READING_IDS_SQL),
    "orphan_stored_readings": (jobs.orphan_stored_readings, R.ORPHAN_STORED_READINGS_SQL),
    "contracts_without_readings": (jobs.contracts_without_readings, R.CONTRACTS_WITHOUT_READINGS_SQL),
    "contract_avg_hour": (jobs.contract_avg_hour, U.CONTRACT_AVG_HOUR_SQL),
    "contract_avg_day": (jobs.contract_avg_day, U.CONTRACT_AVG_DAY_SQL),
    "contract_sum_day": (jobs.contract_sum_day, U.CONTRACT_SUM_DAY_SQL),
    "contract_avg_month": (jobs.contract_avg_month, U.CONTRACT_AVG_MONTH_SQL),
    "contract_sum_month": (jobs.contract_sum_month, U.CONTRACT_SUM_MONTH_SQL),
    "contract_avg_year": (jobs.contract_avg_year, U.CONTRACT_AVG_YEAR_SQL),
    "contract_sum_year": (jobs.contract_sum_year, U.CONTRACT_SUM_YEAR_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small(spark, small_root, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, small_root), sql, small_root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd(spark, odd_root, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, odd_root), sql, odd_root)


@pytest.mark.parametrize("name", ["contract_avg_hour", "contract_avg_day", "contract_sum_month", "contract_avg_year"])
def test_larger_dataset(spark, name):
    from support import data_dir

    job, sql = CASES[name]
    root = data_dir("sf0.01")
    assert_matches_sql(job(spark, root), sql, root)
