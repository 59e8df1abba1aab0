"""City, indicator and series queries agree with SQL statements of the same results."""

from __future__ import annotations

import pytest

from support import assert_matches_sql
from meterflow import jobs
from meterflow.operators import indicators as I
from meterflow.operators import providers as V
from meterflow.operators import series as S
from meterflow.operators import territory as T

CASES = {
    "municipalities": (jobs.municipalities, T.MUNICIPALITIES_SQL),
    "list_cities": (jobs.list_cities, T.LIST_CITIES_SQL),
    "contract_cities": (jobs.contract_cities, T.CONTRACT_CITIES_SQL),
    "city_contracts": (jobs.city_contracts, T.CITY_CONTRACTS_SQL),
    "city_avg_day": (jobs.city_avg_day, T.CITY_AVG_DAY_SQL),
    "city_avg_month": (jobs.city_avg_month, T.CITY_AVG_MONTH_SQL),
    "city_avg_year": (jobs.city_avg_year, T.CITY_AVG_YEAR_SQL),
    "city_avg_day_substring": (jobs.city_avg_day_substring, T.CITY_AVG_DAY_SUBSTRING_SQL),
    "all_city_averages": (jobs.all_city_averages, T.ALL_CITY_AVERAGES_SQL),
    "city_series": (jobs.city_series, T.CITY_SERIES_DAY_SQL),
    "city_overview": (jobs.city_overview, T.CITY_OVERVIEW_SQL),
    "available_years": (jobs.available_years, T.AVAILABLE_YEARS_SQL),
    "approx_city_day_contracts": (jobs.approx_city_day_contracts, T.APPROX_CITY_DAY_CONTRACTS_SQL),
    "monthly_trend": (jobs.monthly_trend, I.MONTHLY_TREND_SQL),
    "monthly_trend_same_year": (jobs.monthly_trend_same_year, I.MONTHLY_TREND_SAME_YEAR_SQL),
    "peak_day": (jobs.peak_day, I.PEAK_DAY_SQL),
    "peak_month": (jobs.peak_month, I.PEAK_MONTH_SQL),
    "latest_daily_average": (jobs.latest_daily_average, I.LATEST_DAILY_AVERAGE_SQL),
    "latest_period_rows": (jobs.latest_period_rows, I.LATEST_PERIOD_ROWS_MONTH_SQL),
    "contract_overview": (jobs.contract_overview, I.CONTRACT_OVERVIEW_SQL),
    "contract_series": (jobs.contract_series, S.CONTRACT_SERIES_SUM_DAY_SQL),
    "series_for_year": (jobs.series_for_year, S.SERIES_FOR_FIRST_YEAR_SUM_DAY_SQL),
    "labelled_series": (jobs.labelled_series, S.LABELLED_SERIES_SUM_MONTH_SQL),
    "series_pages": (jobs.series_pages, S.SERIES_PAGES_SUM_DAY_SQL),
    "first_rows": (jobs.first_rows, S.FIRST_ROWS_SUM_DAY_SQL),
    "contract_year_report": (jobs.contract_year_report, S.CONTRACT_YEAR_REPORT_SQL),
    "provider_month_totals": (jobs.provider_month_totals, V.PROVIDER_MONTH_TOTALS_SQL),
    "reading_gaps": (jobs.reading_gaps, I.READING_GAPS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small(spark, small_root, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, small_root), sql, small_root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd(spark, odd_root, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, odd_root), sql, odd_root)


@pytest.mark.parametrize("name", ["all_city_averages", "contract_overview", "city_overview", "peak_month"])
def test_larger_dataset(spark, name):
    from support import data_dir

    job, sql = CASES[name]
    root = data_dir("sf0.01")
    assert_matches_sql(job(spark, root), sql, root)
