"""Hand-computed cases on small invented inputs.

Each case is chosen so that a plausible wrong formula gives a different
number: a mean of hourly means instead of a mean of readings, the raw sum
instead of the sum of hourly means, month length as a denominator, and so on.
All people, addresses and keys below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterflow.operators import indicators, readings, rollups, series, territory
from meterflow.sources import schemas

BASE = "https://store.example.net/dc/type"
FR = f"{BASE}/geoco:Country_0/FR"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def reading_docs(spark, rows):
    """rows: (contract, 'YYYY-MM-DD HH:MM', kwh text)."""
    data = [
        (f"{c}/{t}", ["enercons:EnergyConsumption_0"], (c, ts(t) if t else None, v))
        for c, t, v in rows
    ]
    return spark.createDataFrame(data, schemas.READING_DOCS)


def value_map(df, key_cols=("contract", "period")):
    return {tuple(r[k] for k in key_cols): r["value"] for r in df.collect()}


# -- one day of half-hourly readings -------------------------------------------------

HALF_HOURLY = [
    ("k", "2021-06-10 06:10", "0.5"), ("k", "2021-06-10 06:40", "0.7"),
    ("k", "2021-06-10 07:10", "1.1"), ("k", "2021-06-10 07:40", "0.1"),
    ("k", "2021-06-10 08:10", "0.3"), ("k", "2021-06-10 20:10", "2.0"), ("k", "2021-06-10 20:40", "1.0"),
]


def test_one_day_of_half_hourly_readings(spark):
    typed = readings.typed_readings(reading_docs(spark, HALF_HOURLY))
    hours = sorted((r["period"].hour, r["value"]) for r in rollups.avg_hour(typed).collect())
    assert [h for h, _ in hours] == [6, 7, 8, 20]
    assert [round(v, 6) for _, v in hours] == [0.6, 0.6, 0.3, 1.5]
    assert round(rollups.avg_day(typed).first()["value"], 6) == 0.814286
    for metric, grain in [("sum", "day"), ("avg", "month"), ("sum", "month"), ("avg", "year"), ("sum", "year")]:
        value = rollups.contract_rollup(typed, metric, grain).first()["value"]
        assert round(value, 6) == 3.0, (metric, grain)


# -- cascade, cities and indicators --------------------------------------------------

CASCADE = [
    ("a", "2023-12-31 23:10", "1"), ("a", "2023-12-31 23:40", "3"),
    ("a", "2024-01-01 00:10", "2"), ("a", "2024-01-01 00:40", "4"), ("a", "2024-01-01 01:10", "6"),
    ("a", "2024-01-02 10:00", "1"), ("a", "2024-02-01 10:00", "20"),
    ("b", "2023-12-15 12:00", "6"), ("b", "2024-01-01 00:00", "3"), ("b", "2024-01-03 00:00", "3"),
    ("c", "2024-01-01 00:00", "30"),
]


def dims(spark):
    lyon = f"{BASE}/geocifr:Commune_0/FR/FR-69/Lyon"
    foret = f"{BASE}/geocifr:Commune_0/FR/FR-27/Lyons-la-Foret"
    consumers = spark.createDataFrame([
        ("p1", ["persid:Identity_0"], ("A", "B", "A B", "ann@example.org", "ann@example.org", None, "1 rue", "69001", lyon, FR)),
        ("p2", ["persid:Identity_0"], ("C", "D", "C D", "cid@example.org", "cid@example.org", None, "2 rue", "69002", lyon, FR)),
        ("p3", ["persid:Identity_0"], ("E", "F", "E F", "eve@example.org", "eve@example.org", None, "3 rue", "27480", foret, FR)),
        ("p4", ["persid:Identity_0"], ("G", "H", "G H", "gus@example.org", "gus@example.org", None, "4 rue", "69003", lyon, FR)),
    ], schemas.CONSUMER_DOCS)
    contracts = spark.createDataFrame([
        ("a", ["enercontr:EnergyConsumptionContract_0"], ("prov", "p1", "00000000000001", "A")),
        ("b", ["enercontr:EnergyConsumptionContract_0"], ("prov", "p2", "00000000000002", "B")),
        ("c", ["enercontr:EnergyConsumptionContract_0"], ("prov", "p3", "00000000000003", "C")),
        ("d", ["enercontr:EnergyConsumptionContract_0"], ("prov", "p4", "00000000000004", "D")),
    ], schemas.CONTRACT_DOCS)
    return consumers, contracts


@pytest.fixture(scope="module")
def cascade(spark):
    return readings.typed_readings(reading_docs(spark, CASCADE))


def test_daily_mean_weighs_every_reading(cascade):
    assert value_map(rollups.avg_day(cascade))[("a", dt.date(2024, 1, 1))] == 4


def test_daily_total_adds_hourly_means(cascade):
    assert value_map(rollups.sum_day(cascade))[("a", dt.date(2024, 1, 1))] == 9


def test_month_uses_days_with_data(cascade):
    jan = ("a", dt.date(2024, 1, 2))
    assert value_map(rollups.contract_rollup(cascade, "avg", "month"))[jan] == 5
    assert value_map(rollups.contract_rollup(cascade, "sum", "month"))[jan] == 10


def test_year_is_unweighted_mean_of_months(cascade):
    year = ("a", dt.date(2024, 1, 2))
    assert value_map(rollups.contract_rollup(cascade, "avg", "year"))[year] == 12.5
    assert value_map(rollups.contract_rollup(cascade, "sum", "year"))[year] == 30


def test_city_means(spark, cascade):
    consumers, contracts = dims(spark)
    lyon = territory.city_contracts(contracts, consumers, "Lyon")
    assert sorted(r["contract"] for r in lyon.collect()) == ["a", "b", "d"]
    day = value_map(territory.city_avg_day(cascade, lyon), ("period",))
    assert day[(dt.date(2024, 1, 1),)] == 6
    assert day[(dt.date(2024, 1, 2),)] == 1
    assert value_map(territory.city_avg_month(cascade, lyon), ("period",))[(dt.date(2024, 1, 2),)] == 8
    assert value_map(territory.city_avg_year(cascade, lyon), ("period",))[(dt.date(2024, 1, 2),)] == 18
    loose = territory.city_contracts_substring(contracts, consumers, "Lyon")
    assert value_map(territory.city_avg_day(cascade, loose), ("period",))[(dt.date(2024, 1, 1),)] == 14


def test_all_city_averages_match_single_city_queries(spark, cascade):
    consumers, contracts = dims(spark)
    listed = territory.french_contract_cities(contracts, consumers)
    every = territory.all_city_averages(rollups.sum_day(cascade), listed)
    for grain in ("day", "month", "year"):
        one = territory.city_avg(cascade, listed.where(F.col("city") == "Lyon"), grain)
        got = every.where((F.col("city") == "Lyon") & (F.col("grain") == grain))
        assert value_map(got, ("period",)) == value_map(one, ("period",))


def test_trends(cascade):
    months = rollups.contract_rollup(cascade, "sum", "month")
    trend = {r["contract"]: r for r in indicators.monthly_trend(months).collect()}
    assert (trend["a"]["last_total"], trend["a"]["previous_total"]) == (20, 10)
    assert (trend["a"]["change_ratio"], trend["a"]["direction"]) == (1.0, "up")
    assert (trend["b"]["previous_total"], trend["b"]["change_ratio"], trend["b"]["direction"]) == (6, 0.0, "flat")
    same_year = {r["contract"]: r for r in indicators.monthly_trend_same_year(months).collect()}
    assert (same_year["b"]["previous_total"], same_year["b"]["change_ratio"]) == (0.0, None)
    assert same_year["b"]["direction"] == "up"
    assert trend["c"]["previous_total"] is None and trend["c"]["direction"] is None


def test_peaks_and_latest_day(cascade):
    days = rollups.sum_day(cascade)
    peak = {r["contract"]: r for r in indicators.peak_day(days).collect()}
    assert (peak["b"]["peak_day"], peak["b"]["peak_value"]) == (dt.date(2024, 1, 1), 3)
    assert peak["b"]["month"] == dt.date(2024, 1, 2)
    months = rollups.contract_rollup(cascade, "sum", "month")
    pm = {r["contract"]: r for r in indicators.peak_month(months).collect()}
    assert (pm["a"]["peak_month"], pm["a"]["month_name"], pm["a"]["peak_value"]) == (dt.date(2024, 2, 2), "February", 20)
    latest = {r["contract"]: r for r in indicators.latest_daily_average(rollups.avg_day(cascade)).collect()}
    assert (latest["b"]["period"], latest["b"]["value"]) == (dt.date(2024, 1, 3), 3)


def test_peak_is_null_when_latest_month_has_no_positive_total(spark):
    zeros = readings.typed_readings(reading_docs(spark, [
        ("z", "2024-01-05 10:00", "5"), ("z", "2024-02-01 10:00", "0"), ("z", "2024-02-03 10:00", "-1"),
    ]))
    row = indicators.peak_day(rollups.sum_day(zeros)).first()
    assert row["month"] == dt.date(2024, 2, 2)
    assert row["peak_day"] is None and row["peak_value"] is None


def test_pages_cover_every_row(spark):
    eight = readings.typed_readings(reading_docs(spark, [
        ("p", f"2024-03-{d:02d} 08:00", "1") for d in range(1, 9)
    ]))
    pages = series.series_pages(rollups.sum_day(eight), "day").orderBy("page").collect()
    assert [(r["page"], r["n_rows"]) for r in pages] == [(1, 7), (2, 1)]
    assert pages[1]["first_period"] == dt.date(2024, 3, 8)


def test_invalid_measures_are_rejected_with_reasons(spark):
    docs = reading_docs(spark, [
        ("v", "2024-01-01 00:00", " 2.5 "), ("v", "2024-01-01 00:30", "NaN"), ("v", "2024-01-01 01:00", "1,5"),
        ("v", "2024-01-01 01:30", "Infinity"), ("v", "2024-01-01 02:00", ""), ("v", "2024-01-01 02:30", None),
        ("v", "2024-01-01 03:00", "-3"), ("v", "2024-01-01 03:30", "1e400"), ("v", None, "1"),
        (None, "2024-01-01 04:00", "1"),
    ])
    valid = sorted(r["kwh"] for r in readings.typed_readings(docs).collect())
    assert valid == [-3.0, 2.5]
    reasons = sorted(r["reason"] for r in readings.rejected_readings(docs).collect())
    assert reasons == ["bad_value"] * 6 + ["no_contract", "no_date"]


def test_results_do_not_depend_on_partitioning(spark, cascade):
    shuffled = cascade.repartition(7, F.rand(seed=3))
    for metric in ("avg", "sum"):
        for grain in ("day", "month", "year"):
            assert value_map(rollups.contract_rollup(shuffled, metric, grain)) == \
                value_map(rollups.contract_rollup(cascade, metric, grain))


def test_year_total_equals_sum_of_month_totals(spark, small_root):
    from meterflow.sources.tables import Tables

    typed = readings.typed_readings(Tables(spark, small_root).reading_docs)
    months = rollups.contract_rollup(typed, "sum", "month")
    by_year = months.groupBy("contract", F.year("period").alias("y")).agg(F.sum("value").alias("s"))
    years = rollups.contract_rollup(typed, "sum", "year").select("contract", F.year("period").alias("y"), "value")
    bad = by_year.join(years, ["contract", "y"]).where(F.abs(F.col("s") - F.col("value")) > 1e-9)
    assert bad.count() == 0


def test_reading_gaps_inside_each_span(cascade):
    gaps = sorted(tuple(r) for r in indicators.reading_gaps(rollups.sum_day(cascade)).collect())
    assert ("a", dt.date(2024, 1, 3), dt.date(2024, 1, 31), 29) in gaps
    assert ("b", dt.date(2023, 12, 16), dt.date(2023, 12, 31), 16) in gaps
    assert ("b", dt.date(2024, 1, 2), dt.date(2024, 1, 2), 1) in gaps
    assert not [g for g in gaps if g[0] == "c"]


@pytest.mark.parametrize("day, expected_hours", [(dt.date(2013, 3, 31), 23), (dt.date(2013, 10, 27), 25)])
def test_calendar_follows_the_session_zone(spark, day, expected_hours):
    utc = dt.timezone.utc
    start = dt.datetime(day.year, day.month, day.day, tzinfo=utc) - dt.timedelta(hours=3)
    instants = [start + dt.timedelta(minutes=30 * i) for i in range(60)]
    docs = spark.createDataFrame(
        [(f"z/{i}", [], ("z", t, "1")) for i, t in enumerate(instants)], schemas.READING_DOCS)
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        hours = rollups.avg_hour(readings.typed_readings(docs))
        n = hours.where(F.to_date("period") == F.lit(day)).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert n == expected_hours


def test_equal_totals_summed_in_another_order_are_ties(spark):
    rows = [("k", dt.date(2021, 5, 2), 0.3), ("k", dt.date(2021, 6, 2), 0.1 + 0.2)]
    months = spark.createDataFrame(rows, "contract string, period date, value double")
    assert indicators.monthly_trend(months).first()["direction"] == "flat"
    assert indicators.peak_month(months).first()["peak_month"] == dt.date(2021, 5, 2)
