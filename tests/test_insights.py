"""Insights over all contracts: comparisons with SQL, and the laws that forecasts and segments keep."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from support import assert_matches_sql, data_dir
from meterflow import jobs
from meterflow.operators import changes, comparisons, coverage, ranks, spikes
from meterflow.plans import imports
from pyspark.sql import functions as F

CASES = {
    "clean_month_totals": (jobs.clean_month_totals, spikes.CLEAN_MONTH_TOTALS_SQL),
    "household_comparison": (jobs.household_comparison, comparisons.HOUSEHOLD_COMPARISON_SQL),
    "city_savings": (jobs.city_savings, comparisons.CITY_SAVINGS_SQL),
    "city_open_data": (jobs.city_open_data, comparisons.CITY_OPEN_DATA_SQL),
    "trace_to_city": (jobs.trace_to_city, coverage.TRACE_TO_CITY_SQL),
    "strict_import": (jobs.strict_import, imports.STRICT_IMPORT_SQL),
    "rekey_people": (jobs.rekey_people, imports.REKEY_PEOPLE_SQL),
    "import_city_report": (jobs.import_city_report, imports.IMPORT_CITY_REPORT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, data_dir(scale)), sql, data_dir(scale))


def test_ranks_and_medians(spark):
    draw = random.Random(4)
    rows = [(g, draw.choice([0.0, 1.5, 2.0, 7.0, float(draw.randint(0, 99))])) for g in "aaaaaaaab" for _ in range(101)]
    rows += [("c", 3.0), ("d", 1.0), ("d", 2.0)]
    table = spark.createDataFrame(rows, "g string, v double").repartition(7)
    groups = {g: sorted(v for h, v in rows if h == g) for g in "abcd"}
    assert dict(ranks.exact_medians(table, ["g"], "v").collect()) == {g: float(np.median(v)) for g, v in groups.items()}
    for r in ranks.ranked_values(table.groupBy("g", "v").agg(F.count("*").alias("n")), ["g"], "v").collect():
        assert (r["before"], r["total"]) == (sum(v < r["v"] for v in groups[r["g"]]), len(groups[r["g"]]))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_median(spark, scale):
    rows = jobs.hourly_load_forecast(spark, data_dir(scale)).collect()
    ours, median = (np.minimum(np.abs([r["value"] - r[c] for r in rows]), 5).mean() for c in ("forecast", "baseline"))
    assert np.isfinite([r["forecast"] for r in rows]).all() and len({(r["contract"], r["period"]) for r in rows}) == len(rows)
    assert ours <= median * (0.97 if len(rows) >= 1000 else 1.1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_segments_hold_their_nearest_contracts(spark, scale):
    rows = jobs.usage_segments(spark, data_dir(scale)).collect()
    points, own = np.array([r[1:5] for r in rows]), np.array([r["segment"] for r in rows])
    assert set(own) == {1, 2, 3, 4} and np.allclose(points.sum(1), 1)
    centres = np.array([points[own == s].mean(0) for s in (1, 2, 3, 4)])
    distances = ((points[:, None] - centres) ** 2).sum(2)
    assert (distances.argmin(1) + 1 != own).sum() <= max(1, len(rows) // 100)
    assert distances[np.arange(len(rows)), own - 1].sum() <= 0.75 * ((points - points.mean(0)) ** 2).sum()


def test_cheapest_cut_among_all():
    draw = np.random.default_rng(6)
    for n in [*range(1, 13)] * 4:
        levels = np.repeat(draw.normal(size=4), 4)[:n].round(1) + draw.choice([0, 0.1]) * draw.normal(size=n)
        least = min(3, n)
        total = ((levels - levels.mean()) ** 2).sum()
        cuts = []
        for k in range(n):
            for inner in itertools.combinations(range(1, n), k):
                edges = [0, *inner, n]
                if all(b - a >= least for a, b in zip(edges, edges[1:])):
                    cost = sum(((levels[a:b] - levels[a:b].mean()) ** 2).sum() + 3 * total / n * np.log(n) for a, b in zip(edges, edges[1:]))
                    cuts.append((cost, edges[:-1]))
        cheapest = min(cost for cost, _ in cuts) + total * 1e-9
        assert changes.cheapest_cut(levels, 3) == min((cut for cost, cut in cuts if cost <= cheapest), key=lambda cut: cut[::-1])


def test_lasting_changes_cut_many_contracts_at_once(spark):
    draw = np.random.default_rng(8)
    levels = {f"c{i}": np.repeat([1.0, 4.0], n)[:2 * n - i % 2] + draw.random(2 * n - i % 2) / 9 for i, n in enumerate([1, 4, 3, 9, 20, 20])}
    start = np.datetime64("2024-01-01")
    rows = [(c, (start + day).item(), float(x)) for c, values in levels.items() for day, x in enumerate(values)]
    days = spark.createDataFrame(rows, "contract string, period date, value double")
    means = {p: np.mean([x for _, q, x in rows if q == p]) for _, p, _ in rows}
    relative = {c: np.array([x / means[p] for d, p, x in rows if d == c]) for c in levels}
    wanted = sorted((c, (start + first).item()) for c in levels for first in changes.cheapest_cut(relative[c], 3))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, 7)  # contracts go on from batch to batch
    try:
        found = changes.lasting_changes(days, 3)
        assert sorted((r["contract"], r["first_day"]) for r in found.collect()) == wanted
        assert {r["contract"]: r["n"] for r in found.groupBy("contract").agg(F.sum("n_days").alias("n")).collect()} == {
            c: len(x) for c, x in levels.items()}
    finally:
        spark.conf.set(key, before)
    assert "FlatMapGroupsInPandas" not in found._jdf.queryExecution().toString()  # no Python call for every contract


def test_lasting_changes_cover_every_day(spark, small_root):
    rows = jobs.lasting_changes(spark, small_root).collect()
    assert len(rows) > 10 and all(r["first_day"] <= r["last_day"] and r["n_days"] >= 1 for r in rows)
    by_contract = {}
    for r in sorted(rows, key=lambda r: (r["contract"], r["first_day"])):
        assert by_contract.get(r["contract"], r["first_day"]) <= r["first_day"]
        by_contract[r["contract"]] = r["last_day"]
