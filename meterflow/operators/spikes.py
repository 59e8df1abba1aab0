"""Readings far above their contract's usual level, and monthly totals without them.

A meter that reports 99999 once outweighs years of real consumption. A reading is
a spike when it is more than ``factor`` times the median of its contract's
positive readings. Spikes are few, so the readings only ever meet the short list
of spike values, not a table of all contracts' medians.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.periods import day_of, hour_of, month_stamp
from meterflow.operators.ranks import exact_medians
from meterflow.operators.readings import TYPED_READINGS_SQL

FACTOR = 100.0


def spike_values(typed: DataFrame, factor: float = FACTOR) -> DataFrame:
    """contract, kwh: the values that are spikes for their contract."""
    positive = typed.where("kwh > 0")
    return positive.select("contract", "kwh").distinct().join(exact_medians(positive, ["contract"], "kwh"), "contract").where(
        F.col("kwh") > factor * F.col("median")).select("contract", "kwh")


def marked_hours(typed: DataFrame, spikes: DataFrame) -> DataFrame:
    """contract, period, mean, clean_mean and n_spikes per hour: with and without the spikes.

    Both means come from one pass, so they are equal to the last bit where there is no spike.
    """
    marked = typed.join(spikes.withColumn("spike", F.lit(True)), ["contract", "kwh"], "left")
    kept = F.when(F.col("spike").isNull(), F.col("kwh"))
    return marked.groupBy("contract", hour_of("ts").alias("period")).agg(
        (F.sum("kwh") / F.count("kwh")).alias("mean"), (F.sum(kept) / F.nullif(F.count(kept), F.lit(0))).alias("clean_mean"),
        F.count("spike").alias("n_spikes"))


def clean_month_totals(typed: DataFrame, spikes: DataFrame) -> DataFrame:
    """contract, period, raw_total, clean_total and n_spikes per month; the clean total is null if nothing is left."""
    sums = [F.sum(c).alias(c) for c in ("mean", "clean_mean", "n_spikes")]
    days = marked_hours(typed, spikes).repartition("contract").groupBy("contract", day_of("period").alias("period")).agg(*sums)
    return days.groupBy("contract", month_stamp("period").alias("period")).agg(*sums).select(
        "contract", "period", F.col("mean").alias("raw_total"), F.col("clean_mean").alias("clean_total"), "n_spikes")


# The same results in SQL (DuckDB), from sorted lists of each contract's positive readings.
CLEAN_CTES_SQL = f"""
typed AS ({TYPED_READINGS_SQL}),
sorted AS (SELECT contract, list(kwh ORDER BY kwh) AS v FROM typed WHERE kwh > 0 GROUP BY 1),
marked AS (SELECT t.*, coalesce(t.kwh > 0 AND t.kwh > {FACTOR} * (v[(len(v) + 1) // 2] + v[len(v) // 2 + 1]) / 2, false) AS spike
           FROM typed t LEFT JOIN sorted s ON s.contract = t.contract)
"""

CLEAN_MONTH_TOTALS_SQL = f"""WITH {CLEAN_CTES_SQL},
hourly AS (SELECT contract, date_trunc('hour', ts) AS h, avg(kwh) AS mean, avg(kwh) FILTER (NOT spike) AS clean,
                  count(*) FILTER (spike) AS n FROM marked GROUP BY 1, 2)
SELECT contract, CAST(date_trunc('month', h) AS DATE) + 1 AS period, sum(mean) AS raw_total, sum(clean) AS clean_total,
       CAST(sum(n) AS BIGINT) AS n_spikes
FROM hourly GROUP BY 1, 2"""
