"""Per-contract rollups.

Each level is computed from one particular lower level, not from the raw
readings, and the words "sum" and "avg" change meaning with the grain:

* hour:  mean reading per contract and clock hour
* day:   ``avg`` is the mean of the raw readings of the day; ``sum`` is the sum
         of that day's hourly means (not the raw sum)
* month: ``avg`` is the mean daily total over the days with data; ``sum`` adds
         the daily totals. Stamped on the 2nd of the month.
* year:  ``avg`` is the unweighted mean of the monthly ``avg`` values; ``sum``
         adds the monthly totals. Stamped on 2 January.

Empty periods produce no row and never count in a denominator.

Plan shape: the raw readings are reduced once to hourly (sum, count) partials,
shuffled on (contract, hour) so that a contract with a huge share of the
readings is spread by hour and collapses in the map-side partial aggregation.
The hourly rows are then hash-partitioned by contract alone; day, month and
year groupings (and the per-contract windows of the indicators) all keep that
partitioning, so the levels above the hour add no further shuffle. Per
contract, the hourly rows are bounded by the hours of the calendar, so this
second exchange has no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.periods import day_of, hour_of, month_stamp, year_stamp
from meterflow.operators.readings import TYPED_READINGS_SQL

METRICS = ("avg", "sum")
GRAINS = ("day", "month", "year")


def hourly_partials(typed: DataFrame) -> DataFrame:
    """contract, period (hour start), kwh_sum, n: the base of every level."""
    return typed.groupBy("contract", hour_of("ts").alias("period")).agg(
        F.sum("kwh").alias("kwh_sum"),
        F.count(F.lit(1)).alias("n"),
    )


def avg_hour(typed: DataFrame) -> DataFrame:
    """Mean reading per contract and hour."""
    return hourly_partials(typed).select(
        "contract", "period", (F.col("kwh_sum") / F.col("n")).alias("value")
    )


def daily_from_partials(hours: DataFrame) -> DataFrame:
    """contract, period, avg_value, sum_value per contract and day, from hourly
    (sum, count) partials.

    ``avg_value`` weighs every raw reading equally (sum of hourly sums over
    sum of hourly counts); ``sum_value`` adds the hourly means. Partials are
    exactly mergeable, so stored partials plus those of late readings give the
    same days as a recomputation from all readings.
    """
    return hours.groupBy("contract", day_of("period").alias("period")).agg(
        (F.sum("kwh_sum") / F.sum("n")).alias("avg_value"),
        F.sum(F.col("kwh_sum") / F.col("n")).alias("sum_value"),
    )


def daily(typed: DataFrame, contracts: DataFrame | None = None) -> DataFrame:
    """contract, period, avg_value, sum_value per contract and day, in one pass.

    ``contracts`` (column contract) restricts the result. It meets the hourly
    rows, not the readings: those would be shuffled by contract alone, with all
    the skew of a contract that holds a large share of them. Spark still
    filters the readings first where the contracts are few enough to broadcast.
    """
    hours = hourly_partials(typed)
    if contracts is not None:
        hours = hours.join(contracts.select("contract").distinct(), "contract", "left_semi")
    return daily_from_partials(hours.repartition("contract"))


def _level(frame: DataFrame, column: str) -> DataFrame:
    return frame.select("contract", "period", F.col(column).alias("value"))


def avg_day(typed: DataFrame, contracts: DataFrame | None = None) -> DataFrame:
    """Mean of the raw readings per contract and day: without a choice of contracts, in one exchange by both."""
    if contracts is None:
        return typed.groupBy("contract", day_of("ts").alias("period")).agg(F.avg("kwh").alias("value"))
    return _level(daily(typed, contracts), "avg_value")


def sum_day(typed: DataFrame, contracts: DataFrame | None = None) -> DataFrame:
    """Daily total per contract: the sum of the day's hourly means."""
    return _level(daily(typed, contracts), "sum_value")


def monthly(day_totals: DataFrame) -> DataFrame:
    """contract, period, avg_value, sum_value per contract and month, from
    daily totals (contract, period, value)."""
    return day_totals.groupBy("contract", month_stamp("period").alias("period")).agg(
        F.avg("value").alias("avg_value"),
        F.sum("value").alias("sum_value"),
    )


def avg_month(day_totals: DataFrame) -> DataFrame:
    """Mean daily total per contract and month, over the days with data."""
    return _level(monthly(day_totals), "avg_value")


def sum_month(day_totals: DataFrame) -> DataFrame:
    """Monthly total per contract: the sum of its daily totals."""
    return _level(monthly(day_totals), "sum_value")


def avg_year(month_avgs: DataFrame) -> DataFrame:
    """Unweighted mean of the monthly means per contract and year."""
    return month_avgs.groupBy("contract", year_stamp("period").alias("period")).agg(
        F.avg("value").alias("value")
    )


def sum_year(month_totals: DataFrame) -> DataFrame:
    """Yearly total per contract: the sum of its monthly totals."""
    return month_totals.groupBy("contract", year_stamp("period").alias("period")).agg(
        F.sum("value").alias("value")
    )


def contract_rollup(typed: DataFrame, metric: str, grain: str, contracts: DataFrame | None = None) -> DataFrame:
    """One of the six stored contract rollups, through its prerequisite levels;
    of all contracts or of the given ones."""
    if metric not in METRICS or grain not in GRAINS:
        raise ValueError(f"unknown rollup {metric!r} by {grain!r}")
    if grain == "day":
        return avg_day(typed, contracts) if metric == "avg" else sum_day(typed, contracts)
    day_totals = sum_day(typed, contracts)
    if grain == "month":
        return avg_month(day_totals) if metric == "avg" else sum_month(day_totals)
    if metric == "avg":
        return avg_year(avg_month(day_totals))
    return sum_year(sum_month(day_totals))


def levels_from_daily(days: DataFrame) -> DataFrame:
    """All six contract rollups as (metric, grain, contract, period, value),
    from a daily frame (``daily``'s output, typically a saved copy)."""
    day_avgs = _level(days, "avg_value")
    day_totals = _level(days, "sum_value")
    months = monthly(day_totals)
    month_avgs = _level(months, "avg_value")
    month_totals = _level(months, "sum_value")
    parts = [
        ("avg", "day", day_avgs), ("sum", "day", day_totals),
        ("avg", "month", month_avgs), ("sum", "month", month_totals),
        ("avg", "year", avg_year(month_avgs)), ("sum", "year", sum_year(month_totals)),
    ]
    frames = [
        frame.select(F.lit(metric).alias("metric"), F.lit(grain).alias("grain"), "contract", "period", "value")
        for metric, grain, frame in parts
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


# The same result in SQL (DuckDB). Each level is written from its own definition:
# day means straight from the readings, day totals from hourly means, and so on.
ROLLUP_CTES_SQL = f"""
typed AS ({TYPED_READINGS_SQL}),
hourly AS (SELECT contract, date_trunc('hour', ts) AS period, avg(kwh) AS value FROM typed GROUP BY 1, 2),
day_totals AS (SELECT contract, CAST(period AS DATE) AS period, sum(value) AS value FROM hourly GROUP BY 1, 2),
month_totals AS (SELECT contract, CAST(date_trunc('month', period) AS DATE) + 1 AS period,
                        sum(value) AS value, avg(value) AS mean FROM day_totals GROUP BY 1, 2),
day_avgs AS (SELECT contract, CAST(ts AS DATE) AS period, avg(kwh) AS value FROM typed GROUP BY 1, 2),
year_totals AS (SELECT contract, CAST(date_trunc('year', period) AS DATE) + 1 AS period, sum(value) AS value
                FROM day_totals GROUP BY 1, 2)
"""

CONTRACT_AVG_HOUR_SQL = f"WITH {ROLLUP_CTES_SQL} SELECT contract, period, value FROM hourly"
CONTRACT_AVG_DAY_SQL = f"""WITH {ROLLUP_CTES_SQL}
SELECT contract, CAST(ts AS DATE) AS period, avg(kwh) AS value FROM typed GROUP BY 1, 2"""
CONTRACT_SUM_DAY_SQL = f"WITH {ROLLUP_CTES_SQL} SELECT contract, period, value FROM day_totals"
CONTRACT_AVG_MONTH_SQL = f"WITH {ROLLUP_CTES_SQL} SELECT contract, period, mean AS value FROM month_totals"
CONTRACT_SUM_MONTH_SQL = f"WITH {ROLLUP_CTES_SQL} SELECT contract, period, value FROM month_totals"
CONTRACT_AVG_YEAR_SQL = f"""WITH {ROLLUP_CTES_SQL}
SELECT contract, CAST(date_trunc('year', period) AS DATE) + 1 AS period, avg(mean) AS value
FROM month_totals GROUP BY 1, 2"""
CONTRACT_SUM_YEAR_SQL = f"""WITH {ROLLUP_CTES_SQL}
SELECT contract, CAST(date_trunc('year', period) AS DATE) + 1 AS period, sum(value) AS value
FROM day_totals GROUP BY 1, 2"""
