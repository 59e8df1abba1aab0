"""Dashboard indicators computed for every contract at once.

"Latest" always means latest in that contract's own data, never by the clock
or across contracts. Every window is partitioned by contract over rollup rows,
which are bounded by the calendar per contract, and the rollups arrive
already partitioned by contract, so these windows add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.periods import month_stamp
from meterflow.operators.rollups import ROLLUP_CTES_SQL


def _by_contract():
    return Window.partitionBy("contract")


def latest_period_rows(day_totals: DataFrame, unit: str) -> DataFrame:
    """Daily rows in each contract's own latest month (``unit='month'``) or year."""
    if unit not in ("month", "year"):
        raise ValueError(f"unit must be 'month' or 'year', not {unit!r}")
    bucket = F.trunc("period", unit)
    return (
        day_totals.withColumn("_bucket", bucket)
        .withColumn("_latest", F.max("_bucket").over(_by_contract()))
        .where(F.col("_bucket") == F.col("_latest"))
        .select("contract", "period", "value")
    )


def _settled(value: F.Column) -> F.Column:
    """The value for comparisons: equal totals may differ in their last bits by the order of summing."""
    return F.round(value, 9)


def _direction(last: F.Column, previous: F.Column) -> F.Column:
    last, previous = _settled(last), _settled(previous)
    return (
        F.when(previous.isNull(), F.lit(None).cast("string"))
        .when(last > previous, "up")
        .when(last < previous, "down")
        .otherwise("flat")
    )


def _ratio(last: F.Column, previous: F.Column) -> F.Column:
    return F.when(previous.isNotNull() & (previous != 0), (last - previous) / previous)


def _last_two(month_totals: DataFrame) -> DataFrame:
    """Each contract's latest monthly row with the row just before it."""
    newest_first = _by_contract().orderBy(F.col("period").desc())
    return (
        month_totals
        .withColumn("_rank", F.row_number().over(newest_first))
        .withColumn("_prev_period", F.lead("period").over(newest_first))
        .withColumn("_prev_value", F.lead("value").over(newest_first))
        .where(F.col("_rank") == 1)
    )


def monthly_trend(month_totals: DataFrame) -> DataFrame:
    """Latest monthly total against the previous calendar month (crossing years)."""
    rows = _last_two(month_totals)
    adjacent = F.col("_prev_period") == F.add_months("period", -1)
    previous = F.when(adjacent, F.col("_prev_value"))
    return rows.select(
        "contract",
        F.col("period").alias("last_month"),
        F.col("value").alias("last_total"),
        previous.alias("previous_total"),
        _ratio(F.col("value"), previous).alias("change_ratio"),
        _direction(F.col("value"), previous).alias("direction"),
    )


def monthly_trend_same_year(month_totals: DataFrame) -> DataFrame:
    """Same-year trend: the previous month is looked up only in the same year and
    counts as 0 when absent (so January always compares with 0)."""
    rows = _last_two(month_totals)
    same_year_adjacent = (
        (F.col("_prev_period") == F.add_months("period", -1))
        & (F.year("_prev_period") == F.year("period"))
    )
    previous = F.when(same_year_adjacent, F.col("_prev_value")).otherwise(F.lit(0.0))
    return rows.select(
        "contract",
        F.col("period").alias("last_month"),
        F.col("value").alias("last_total"),
        previous.alias("previous_total"),
        _ratio(F.col("value"), previous).alias("change_ratio"),
        _direction(F.col("value"), previous).alias("direction"),
    )


def _peak(frame: DataFrame, bucket: F.Column) -> DataFrame:
    """Per contract: rows of its latest bucket, reduced to the largest positive
    value with the earliest period winning ties (null when none is positive)."""
    latest = (
        frame.withColumn("_bucket", bucket)
        .withColumn("_latest", F.max("_bucket").over(_by_contract()))
        .where(F.col("_bucket") == F.col("_latest"))
    )
    best = F.max(F.struct(
        F.when(F.col("value") > 0, _settled(F.col("value"))).alias("settled"),
        (-F.unix_date("period")).alias("neg_day"),
        F.col("period").alias("p"),
        F.col("value").alias("v"),
    ))
    return latest.groupBy("contract").agg(F.first("_bucket").alias("bucket"), best.alias("best")).select(
        "contract",
        "bucket",
        F.when(F.col("best.settled").isNotNull(), F.col("best.p")).alias("peak_period"),
        F.when(F.col("best.settled").isNotNull(), F.col("best.v")).alias("peak_value"),
    )


def peak_day(day_totals: DataFrame) -> DataFrame:
    """Largest positive daily total of each contract's latest month."""
    return _peak(day_totals, month_stamp("period")).select(
        "contract",
        F.col("bucket").alias("month"),
        F.col("peak_period").alias("peak_day"),
        "peak_value",
    )


def peak_month(month_totals: DataFrame) -> DataFrame:
    """Largest positive monthly total of each contract's latest year, with the month's name."""
    return _peak(month_totals, F.year("period")).select(
        "contract",
        F.col("bucket").cast("int").alias("year"),
        F.col("peak_period").alias("peak_month"),
        F.date_format("peak_period", "MMMM").alias("month_name"),
        "peak_value",
    )


def latest_daily_average(day_avgs: DataFrame) -> DataFrame:
    """The mean raw reading of each contract's last observed day."""
    return day_avgs.groupBy("contract").agg(
        F.max("period").alias("period"),
        F.max_by("value", "period").alias("value"),
    )


def contract_overview(day_avgs: DataFrame, day_totals: DataFrame,
                      month_avgs: DataFrame, month_totals: DataFrame) -> DataFrame:
    """All indicators of every contract in one row, joined on contract."""
    trend = monthly_trend(month_totals)
    days = peak_day(day_totals).select(
        "contract", "peak_day", F.col("peak_value").alias("peak_day_value"))
    months = peak_month(month_totals).select(
        "contract", "peak_month", F.col("peak_value").alias("peak_month_value"))
    latest = latest_daily_average(day_avgs).select(
        "contract", F.col("period").alias("latest_day"), F.col("value").alias("latest_day_avg"))
    month_avg = month_avgs.select(
        "contract", F.col("period").alias("last_month"), F.col("value").alias("latest_month_avg"))
    return (
        trend.join(days, "contract", "left")
        .join(months, "contract", "left")
        .join(latest, "contract", "left")
        .join(month_avg, ["contract", "last_month"], "left")
        .select(
            "contract", "last_month", "last_total", "previous_total", "change_ratio", "direction",
            "peak_day", "peak_day_value", "peak_month", "peak_month_value",
            "latest_day", "latest_day_avg", "latest_month_avg",
        )
    )


# The same result in SQL (DuckDB), one statement per indicator.
_MONTH_TOTALS = "(SELECT contract, period, value FROM month_totals)"

_TREND_SQL = f"""WITH {ROLLUP_CTES_SQL},
m AS {_MONTH_TOTALS},
last AS (SELECT contract, max(period) AS last_month FROM m GROUP BY contract),
pair AS (SELECT l.contract, l.last_month, a.value AS last_total, p.period AS prev_period, p.value AS prev_value
         FROM last l JOIN m a ON a.contract = l.contract AND a.period = l.last_month
         LEFT JOIN m p ON p.contract = l.contract AND p.period = CAST(l.last_month - INTERVAL 1 MONTH AS DATE))
"""


def _trend_select(previous: str) -> str:
    return f"""SELECT contract, last_month, last_total, {previous} AS previous_total,
       CASE WHEN {previous} IS NULL OR {previous} = 0 THEN NULL
            ELSE (last_total - {previous}) / {previous} END AS change_ratio,
       CASE WHEN {previous} IS NULL THEN NULL WHEN round(last_total, 9) > round({previous}, 9) THEN 'up'
            WHEN round(last_total, 9) < round({previous}, 9) THEN 'down' ELSE 'flat' END AS direction
FROM pair"""


MONTHLY_TREND_SQL = _TREND_SQL + _trend_select("prev_value")
MONTHLY_TREND_SAME_YEAR_SQL = _TREND_SQL + _trend_select(
    "coalesce(CASE WHEN year(prev_period) = year(last_month) THEN prev_value END, 0.0)"
)

PEAK_DAY_SQL = f"""WITH {ROLLUP_CTES_SQL},
lm AS (SELECT contract, max(CAST(date_trunc('month', period) AS DATE)) + 1 AS month FROM day_totals GROUP BY 1),
cand AS (SELECT d.contract, d.period, d.value,
                row_number() OVER (PARTITION BY d.contract ORDER BY round(d.value, 9) DESC, d.period) AS rn
         FROM day_totals d JOIN lm ON lm.contract = d.contract
         WHERE CAST(date_trunc('month', d.period) AS DATE) + 1 = lm.month AND d.value > 0)
SELECT lm.contract, lm.month, c.period AS peak_day, c.value AS peak_value
FROM lm LEFT JOIN cand c ON c.contract = lm.contract AND c.rn = 1"""

PEAK_MONTH_SQL = f"""WITH {ROLLUP_CTES_SQL},
m AS {_MONTH_TOTALS},
ly AS (SELECT contract, max(year(period)) AS year FROM m GROUP BY 1),
cand AS (SELECT m.contract, m.period, m.value,
                row_number() OVER (PARTITION BY m.contract ORDER BY round(m.value, 9) DESC, m.period) AS rn
         FROM m JOIN ly ON ly.contract = m.contract WHERE year(m.period) = ly.year AND m.value > 0)
SELECT ly.contract, CAST(ly.year AS INTEGER) AS year, c.period AS peak_month,
       monthname(c.period) AS month_name, c.value AS peak_value
FROM ly LEFT JOIN cand c ON c.contract = ly.contract AND c.rn = 1"""

LATEST_DAILY_AVERAGE_SQL = f"""WITH {ROLLUP_CTES_SQL}
SELECT contract, max(period) AS period, arg_max(value, period) AS value FROM day_avgs GROUP BY contract"""

LATEST_PERIOD_ROWS_MONTH_SQL = f"""WITH {ROLLUP_CTES_SQL}
SELECT contract, period, value FROM (
  SELECT *, max(date_trunc('month', period)) OVER (PARTITION BY contract) AS latest
  FROM day_totals) x
WHERE date_trunc('month', period) = latest"""

CONTRACT_OVERVIEW_SQL = f"""WITH t AS ({MONTHLY_TREND_SQL}), d AS ({PEAK_DAY_SQL}), m AS ({PEAK_MONTH_SQL}),
l AS ({LATEST_DAILY_AVERAGE_SQL}),
a AS (WITH {ROLLUP_CTES_SQL} SELECT contract, period, mean AS value FROM month_totals)
SELECT t.contract, t.last_month, t.last_total, t.previous_total, t.change_ratio, t.direction,
       d.peak_day, d.peak_value AS peak_day_value, m.peak_month, m.peak_value AS peak_month_value,
       l.period AS latest_day, l.value AS latest_day_avg, a.value AS latest_month_avg
FROM t LEFT JOIN d ON d.contract = t.contract LEFT JOIN m ON m.contract = t.contract
LEFT JOIN l ON l.contract = t.contract LEFT JOIN a ON a.contract = t.contract AND a.period = t.last_month"""


def reading_gaps(day_rows: DataFrame) -> DataFrame:
    """contract, gap_start, gap_end, missing_days: runs of days without data.

    Only gaps inside each contract's own span count (between two days that
    have rows). Computed with one window per contract over daily rows.
    """
    previous = F.lag("period").over(_by_contract().orderBy("period"))
    return (
        day_rows.select("contract", "period", previous.alias("_previous"))
        .where(F.datediff("period", "_previous") > 1)
        .select(
            "contract",
            F.date_add("_previous", 1).alias("gap_start"),
            F.date_sub("period", 1).alias("gap_end"),
            (F.datediff("period", "_previous") - 1).cast("long").alias("missing_days"),
        )
    )


READING_GAPS_SQL = f"""WITH {ROLLUP_CTES_SQL},
d AS (SELECT contract, period, lag(period) OVER (PARTITION BY contract ORDER BY period) AS prev FROM day_totals)
SELECT contract, prev + 1 AS gap_start, period - 1 AS gap_end, CAST(period - prev - 1 AS BIGINT) AS missing_days
FROM d WHERE period - prev > 1"""
