"""Series as a chart or report fetches them: ordered, paged, labelled.

Positions and pages come from windows partitioned by the series key
(contract or city), whose rows are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.rollups import ROLLUP_CTES_SQL

PAGE_SIZES = {"day": 7, "month": 6}
LABEL_FORMATS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}
# Units shown next to each series: totals and city means are labelled kW,
# daily contract averages kWh, monthly and yearly contract averages kW/day.
SUM_UNIT = "kW"
CITY_UNIT = "kW"
AVG_UNITS = {"day": "kWh", "month": "kW/day", "year": "kW/day"}


def with_position(series: DataFrame, key: str) -> DataFrame:
    """Adds ``pos``: 1-based position of ``period`` within each ``key``, ascending."""
    order = Window.partitionBy(key).orderBy("period")
    return series.withColumn("pos", F.row_number().over(order).cast("long"))


def series_for_year(series: DataFrame, grain: str, year: int | None = None,
                    key: str = "contract") -> DataFrame:
    """Rows of one calendar year; by default each key's own first year.
    Yearly series pass whole."""
    if grain == "year":
        return series
    if year is not None:
        return series.where(F.year("period") == F.lit(year))
    first_year = F.min(F.year("period")).over(Window.partitionBy(key))
    return (
        series.withColumn("_first_year", first_year)
        .where(F.year("period") == F.col("_first_year"))
        .drop("_first_year")
    )


def unit_label(scope: str, metric: str, grain: str) -> str:
    """Unit shown for a series of the given scope, metric and grain."""
    if scope == "city":
        return CITY_UNIT
    if metric == "sum":
        return SUM_UNIT
    return AVG_UNITS[grain]


def value_text(value: F.Column, decimals: int = 6) -> F.Column:
    """Display text of a value, rounded to ``decimals`` places, never cutting
    integer digits and without thousands separators."""
    return F.format_string(f"%.{decimals}f", value)


def labelled_series(series: DataFrame, scope: str, metric: str, grain: str,
                    key: str) -> DataFrame:
    """subject, period, label, unit, value, value_text for a contract or city series."""
    return series.select(
        F.col(key).alias("subject"),
        "period",
        F.date_format("period", LABEL_FORMATS[grain]).alias("label"),
        F.lit(unit_label(scope, metric, grain)).alias("unit"),
        "value",
        value_text(F.col("value")).alias("value_text"),
    )


def series_pages(series: DataFrame, grain: str, key: str = "contract") -> DataFrame:
    """One row per chart page: each key's rows of a year cut into pages of
    7 daily or 6 monthly rows; a yearly series is one page with a null year."""
    if grain == "year":
        pages = series.withColumn("year", F.lit(None).cast("int")).withColumn("page", F.lit(1))
    else:
        size = PAGE_SIZES[grain]
        in_year = Window.partitionBy(key, F.year("period")).orderBy("period")
        pages = (
            series.withColumn("year", F.year("period"))
            .withColumn("page", (F.floor((F.row_number().over(in_year) - 1) / size) + 1).cast("int"))
        )
    return pages.groupBy(key, "year", "page").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("value").alias("max_value"),
    )


def first_rows(series: DataFrame, n: int = 10) -> DataFrame:
    """The n rows with the smallest (contract, period), numbered 1..n.

    A top-n: each partition keeps its own n best rows and only those are
    merged, so the sort never sees more than partitions * n rows.
    """
    top = series.orderBy("contract", "period").limit(n)
    numbered = Window.orderBy("contract", "period")
    return top.select(F.row_number().over(numbered).cast("long").alias("pos"),
                      "contract", "period", "value")


def available_years(series: DataFrame, key: str) -> DataFrame:
    """Distinct (key, year) pairs with data."""
    return series.select(F.col(key).alias("subject"), F.year("period").alias("year")).distinct()


def contract_year_report(month_totals: DataFrame, unit: str = SUM_UNIT) -> DataFrame:
    """Labelled monthly totals of each contract's latest year, paged by 6 rows,
    with each month's share of the year's total."""
    by_contract = Window.partitionBy("contract")
    in_order = by_contract.orderBy("period")
    rows = (
        month_totals.withColumn("_year", F.year("period"))
        .withColumn("_latest", F.max("_year").over(by_contract))
        .where(F.col("_year") == F.col("_latest"))
    )
    total = F.sum("value").over(by_contract)
    return rows.select(
        "contract",
        "period",
        F.date_format("period", "yyyy-MM").alias("label"),
        F.lit(unit).alias("unit"),
        "value",
        (F.floor((F.row_number().over(in_order) - 1) / PAGE_SIZES["month"]) + 1).cast("int").alias("page"),
        F.when(total != 0, F.col("value") / total).alias("share"),
    )


# The same result in SQL (DuckDB) for the default series: daily totals for contracts.
CONTRACT_SERIES_SUM_DAY_SQL = f"""WITH {ROLLUP_CTES_SQL}
SELECT contract, row_number() OVER (PARTITION BY contract ORDER BY period) AS pos, period, value
FROM day_totals"""

SERIES_FOR_FIRST_YEAR_SUM_DAY_SQL = f"""WITH {ROLLUP_CTES_SQL}
SELECT contract, period, value FROM (
  SELECT *, min(year(period)) OVER (PARTITION BY contract) AS first_year FROM day_totals) x
WHERE year(period) = first_year"""

LABELLED_SERIES_SUM_MONTH_SQL = f"""WITH {ROLLUP_CTES_SQL}
SELECT contract AS subject, period, strftime(period, '%Y-%m') AS label, 'kW' AS unit, value,
       printf('%.6f', value) AS value_text
FROM month_totals"""

SERIES_PAGES_SUM_DAY_SQL = f"""WITH {ROLLUP_CTES_SQL},
paged AS (SELECT contract, CAST(year(period) AS INTEGER) AS year, period, value,
                 CAST((row_number() OVER (PARTITION BY contract, year(period) ORDER BY period) - 1) // 7 + 1
                      AS INTEGER) AS page
          FROM day_totals)
SELECT contract, year, page, min(period) AS first_period, max(period) AS last_period,
       count(*) AS n_rows, max(value) AS max_value
FROM paged GROUP BY contract, year, page"""

FIRST_ROWS_SUM_DAY_SQL = f"""WITH {ROLLUP_CTES_SQL}
SELECT row_number() OVER (ORDER BY contract, period) AS pos, contract, period, value
FROM (SELECT * FROM day_totals ORDER BY contract, period LIMIT 10) x"""

CONTRACT_YEAR_REPORT_SQL = f"""WITH {ROLLUP_CTES_SQL},
r AS (SELECT contract, period, value FROM (
        SELECT *, max(year(period)) OVER (PARTITION BY contract) AS latest FROM month_totals) x
      WHERE year(period) = latest)
SELECT contract, period, strftime(period, '%Y-%m') AS label, 'kW' AS unit, value,
       CAST((row_number() OVER (PARTITION BY contract ORDER BY period) - 1) // 6 + 1 AS INTEGER) AS page,
       CASE WHEN sum(value) OVER (PARTITION BY contract) = 0 THEN NULL
            ELSE value / sum(value) OVER (PARTITION BY contract) END AS share
FROM r"""
