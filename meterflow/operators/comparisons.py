"""Households and cities compared: with each other, with the year before, and for publication.

All comparisons start from the contracts' monthly rollups. A contract belongs to
the city of its consumer's address; towns of one name are one city here, except
in the published figures, which keep places apart by their address URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.ranks import ranked_values
from meterflow.operators.rollups import ROLLUP_CTES_SQL
from meterflow.operators.territory import CONTRACT_CITIES_SQL, FRANCE
from meterflow.session import materialize
from meterflow.sources.documents import consumer_fields, contract_fields

# Decimals to which totals are compared, so that equal ones tie however they were summed.
DECIMALS = 9


def household_comparison(month_totals: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each monthly total against its city's mean, and the share of the city's other contracts below it.

    ``contracts`` maps contract -> city. A large city's contracts are ranked by
    range (see ``ranks``), so none is sorted in one task.
    """
    city = ["city", "period"]
    rows = materialize(month_totals.sparkSession, month_totals.join(contracts.select("contract", "city"), "contract").withColumn(
        "rounded", F.round("value", DECIMALS)))
    means = rows.groupBy(*city).agg(F.count(F.lit(1)).alias("n_contracts"), F.avg("value").alias("city_mean"))
    ranks = ranked_values(rows.groupBy(*city, "rounded").agg(F.count(F.lit(1)).alias("n")), city, "rounded")
    mean = F.when(F.round("city_mean", DECIMALS) != 0, F.col("city_mean"))
    return rows.join(means, city).join(ranks.select(*city, "rounded", "before"), [*city, "rounded"]).select(
        "contract", "period", "city", "value", "n_contracts", "city_mean", (F.col("value") / mean).alias("ratio"),
        (F.col("before") / F.nullif(F.col("n_contracts") - 1, F.lit(0))).alias("lower_share"))


def city_savings(month_avgs: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each city's mean daily total of a month against the same month a year before, over the same contracts."""
    same_month = Window.partitionBy("contract", F.month("period")).orderBy("period")
    pairs = month_avgs.select(
        "contract", "period", "value", F.lag("period").over(same_month).alias("earlier"),
        F.lag("value").over(same_month).alias("previous")).where(F.col("earlier") == F.add_months("period", -12))
    return pairs.join(contracts.select("contract", "city"), "contract").groupBy("city", "period").agg(
        F.count(F.lit(1)).alias("n_contracts"), F.avg("value").alias("value"), F.avg("previous").alias("previous_value"),
    ).withColumn("ratio", F.col("value") / F.nullif("previous_value", F.lit(0.0)))


def open_city_figures(month_totals: DataFrame, contract_docs: DataFrame, consumer_docs: DataFrame,
                      min_contracts: int = 10) -> DataFrame:
    """Monthly means that rest on at least ``min_contracts`` contracts each: level, place, period, n_contracts, value.

    Places with fewer are pooled into their department, and departments with
    fewer into the country. Pools are formed from the places' counts and sums.
    """
    french = consumer_fields(consumer_docs).where((F.col("country") == FRANCE) & F.col("post_name").isNotNull())
    homes = contract_fields(contract_docs).join(french.select("consumer", "post_name"), "consumer").select("contract", "post_name")

    def enough(enough_rows: DataFrame, level: str, place: str) -> DataFrame:
        return enough_rows.where(F.col("n") >= min_contracts).select(
            F.lit(level).alias("level"), F.col(place).alias("place"), "period", F.col("n").alias("n_contracts"),
            (F.col("total") / F.col("n")).alias("value"))

    def pooled(rows: DataFrame, *by: str) -> DataFrame:
        return rows.where(F.col("n") < min_contracts).groupBy(*by, "period").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    department = F.coalesce(F.get(F.split("post_name", "/"), F.size(F.split("post_name", "/")) - 2), F.lit(""))
    places = materialize(month_totals.sparkSession, month_totals.join(homes, "contract").groupBy("post_name", "period").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")).withColumn("department", department))
    departments = pooled(places, "department")
    country = pooled(departments).withColumn("country", F.lit(FRANCE))
    return enough(places, "city", "post_name").unionByName(enough(departments, "department", "department")).unionByName(
        enough(country, "country", "country"))


# The same results in SQL (DuckDB).
_HOMES_SQL = f"homes AS (SELECT contract, city FROM ({CONTRACT_CITIES_SQL}) x WHERE country = 'FR' AND city IS NOT NULL)"

HOUSEHOLD_COMPARISON_SQL = f"""WITH {ROLLUP_CTES_SQL}, {_HOMES_SQL},
r AS (SELECT t.contract, t.period, h.city, t.value, round(t.value, {DECIMALS}) AS rounded
      FROM month_totals t JOIN homes h ON h.contract = t.contract),
s AS (SELECT *, count(*) OVER (PARTITION BY city, period) AS n, avg(value) OVER (PARTITION BY city, period) AS m,
             rank() OVER (PARTITION BY city, period ORDER BY rounded) - 1 AS lower FROM r)
SELECT contract, period, city, value, n AS n_contracts, m AS city_mean,
       CASE WHEN round(m, {DECIMALS}) <> 0 THEN value / m END AS ratio, CASE WHEN n > 1 THEN lower / (n - 1) END AS lower_share
FROM s"""

CITY_SAVINGS_SQL = f"""WITH {ROLLUP_CTES_SQL}, {_HOMES_SQL}
SELECT h.city, b.period, count(*) AS n_contracts, avg(b.mean) AS value, avg(a.mean) AS previous_value,
       CASE WHEN avg(a.mean) <> 0 THEN avg(b.mean) / avg(a.mean) END AS ratio
FROM month_totals b JOIN month_totals a ON a.contract = b.contract AND a.period + INTERVAL 1 YEAR = b.period
JOIN homes h ON h.contract = b.contract GROUP BY 1, 2"""

CITY_OPEN_DATA_SQL = f"""WITH {ROLLUP_CTES_SQL},
r AS (SELECT c._p.post_name AS place, coalesce(string_split(c._p.post_name, '/')[-2], '') AS department, t.period, t.value
      FROM month_totals t JOIN contract_docs k ON k._uri = t.contract JOIN consumer_docs c ON c._uri = k._p.consumer
      WHERE c._p.post_name IS NOT NULL AND regexp_extract(c._p.country, '[^/]*$') = 'FR'),
a AS (SELECT *, count(*) OVER (PARTITION BY place, period) AS n FROM r),
b AS (SELECT *, count(*) OVER (PARTITION BY department, period) AS m FROM a WHERE n < 10)
SELECT 'city' AS level, place, period, count(*) AS n_contracts, avg(value) AS value FROM a WHERE n >= 10 GROUP BY 2, 3
UNION ALL SELECT 'department', department, period, count(*), avg(value) FROM b WHERE m >= 10 GROUP BY 2, 3
UNION ALL SELECT 'country', 'FR', period, count(*), avg(value) FROM b WHERE m < 10 GROUP BY 3 HAVING count(*) >= 10"""
