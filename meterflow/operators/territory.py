"""Cities: municipalities, their contracts and the mean consumption across them.

A consumer belongs to a city when the last segment of its address area URI
equals the city name exactly and the last segment of its country URI is
``FR``. A contract belongs to the city of its consumer, so it counts in at
most one city. The substring variant keeps the looser matching where
the name may appear anywhere in the URI (so ``Varenne`` also takes
``Varennes-la-Forêt``).

City means average the contract totals of the contracts that reported in a
period; silent contracts do not count in the denominator. They are computed
from the contract totals of the same grain (daily, monthly or yearly totals),
never from a finer city series.

Joins: facts are always reduced to per-contract totals before they meet the
dimensions, and the (contract -> city) map is one row per contract, so the
joins are keyed by contract with bounded rows per key. Whether a side is
broadcast is left to adaptive execution, which measures it at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.text import last_segment
from meterflow.operators import rollups
from meterflow.operators.rollups import ROLLUP_CTES_SQL
from meterflow.sources.documents import area_fields, consumer_fields, contract_fields

MUNICIPALITY_TYPE = "geocifr:Commune_0"
FRANCE = "FR"


def municipalities(areas: DataFrame) -> DataFrame:
    """area, name of French municipalities; the first listed name whatever its language."""
    fields = area_fields(areas)
    return fields.where(
        F.array_contains("types", MUNICIPALITY_TYPE)
        & (last_segment("country_uri") == FRANCE)
    ).select("area", F.try_element_at("names", F.lit(1)).getField("v").alias("name"))


def contract_cities(contract_docs: DataFrame, consumer_docs: DataFrame) -> DataFrame:
    """Each stored contract with consumer, customer key, city name and country code."""
    consumers = consumer_fields(consumer_docs).select("consumer", "city", "country")
    return (
        contract_fields(contract_docs)
        .join(consumers, "consumer", "left")
        .select("contract", "consumer", "customer_key", "city", "country")
    )


def french_contract_cities(contract_docs: DataFrame, consumer_docs: DataFrame) -> DataFrame:
    """contract, consumer, city for contracts whose consumer lives in France."""
    consumers = (
        consumer_fields(consumer_docs)
        .where((F.col("country") == FRANCE) & F.col("city").isNotNull())
        .select("consumer", "city")
    )
    return contract_fields(contract_docs).join(consumers, "consumer").select("contract", "consumer", "city")


def city_contracts(contract_docs: DataFrame, consumer_docs: DataFrame, city: str) -> DataFrame:
    """city, contract, consumer of the contracts held in one named city."""
    return (
        french_contract_cities(contract_docs, consumer_docs)
        .where(F.col("city") == F.lit(city))
        .select(F.lit(city).alias("city"), "contract", "consumer")
    )


def city_contracts_substring(contract_docs: DataFrame, consumer_docs: DataFrame, city: str) -> DataFrame:
    """Contracts whose consumer's area URI contains ``city`` and country URI contains 'FR'."""
    consumers = (
        consumer_fields(consumer_docs)
        .where(F.col("post_name").contains(city) & F.col("country_uri").contains(FRANCE))
        .select("consumer")
    )
    return (
        contract_fields(contract_docs)
        .join(consumers, "consumer", "left_semi")
        .select(F.lit(city).alias("city"), "contract", "consumer")
    )


def list_cities(areas: DataFrame, consumer_docs: DataFrame, contract_docs: DataFrame) -> DataFrame:
    """Distinct names of municipalities where some consumer holds a contract."""
    holders = consumer_fields(consumer_docs).join(
        contract_fields(contract_docs).select("consumer"), "consumer", "left_semi"
    )
    return (
        municipalities(areas)
        .join(holders.select(F.col("post_name").alias("area")).distinct(), "area", "left_semi")
        .where(F.col("name").isNotNull())
        .select(F.col("name").alias("city"))
        .distinct()
    )


def listed_city_contracts(areas: DataFrame, consumer_docs: DataFrame, contract_docs: DataFrame) -> DataFrame:
    """contract -> city for every city of ``list_cities``: one row per contract."""
    cities = list_cities(areas, consumer_docs, contract_docs)
    return french_contract_cities(contract_docs, consumer_docs).join(cities, "city", "left_semi")


def city_mean(totals: DataFrame, contracts: DataFrame) -> DataFrame:
    """city, period, value: mean of the contract totals per city and period.

    ``totals`` is (contract, period, value) at one grain; ``contracts`` maps
    contract -> city with one row per (city, contract).
    """
    return (
        totals.join(contracts.select("contract", "city"), "contract")
        .groupBy("city", "period")
        .agg(F.avg("value").alias("value"))
    )


def city_avg(typed: DataFrame, contracts: DataFrame, grain: str) -> DataFrame:
    """Mean contract total per city at one grain, from the given contracts' rollups only."""
    return city_mean(rollups.contract_rollup(typed, "sum", grain, contracts), contracts)


def city_avg_day(typed: DataFrame, contracts: DataFrame) -> DataFrame:
    return city_avg(typed, contracts, "day")


def city_avg_month(typed: DataFrame, contracts: DataFrame) -> DataFrame:
    return city_avg(typed, contracts, "month")


def city_avg_year(typed: DataFrame, contracts: DataFrame) -> DataFrame:
    return city_avg(typed, contracts, "year")


def all_city_averages(day_totals: DataFrame, contracts: DataFrame) -> DataFrame:
    """city, grain, period, value for every city in ``contracts`` and each grain.

    ``day_totals`` (contract, period, value) are the daily contract totals;
    monthly and yearly city means are taken over the monthly and yearly
    totals derived from them. Pass a saved daily frame (see
    ``session.materialize``) when several grains are read, so the readings are
    scanned once. Totals are joined to cities at the daily level, where rows
    per contract are bounded by the calendar: filtering raw readings by
    contract first would shuffle them by contract, with all the skew of a
    contract holding a large share of the readings.
    """
    month_totals = rollups.sum_month(day_totals)
    year_totals = rollups.sum_year(month_totals)
    frames = [
        city_mean(totals, contracts).withColumn("grain", F.lit(grain))
        for grain, totals in (("day", day_totals), ("month", month_totals), ("year", year_totals))
    ]
    return (
        frames[0].unionByName(frames[1]).unionByName(frames[2])
        .select("city", "grain", "period", "value")
    )


def city_overview(city_series: DataFrame, contracts: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city: contract count and the latest day, month and year means.

    ``city_series`` is the output of ``all_city_averages``; ``cities`` lists
    the cities to report (one row each, column ``city``).
    """
    counts = contracts.groupBy("city").agg(F.count(F.lit(1)).alias("n_contracts"))
    latest = city_series.groupBy("city").agg(*[
        expr
        for grain, label in (("day", "day"), ("month", "month"), ("year", "year"))
        for expr in (
            F.max(F.when(F.col("grain") == grain, F.col("period"))).alias(f"last_{label}"),
            F.max_by(F.when(F.col("grain") == grain, F.col("value")),
                     F.when(F.col("grain") == grain, F.col("period"))).alias(f"{label}_value"),
        )
    ])
    return (
        cities.join(counts, "city", "left")
        .join(latest, "city", "left")
        .select(
            "city",
            F.coalesce("n_contracts", F.lit(0)).cast("long").alias("n_contracts"),
            "last_day", "day_value", "last_month", "month_value", "last_year", "year_value",
        )
    )


def approx_city_day_contracts(typed: DataFrame, contracts: DataFrame) -> DataFrame:
    """city, period, reporting_contracts: contracts reporting per city and day.

    Readings are first reduced to distinct (contract, day) pairs, a
    partial-then-final aggregation whose shuffle is keyed by (contract, day),
    so a contract with a huge share of the readings is spread by day. After
    that reduction each pair counts once, and a plain count per (city, day)
    is both exact and cheaper than a distinct-count sketch: Spark's
    HyperLogLog++ keeps a dense register array per group, which for millions
    of (city, day) groups costs far more memory than a counter. The estimate
    is therefore exact, well inside the allowed error.
    """
    reporting = typed.select("contract", F.to_date("ts").alias("period")).distinct()
    return (
        reporting.join(contracts.select("contract", "city"), "contract")
        .groupBy("city", "period")
        .agg(F.count(F.lit(1)).cast("double").alias("reporting_contracts"))
    )


def approx_city_month_quantiles(month_totals: DataFrame, contracts: DataFrame,
                                accuracy: int = 10000) -> DataFrame:
    """city, period, n_contracts, p50, p90 of the contract monthly totals.

    Quantiles use Spark's mergeable Greenwald-Khanna summaries (relative rank
    error 1/accuracy), so no city's values are ever gathered in one place.
    """
    return (
        month_totals.join(contracts.select("contract", "city"), "contract")
        .groupBy("city", "period")
        .agg(
            F.count(F.lit(1)).alias("n_contracts"),
            F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"),
        )
        .select("city", "period", "n_contracts",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


# The same result in SQL (DuckDB). The single-city statements take the listed city
# with the most contracts (ties: smallest name), as the jobs do by default.

_LAST = "regexp_extract({0}, '[^/]*$')"

MUNICIPALITIES_SQL = f"""
SELECT _uri AS area, CASE WHEN len(_p.name) > 0 THEN _p.name[1].v END AS name
FROM areas
WHERE coalesce(list_contains(_t, '{MUNICIPALITY_TYPE}'), false) AND {_LAST.format('_p.country')} = 'FR'
"""

LIST_CITIES_SQL = f"""
SELECT DISTINCT name AS city FROM ({MUNICIPALITIES_SQL}) m
WHERE name IS NOT NULL
  AND area IN (SELECT _p.post_name FROM consumer_docs
               WHERE _uri IN (SELECT _p.consumer FROM contract_docs))
"""

CONTRACT_CITIES_SQL = f"""
SELECT k._uri AS contract, k._p.consumer AS consumer, k._p.customer_key AS customer_key,
       {_LAST.format('c._p.post_name')} AS city, {_LAST.format('c._p.country')} AS country
FROM contract_docs k LEFT JOIN consumer_docs c ON c._uri = k._p.consumer
"""

CITY_CTES_SQL = f"""
cities AS ({LIST_CITIES_SQL}),
french AS (SELECT contract, consumer, city FROM ({CONTRACT_CITIES_SQL}) x
           WHERE country = 'FR' AND city IS NOT NULL),
listed AS (SELECT * FROM french WHERE city IN (SELECT city FROM cities)),
busiest AS (SELECT city FROM listed GROUP BY city ORDER BY count(*) DESC, city LIMIT 1),
one_city AS (SELECT * FROM french WHERE city = (SELECT city FROM busiest))
"""

CITY_CONTRACTS_SQL = f"WITH {CITY_CTES_SQL} SELECT city, contract, consumer FROM one_city"


def _one_city_sql(totals: str) -> str:
    return f"""WITH {ROLLUP_CTES_SQL}, {CITY_CTES_SQL}
SELECT (SELECT city FROM busiest) AS city, t.period, avg(t.value) AS value
FROM {totals} t WHERE t.contract IN (SELECT contract FROM one_city)
GROUP BY t.period"""


CITY_AVG_DAY_SQL = _one_city_sql("day_totals")
CITY_AVG_MONTH_SQL = _one_city_sql("month_totals")
CITY_AVG_YEAR_SQL = _one_city_sql("year_totals")

CITY_AVG_DAY_SUBSTRING_SQL = f"""WITH {ROLLUP_CTES_SQL}, {CITY_CTES_SQL},
matched AS (SELECT k._uri AS contract FROM contract_docs k JOIN consumer_docs c ON c._uri = k._p.consumer
            WHERE contains(c._p.post_name, (SELECT city FROM busiest)) AND contains(c._p.country, 'FR'))
SELECT (SELECT city FROM busiest) AS city, t.period, avg(t.value) AS value
FROM day_totals t WHERE t.contract IN (SELECT contract FROM matched)
GROUP BY t.period"""

ALL_CITY_AVERAGES_BODY_SQL = f"""
all_city AS (
  SELECT l.city, 'day' AS grain, t.period, avg(t.value) AS value
  FROM day_totals t JOIN listed l ON l.contract = t.contract GROUP BY l.city, t.period
  UNION ALL
  SELECT l.city, 'month', t.period, avg(t.value)
  FROM month_totals t JOIN listed l ON l.contract = t.contract GROUP BY l.city, t.period
  UNION ALL
  SELECT l.city, 'year', t.period, avg(t.value)
  FROM year_totals t JOIN listed l ON l.contract = t.contract GROUP BY l.city, t.period)
"""

ALL_CITY_AVERAGES_SQL = f"""WITH {ROLLUP_CTES_SQL}, {CITY_CTES_SQL}, {ALL_CITY_AVERAGES_BODY_SQL}
SELECT city, grain, period, value FROM all_city"""

CITY_SERIES_DAY_SQL = f"""WITH {ROLLUP_CTES_SQL}, {CITY_CTES_SQL}, {ALL_CITY_AVERAGES_BODY_SQL}
SELECT city, row_number() OVER (PARTITION BY city ORDER BY period) AS pos, period, value
FROM all_city WHERE grain = 'day'"""

CITY_OVERVIEW_SQL = f"""WITH {ROLLUP_CTES_SQL}, {CITY_CTES_SQL}, {ALL_CITY_AVERAGES_BODY_SQL},
latest AS (SELECT city, grain, max(period) AS period, arg_max(value, period) AS value
           FROM all_city GROUP BY city, grain)
SELECT c.city,
       (SELECT count(*) FROM listed l WHERE l.city = c.city) AS n_contracts,
       d.period AS last_day, d.value AS day_value,
       m.period AS last_month, m.value AS month_value,
       y.period AS last_year, y.value AS year_value
FROM cities c
LEFT JOIN latest d ON d.city = c.city AND d.grain = 'day'
LEFT JOIN latest m ON m.city = c.city AND m.grain = 'month'
LEFT JOIN latest y ON y.city = c.city AND y.grain = 'year'"""

AVAILABLE_YEARS_SQL = f"""WITH {ROLLUP_CTES_SQL}, {CITY_CTES_SQL}, {ALL_CITY_AVERAGES_BODY_SQL}
SELECT DISTINCT 'contract' AS scope, contract AS subject, CAST(year(period) AS INTEGER) AS year FROM day_totals
UNION
SELECT DISTINCT 'city', city, CAST(year(period) AS INTEGER) FROM all_city WHERE grain = 'day'"""

APPROX_CITY_DAY_CONTRACTS_SQL = f"""WITH {ROLLUP_CTES_SQL}, {CITY_CTES_SQL}
SELECT l.city, d.period, CAST(count(*) AS DOUBLE) AS reporting_contracts
FROM (SELECT DISTINCT contract, CAST(ts AS DATE) AS period FROM typed) d
JOIN listed l ON l.contract = d.contract
GROUP BY l.city, d.period"""
