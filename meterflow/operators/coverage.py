"""Where every stored reading ends: in the city figures, or at the document that keeps it out of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.text import last_segment
from meterflow.operators.readings import TYPED_READINGS_SQL, is_typed
from meterflow.operators.territory import FRANCE, LIST_CITIES_SQL, list_cities
from meterflow.sources.documents import consumer_fields, contract_fields


def trace_to_city(reading_docs: DataFrame, contract_docs: DataFrame, consumer_docs: DataFrame, areas: DataFrame) -> DataFrame:
    """outcome, subject and n_readings: the first thing that is wrong on the way to a city, or ``counted``.

    Readings are counted per contract first, so only those counts follow the
    links from contract to person to city.
    """
    per_contract = reading_docs.select(F.col("_p.contract").alias("contract"), is_typed().alias("typed")).groupBy(
        "contract", "typed").agg(F.count(F.lit(1)).alias("n"))
    contracts = contract_fields(contract_docs).select("contract", "consumer", F.lit(True).alias("has_contract"))
    people = consumer_fields(consumer_docs).select("consumer", "post_name", "country", F.lit(True).alias("has_person"))
    listed = list_cities(areas, consumer_docs, contract_docs).withColumn("is_listed", F.lit(True))
    traced = per_contract.join(contracts, "contract", "left").join(people, "consumer", "left").withColumn(
        "city", last_segment("post_name")).join(listed, "city", "left")

    def ends(outcome: str, subject: str) -> F.Column:
        return F.struct(F.lit(outcome).alias("outcome"), F.col(subject).alias("subject"))

    end = (
        F.when(~F.col("typed"), ends("invalid_reading", "contract"))
        .when(F.col("has_contract").isNull(), ends("no_contract", "contract"))
        .when(F.col("has_person").isNull(), ends("no_person", "contract"))
        .when(F.col("post_name").isNull(), ends("no_city", "consumer"))
        .when(~F.col("country").eqNullSafe(F.lit(FRANCE)), ends("foreign", "consumer"))
        .when(F.col("is_listed").isNull(), ends("unlisted_city", "post_name"))
        .otherwise(ends("counted", "post_name"))
    )
    return traced.select(end.alias("end"), "n").groupBy("end.outcome", "end.subject").agg(F.sum("n").alias("n_readings"))


# The same result in SQL (DuckDB).
TRACE_TO_CITY_SQL = f"""
WITH valid AS (SELECT contract, count(*) AS n FROM ({TYPED_READINGS_SQL}) t GROUP BY 1),
all_rows AS (SELECT _p.contract AS contract, count(*) AS n FROM reading_docs GROUP BY 1),
split AS (SELECT contract, n, true AS typed FROM valid
          UNION ALL SELECT a.contract, a.n - coalesce(v.n, 0), false FROM all_rows a LEFT JOIN valid v ON v.contract = a.contract
          WHERE a.n > coalesce(v.n, 0)),
ends AS (SELECT s.n, CASE
    WHEN NOT typed THEN ['invalid_reading', s.contract]
    WHEN k._uri IS NULL THEN ['no_contract', s.contract]
    WHEN c._uri IS NULL THEN ['no_person', s.contract]
    WHEN c._p.post_name IS NULL THEN ['no_city', c._uri]
    WHEN coalesce(regexp_extract(c._p.country, '[^/]*$'), '') <> 'FR' THEN ['foreign', c._uri]
    WHEN regexp_extract(c._p.post_name, '[^/]*$') NOT IN (SELECT city FROM ({LIST_CITIES_SQL}) l) THEN ['unlisted_city', c._p.post_name]
    ELSE ['counted', c._p.post_name] END AS e
  FROM split s LEFT JOIN contract_docs k ON k._uri = s.contract LEFT JOIN consumer_docs c ON c._uri = k._p.consumer)
SELECT e[1] AS outcome, e[2] AS subject, CAST(sum(n) AS BIGINT) AS n_readings FROM ends GROUP BY 1, 2"""
