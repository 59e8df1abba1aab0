"""Loading the raw CSV feeds into the store.

Store layout under ``store``:

* ``consumers``, ``contracts``: merged with insert-if-absent (first line wins,
  never updated), keyed by ``consumer_id`` and ``contract_id``
* ``feed_lines``: every reading line, appended in one pass and partitioned by
  ``status`` (``reading``; ``rejected``, the quarantine of lines with an
  unreadable time or value; ``orphan``, without a contract) and ``month`` (of the
  reading), so that later reads of a date range prune folders
* ``reports/orphan_feed_keys``: keys of the lines without a contract, one folder per load

Readings are routed with *all* contract lines, before duplicate contract ids
are merged away, so a skipped contract line still routes its key.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from meterflow.functions.ids import string_hash_id
from meterflow.functions.text import last_segment
from meterflow.operators import feeds
from meterflow.operators.rollups import contract_rollup
from meterflow.operators.territory import FRANCE
from meterflow.sources.store import append_records, insert_if_absent, read_table

LINES = "feed_lines"
ORPHANS = os.path.join("reports", "orphan_feed_keys")
LINES_SCHEMA = ("row_pos long, customer_key string, contract_id string, ts timestamp, kwh double, ts_text string, "
                "kwh_text string, reason string, status string, month date")
CONSUMER_KEY = ("consumer_id",)
CONTRACT_KEY = ("contract_id",)

SUMMARY_SCHEMA = StructType(
    [StructField("entity", StringType())]
    + [StructField(n, LongType()) for n in ("lines_read", "written", "duplicates", "orphans", "rejected")]
)


def merge_consumers(spark: SparkSession, consumer_rows: DataFrame, store: str,
                    make_id: feeds.MakeId = string_hash_id) -> int:
    """Insert built consumers whose id is not stored yet; returns rows added."""
    built = feeds.build_consumers(consumer_rows, make_id)
    return insert_if_absent(spark, built, os.path.join(store, "consumers"), CONSUMER_KEY, "row_pos")


def merge_contracts(spark: SparkSession, contract_rows: DataFrame, store: str,
                    make_id: feeds.MakeId = string_hash_id) -> int:
    """Insert built contracts whose id is not stored yet; returns rows added."""
    built = feeds.build_contracts(contract_rows, make_id)
    return insert_if_absent(spark, built, os.path.join(store, "contracts"), CONTRACT_KEY, "row_pos")


def stored(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    return read_table(spark, os.path.join(store, name))


def stored_lines(spark: SparkSession, store: str, status: str) -> DataFrame:
    """The stored reading lines of one status; an empty feed leaves a folder without files."""
    return spark.read.schema(LINES_SCHEMA).parquet(os.path.join(store, LINES)).where(F.col("status") == status).drop("status")


def _store_lines(lines: DataFrame, store: str) -> dict[str, int]:
    """Store routed lines and report the keys without a contract; returns the lines written by status."""
    spark, counted, statuses = lines.sparkSession, Observation(), ("reading", "rejected", "orphan")
    counts = [F.count_if(F.col("status") == status).alias(status) for status in statuses]
    append_records(lines.withColumn("month", F.trunc("ts", "month")).observe(counted, *counts),
                   os.path.join(store, LINES), ("status", "month"))
    keys = stored_lines(spark, store, "orphan").groupBy("customer_key").agg(F.count(F.lit(1)).alias("n_rows"))
    append_records(keys, os.path.join(store, ORPHANS, f"load={uuid.uuid4().hex}"))
    return {status: counted.get.get(status) or 0 for status in statuses}


def import_dataset(spark: SparkSession, consumer_rows: DataFrame, contract_rows: DataFrame,
                   consumption_rows: DataFrame, store: str, make_id: feeds.MakeId = string_hash_id) -> DataFrame:
    """Load the three feeds and return one summary row per entity.

    Law: lines_read = written + duplicates + orphans + rejected. The lines read
    are counted on the feeds themselves, the others as they are written.
    All loads into one store need the same ``make_id``, the id made of an e-mail.
    """
    consumers_read, contracts_read = consumer_rows.count(), contract_rows.count()
    consumers_written = merge_consumers(spark, consumer_rows, store, make_id)
    contracts_written = merge_contracts(spark, contract_rows, store, make_id)
    lines = _store_lines(feeds.routed_lines(consumption_rows, contract_rows, make_id), store)
    rows = [
        ("consumers", consumers_read, consumers_written, consumers_read - consumers_written, 0, 0),
        ("contracts", contracts_read, contracts_written, contracts_read - contracts_written, 0, 0),
        ("readings", consumption_rows.count(), lines["reading"], 0, lines["orphan"], lines["rejected"]),
    ]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


class RefusedFeed(ValueError):
    """A feed was not loaded because of an unreadable line."""


def strict_import(spark: SparkSession, consumer_rows: DataFrame, contract_rows: DataFrame, consumption_rows: DataFrame,
                  store: str, report: bool = False) -> DataFrame:
    """Load the feeds in order, each whole or not at all; return one row per feed with its first bad line.

    Only reading lines can be bad: those with a contract but an unreadable time
    or value. They are looked for before anything of their feed is stored.
    Feeds loaded earlier stay. A refused feed raises ``RefusedFeed``, unless the
    caller asks for the ``report``.
    """
    people = [("consumers", "loaded", consumer_rows.count(), 0, None, None, merge_consumers(spark, consumer_rows, store)),
              ("contracts", "loaded", contract_rows.count(), 0, None, None, merge_contracts(spark, contract_rows, store))]
    lines = feeds.routed_lines(consumption_rows, contract_rows)
    bad = lines.where("status = 'rejected'").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_pos").alias("first"), F.min_by("reason", "row_pos").alias("reason")).first()
    if bad["n"] and not report:
        raise RefusedFeed(f"reading line {bad['first']} has a {bad['reason']}; {bad['n']} lines are unreadable, none was stored")
    written = 0 if bad["n"] else _store_lines(lines, store)["reading"]
    status = "refused" if bad["n"] else "loaded"
    readings = ("readings", status, consumption_rows.count(), bad["n"], bad["first"], bad["reason"], written)
    return spark.createDataFrame([*people, readings], (
        "entity string, status string, lines_read long, bad_lines long, first_bad_pos long, first_bad_reason string, written long"))


def reversible_id(email: Column) -> Column:
    """An id that no two e-mails share, since the e-mail can be read back from it: its bytes in hexadecimal."""
    return F.concat(F.lit("e"), F.lower(F.hex(F.encode(email, "UTF-8"))))


def rekey_people(spark: SparkSession, consumer_rows: DataFrame, contract_rows: DataFrame, store: str,
                 make_id: feeds.MakeId = reversible_id) -> DataFrame:
    """Load people and contracts under ids made by ``make_id``; return the crosswalk from the 32-bit ids.

    One row per e-mail. ``recovered`` marks people whom a load under the 32-bit
    ids leaves out, because someone else's earlier line has the same id.
    """
    merge_consumers(spark, consumer_rows, store, make_id)
    merge_contracts(spark, contract_rows, store, make_id)
    email = F.coalesce("email", F.lit("")).alias("email")
    people = consumer_rows.select(email, "row_pos").groupBy("email").agg(F.min("row_pos").alias("first_row_pos")).withColumn(
        "old_id", string_hash_id("email"))
    first = F.min("first_row_pos").over(Window.partitionBy("old_id"))
    providers = feeds.build_contracts(contract_rows, lambda given: given).select(
        F.col("consumer_id").alias("email"), "provider_id").distinct().groupBy("email").agg(F.count(F.lit(1)).alias("n"))
    return people.withColumn("recovered", F.col("first_row_pos") > first).join(providers, "email", "left").select(
        "email", "old_id", make_id(F.col("email")).alias("new_id"), "first_row_pos", "recovered",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_contracts"))


def import_city_report(spark: SparkSession, consumer_rows: DataFrame, contract_rows: DataFrame,
                       consumption_rows: DataFrame, store: str) -> DataFrame:
    """Load the three feeds into an empty store, then report each city's monthly mean from what was stored."""
    import_dataset(spark, consumer_rows, contract_rows, consumption_rows, store)
    homes = stored(spark, store, "contracts").select("contract_id", "consumer_id").join(
        stored(spark, store, "consumers").where(F.col("country_id") == FRANCE).select(
            "consumer_id", last_segment("city_id").alias("city")), "consumer_id")
    typed = stored_lines(spark, store, "reading").select(F.col("contract_id").alias("contract"), "ts", "kwh")
    return contract_rollup(typed, "sum", "month").join(homes.withColumnRenamed("contract_id", "contract"), "contract").groupBy(
        "city", "period").agg(F.count(F.lit(1)).alias("n_contracts"), F.avg("value").alias("value"))


# The same result in SQL (DuckDB) of the merged tables when the target starts empty,
# and of the import summary.
MERGE_CONSUMERS_SQL = f"""WITH b AS ({feeds.BUILD_CONSUMERS_SQL})
SELECT consumer_id, row_pos, email, first_name, last_name, display_name, street, post_code, city_id, country_id
FROM (SELECT *, row_number() OVER (PARTITION BY consumer_id ORDER BY row_pos) AS rn FROM b) x WHERE rn = 1"""

MERGE_CONTRACTS_SQL = f"""WITH b AS ({feeds.BUILD_CONTRACTS_SQL})
SELECT contract_id, row_pos, provider_id, consumer_id, customer_key, display_name
FROM (SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY row_pos) AS rn FROM b) x WHERE rn = 1"""

IMPORT_DATASET_SQL = f"""
SELECT 'consumers' AS entity, (SELECT count(*) FROM consumer_rows) AS lines_read,
       (SELECT count(*) FROM ({MERGE_CONSUMERS_SQL}) m) AS written,
       (SELECT count(*) FROM consumer_rows) - (SELECT count(*) FROM ({MERGE_CONSUMERS_SQL}) m) AS duplicates,
       0 AS orphans, 0 AS rejected
UNION ALL
SELECT 'contracts', (SELECT count(*) FROM contract_rows),
       (SELECT count(*) FROM ({MERGE_CONTRACTS_SQL}) m),
       (SELECT count(*) FROM contract_rows) - (SELECT count(*) FROM ({MERGE_CONTRACTS_SQL}) m), 0, 0
UNION ALL
SELECT 'readings', (SELECT count(*) FROM consumption_rows),
       (SELECT count(*) FROM ({feeds.BUILD_READINGS_SQL}) r), 0,
       (SELECT count(*) FROM consumption_rows) - (SELECT count(*) FROM ({feeds.RESOLVE_FEED_CONTRACTS_SQL}) r),
       (SELECT count(*) FROM ({feeds.REJECTED_FEED_ROWS_SQL}) r)
"""

_MERGED_SQL = f"""consumers AS ({MERGE_CONSUMERS_SQL}), contracts AS ({MERGE_CONTRACTS_SQL})"""

STRICT_IMPORT_SQL = f"""WITH i AS ({IMPORT_DATASET_SQL}), bad AS ({feeds.REJECTED_FEED_ROWS_SQL}),
b AS (SELECT count(*) AS n, min(row_pos) AS pos, arg_min(reason, row_pos) AS reason FROM bad)
SELECT entity, CASE WHEN rejected > 0 THEN 'refused' ELSE 'loaded' END AS status, lines_read, rejected AS bad_lines,
       CASE WHEN rejected > 0 THEN b.pos END AS first_bad_pos, CASE WHEN rejected > 0 THEN b.reason END AS first_bad_reason,
       CASE WHEN rejected > 0 THEN 0 ELSE written END AS written
FROM i, b"""

REKEY_PEOPLE_SQL = f"""WITH {_MERGED_SQL}, built AS ({feeds.BUILD_CONSUMERS_SQL}),
people AS (SELECT email, any_value(consumer_id) AS old_id, min(row_pos) AS first_row_pos FROM built GROUP BY 1),
held AS (SELECT coalesce(email, '') AS email, count(DISTINCT coalesce(country, '') || '/' || coalesce(siret, '')) AS n
         FROM contract_rows GROUP BY 1)
SELECT p.email, p.old_id, 'e' || lower(hex(encode(p.email))) AS new_id, p.first_row_pos,
       p.email NOT IN (SELECT email FROM consumers) AS recovered, coalesce(h.n, 0) AS n_contracts
FROM people p LEFT JOIN held h ON h.email = p.email"""

IMPORT_CITY_REPORT_SQL = f"""WITH {_MERGED_SQL}, lines AS ({feeds.BUILD_READINGS_SQL}),
hourly AS (SELECT contract_id, date_trunc('hour', ts) AS h, avg(kwh) AS v FROM lines GROUP BY 1, 2),
months AS (SELECT contract_id, CAST(date_trunc('month', h) AS DATE) + 1 AS period, sum(v) AS v FROM hourly GROUP BY 1, 2)
SELECT regexp_extract(p.city_id, '[^/]*$') AS city, m.period, count(*) AS n_contracts, avg(m.v) AS value
FROM months m JOIN contracts k ON k.contract_id = m.contract_id JOIN consumers p ON p.consumer_id = k.consumer_id
WHERE p.country_id = 'FR' GROUP BY 1, 2"""
