"""Typing and quality reports of the stored reading documents.

``typed_readings`` is the input of every rollup: one row per valid reading
document, repeats included. A reading is valid when it names a contract, has
a date, and its measure text is a finite decimal number. Everything else is
set aside by ``rejected_readings`` with the first failing check as reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.parse import decimal_value, is_valid_measure, measure_value
from meterflow.sources.documents import contract_fields, reading_fields


def _with_checks(reading_docs: DataFrame) -> DataFrame:
    fields = reading_fields(reading_docs).withColumn("kwh", decimal_value("raw"))
    reason = (
        F.when(F.col("contract").isNull(), F.lit("no_contract"))
        .when(F.col("ts").isNull(), F.lit("no_date"))
        .when(F.col("kwh").isNull(), F.lit("bad_value"))
    )
    return fields.withColumn("reason", reason)


def is_typed() -> Column:
    """Whether a reading document is valid. The null checks are plain predicates that Parquet can use."""
    return (F.col("_p.contract").isNotNull() & F.col("_p.date").isNotNull() & is_valid_measure(F.col("_p.global_kwh")))


def typed_readings(reading_docs: DataFrame) -> DataFrame:
    """contract, ts, kwh of every valid reading document.

    The measure is validated in the filter and only converted in the
    projection, so the validation runs once per row.
    """
    return reading_fields(reading_docs.where(is_typed())).select("contract", "ts", measure_value("raw").alias("kwh"))


def rejected_readings(reading_docs: DataFrame) -> DataFrame:
    """uri, contract, ts, raw measure text and reason of every invalid document."""
    return (
        _with_checks(reading_docs)
        .where(F.col("reason").isNotNull())
        .select("uri", "contract", "ts", "raw", "reason")
    )


def duplicate_reading_ids(reading_docs: DataFrame) -> DataFrame:
    """Reading ids delivered more than once, with copy and distinct-value counts.

    Counted in two aggregation steps, (uri, text) then uri, so a heavily
    repeated id collapses in the map-side partial aggregation instead of
    landing whole in one task. A null measure text counts as one value.
    """
    per_text = (
        reading_fields(reading_docs)
        .groupBy("uri", "raw")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_text.groupBy("uri")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_values"))
        .where(F.col("copies") >= 2)
        .withColumn("conflicting", F.col("distinct_values") > 1)
        .select("uri", "copies", "distinct_values", "conflicting")
    )


def orphan_stored_readings(typed: DataFrame, contract_docs: DataFrame) -> DataFrame:
    """Per contract URI that names no stored contract: reading count and time range.

    Readings are first reduced to one row per contract (partial aggregation),
    so only that summary meets the contract table.
    """
    per_contract = typed.groupBy("contract").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    known = contract_fields(contract_docs).select("contract")
    return per_contract.join(known, "contract", "left_anti")


def contracts_without_readings(typed: DataFrame, contract_docs: DataFrame) -> DataFrame:
    """Stored contracts that have no valid reading at all."""
    reporting = typed.select("contract").distinct()
    return (
        contract_fields(contract_docs)
        .join(reporting, "contract", "left_anti")
        .select("contract", "consumer", "customer_key")
    )


# The same results stated in SQL for DuckDB (tables registered as views under
# their names), written independently of the Spark plans above.
MEASURE_TEXT_SQL = r"regexp_replace(_p.global_kwh, '^\s+|\s+$', '', 'g')"
MEASURE_VALUE_SQL = f"TRY_CAST({MEASURE_TEXT_SQL} AS DOUBLE)"
MEASURE_OK_SQL = (
    f"(coalesce(regexp_full_match({MEASURE_TEXT_SQL}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?'), false)"
    f" AND coalesce(isfinite({MEASURE_VALUE_SQL}), false))"
)

TYPED_READINGS_SQL = f"""
SELECT _p.contract AS contract, (_p.date AT TIME ZONE 'UTC') AS ts, {MEASURE_VALUE_SQL} AS kwh
FROM reading_docs
WHERE _p.contract IS NOT NULL AND _p.date IS NOT NULL AND {MEASURE_OK_SQL}
"""

REJECTED_READINGS_SQL = f"""
SELECT _uri AS uri, _p.contract AS contract, (_p.date AT TIME ZONE 'UTC') AS ts, _p.global_kwh AS raw,
       CASE WHEN _p.contract IS NULL THEN 'no_contract'
            WHEN _p.date IS NULL THEN 'no_date'
            ELSE 'bad_value' END AS reason
FROM reading_docs
WHERE _p.contract IS NULL OR _p.date IS NULL OR NOT {MEASURE_OK_SQL}
"""

DUPLICATE_READING_IDS_SQL = """
SELECT _uri AS uri, count(*) AS copies,
       count(DISTINCT _p.global_kwh) + max(CASE WHEN _p.global_kwh IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       count(DISTINCT _p.global_kwh) + max(CASE WHEN _p.global_kwh IS NULL THEN 1 ELSE 0 END) > 1 AS conflicting
FROM reading_docs GROUP BY _uri HAVING count(*) >= 2
"""

ORPHAN_STORED_READINGS_SQL = f"""
WITH typed AS ({TYPED_READINGS_SQL})
SELECT contract, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM typed WHERE contract NOT IN (SELECT _uri FROM contract_docs)
GROUP BY contract
"""

CONTRACTS_WITHOUT_READINGS_SQL = f"""
WITH typed AS ({TYPED_READINGS_SQL})
SELECT _uri AS contract, _p.consumer AS consumer, _p.customer_key AS customer_key
FROM contract_docs WHERE _uri NOT IN (SELECT contract FROM typed)
"""
