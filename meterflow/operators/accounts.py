"""From a log-in e-mail to a contract, and to the series a user's page shows.

An e-mail resolves only when it names exactly one person and that person
holds exactly one contract; otherwise the status says why it does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.rollups import ROLLUP_CTES_SQL
from meterflow.operators.series import with_position
from meterflow.sources.documents import consumer_fields, contract_fields


def contract_for_email(emails: DataFrame, consumer_docs: DataFrame, contract_docs: DataFrame) -> DataFrame:
    """email, status, contract for each distinct e-mail in ``emails`` (column ``email``).

    Persons and contracts are first counted per e-mail and per person, so
    every join meets one row per key.
    """
    persons = (
        consumer_fields(consumer_docs)
        .where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("n_persons"), F.min("consumer").alias("consumer"))
    )
    holdings = (
        contract_fields(contract_docs)
        .where(F.col("consumer").isNotNull())
        .groupBy("consumer")
        .agg(F.count(F.lit(1)).alias("n_contracts"), F.min("contract").alias("contract"))
    )
    status = (
        F.when(F.col("n_persons").isNull(), F.lit("no_person"))
        .when(F.col("n_persons") > 1, F.lit("many_persons"))
        .when(F.col("n_contracts").isNull(), F.lit("no_contract"))
        .when(F.col("n_contracts") > 1, F.lit("many_contracts"))
        .otherwise(F.lit("ok"))
    )
    resolved = (
        emails.where(F.col("email").isNotNull()).select("email").distinct()
        .join(persons, "email", "left")
        .join(holdings, "consumer", "left")
        .withColumn("status", status)
    )
    return resolved.select(
        "email", "status", F.when(F.col("status") == "ok", F.col("contract")).alias("contract")
    )


def resolved_contracts(resolved: DataFrame) -> DataFrame:
    """email, contract of the e-mails that resolve to exactly one contract."""
    return resolved.where(F.col("status") == "ok").select("email", "contract")


def email_series(resolved: DataFrame, rollup: DataFrame) -> DataFrame:
    """email, contract, pos, period, value: the rollup rows of each resolved e-mail.

    For large inputs, compute ``rollup`` from readings already restricted to
    ``resolved_contracts`` (a semi-join), so only those contracts' cascades run.
    """
    ok = resolved_contracts(resolved)
    rows = rollup.join(ok, "contract")
    return with_position(rows, "email").select("email", "contract", "pos", "period", "value")


# The same result in SQL (DuckDB).
CONTRACT_FOR_EMAIL_SQL = """
WITH emails AS (SELECT DISTINCT email FROM device_messages WHERE email IS NOT NULL),
persons AS (SELECT _p.email AS email, count(*) AS n, min(_uri) AS consumer FROM consumer_docs
            WHERE _p.email IS NOT NULL GROUP BY 1),
holdings AS (SELECT _p.consumer AS consumer, count(*) AS n, min(_uri) AS contract FROM contract_docs
             WHERE _p.consumer IS NOT NULL GROUP BY 1),
r AS (SELECT e.email, p.n AS n_persons, h.n AS n_contracts, h.contract
      FROM emails e LEFT JOIN persons p ON p.email = e.email LEFT JOIN holdings h ON h.consumer = p.consumer)
SELECT email, status, CASE WHEN status = 'ok' THEN contract END AS contract FROM (
  SELECT *, CASE WHEN n_persons IS NULL THEN 'no_person' WHEN n_persons > 1 THEN 'many_persons'
                 WHEN n_contracts IS NULL THEN 'no_contract' WHEN n_contracts > 1 THEN 'many_contracts'
                 ELSE 'ok' END AS status FROM r) x
"""

EMAIL_SERIES_SUM_DAY_SQL = f"""WITH {ROLLUP_CTES_SQL}, ok AS (
  SELECT email, contract FROM ({CONTRACT_FOR_EMAIL_SQL}) r WHERE status = 'ok')
SELECT ok.email, ok.contract, row_number() OVER (PARTITION BY ok.email ORDER BY d.period) AS pos,
       d.period, d.value
FROM day_totals d JOIN ok ON ok.contract = d.contract"""
