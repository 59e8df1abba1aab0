"""Consumption per energy provider.

Each contract names its provider. The provider view adds the monthly totals
of the provider's contracts (the same monthly totals as the contract series)
and counts the contracts that reported in the month. One provider may hold
most contracts: the grouping is a partial-then-final aggregation over
per-contract monthly rows, so that provider never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.rollups import ROLLUP_CTES_SQL
from meterflow.sources.documents import contract_fields


def provider_month_totals(month_totals: DataFrame, contract_docs: DataFrame) -> DataFrame:
    """provider, period, n_contracts, total, mean_per_contract per provider and month.

    Readings whose contract is not stored have no provider and are left out.
    """
    providers = contract_fields(contract_docs).where(F.col("provider").isNotNull()).select("contract", "provider")
    return (
        month_totals.join(providers, "contract")
        .groupBy("provider", "period")
        .agg(
            F.count(F.lit(1)).alias("n_contracts"),
            F.sum("value").alias("total"),
            F.avg("value").alias("mean_per_contract"),
        )
    )


# The same result in SQL (DuckDB).
PROVIDER_MONTH_TOTALS_SQL = f"""WITH {ROLLUP_CTES_SQL}
SELECT k._p.provider AS provider, m.period, count(*) AS n_contracts, sum(m.value) AS total,
       avg(m.value) AS mean_per_contract
FROM month_totals m JOIN contract_docs k ON k._uri = m.contract
WHERE k._p.provider IS NOT NULL
GROUP BY 1, 2"""
