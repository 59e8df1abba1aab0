"""Exact ranks and medians within groups of any size.

A group may hold a large share of all rows, so no task may sort one whole.
Equal values are counted first, then dealt into ranges over all groups at once. A
value's rank is the rows in earlier ranges of its group plus those before it in
its own range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import materialize


def ranked_values(counts: DataFrame, group: list[str], value: str) -> DataFrame:
    """``counts`` with ``before`` (rows of the group with a smaller value) and ``total`` (all its rows).

    ``counts`` has one row per group and value, and its number of rows ``n``.
    """
    ranged = materialize(counts.sparkSession, counts.repartitionByRange(*group, value).withColumn(
        "_range", F.spark_partition_id()))
    whole, earlier = Window.partitionBy(*group), (Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*group, "_range").agg(F.sum("n").alias("_rows")).select(
        *group, "_range", F.sum("_rows").over(whole).alias("total"),
        F.coalesce(F.sum("_rows").over(whole.orderBy("_range").rowsBetween(*earlier)), F.lit(0)).alias("_start"))
    within = F.sum("n").over(Window.partitionBy(*group, "_range").orderBy(value).rowsBetween(*earlier))
    return ranged.join(starts, [*group, "_range"]).select(
        *counts.columns, (F.col("_start") + F.coalesce(within, F.lit(0))).alias("before"), "total")


def exact_medians(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """The group columns and ``median``: the middle value, or the mean of the middle two."""
    counts = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("n"))
    first, last = F.expr("(total - 1) div 2"), F.expr("total div 2")
    middle = (F.col("before") <= last) & (F.col("before") + F.col("n") > first)
    return ranked_values(counts, group, value).where(middle).groupBy(*group).agg(
        ((F.min(value) + F.max(value)) / 2).alias("median"))
