"""Contracts grouped by the time of day at which they use energy, for tariffs and advice."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import materialize

# Quarters of the UTC day, from midnight.
QUARTERS = ("night", "morning", "afternoon", "evening")


def day_shares(hours: DataFrame) -> DataFrame:
    """contract and the share of each quarter of the day, from hourly means (contract, period, value).

    Contracts without a positive mean in every quarter are left out.
    """
    quarter = F.floor(F.hour("period") / 6)
    means = hours.groupBy("contract").agg(*[
        F.avg(F.when(quarter == i, F.col("value"))).alias(name) for i, name in enumerate(QUARTERS)])
    total = sum((F.col(name) for name in QUARTERS), F.lit(0.0))
    return means.where(" and ".join(f"{name} > 0" for name in QUARTERS)).select(
        "contract", *[(F.col(name) / total).alias(name) for name in QUARTERS])


def usage_segments(hours: DataFrame, k: int = 4) -> DataFrame:
    """``day_shares`` with a segment from 1 to ``k``, in order of the share used at night.

    Centres move until the assignment has settled. With fewer than ``k``
    different contracts there are as many segments as there are different ones.
    """
    shares = materialize(hours.sparkSession, day_shares(hours))
    different = shares.select(*QUARTERS).distinct().limit(k).count()
    if different < 2:
        return shares.withColumn("segment", F.lit(1))
    points = shares.withColumn("features", array_to_vector(F.array(*QUARTERS)))
    model = KMeans(k=different, seed=1, maxIter=300, tol=1e-9, predictionCol="cluster").fit(points)
    found = materialize(hours.sparkSession, model.transform(points).select(*shares.columns, "cluster"))
    nights = found.groupBy("cluster").agg(F.avg("night").alias("night")).orderBy(F.desc("night"), "cluster").collect()
    number = F.create_map(*[F.lit(x) for i, row in enumerate(nights, 1) for x in (row["cluster"], i)])
    return found.select(*shares.columns, number[F.col("cluster")].alias("segment"))
