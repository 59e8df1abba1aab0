"""Connected components of a link table, as Spark joins and aggregations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Links that one task joins into groups: bounds its memory.
TASK_LINKS = 500_000


def _stars(links: DataFrame, nearest: DataFrame) -> DataFrame:
    """Tie each linked node b of a to a's smallest neighbour."""
    return links.join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def group_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked id with the smallest id it reaches: as many rows as ids, however many links."""
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[:len(a)], place[len(a):]
    least = np.arange(len(ids))
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, before[a], low)
        np.minimum.at(least, before[b], low)
        least = least[least]
        if (least == before).all():
            return ids, ids[least]


def _join_groups(links: pd.DataFrame) -> pd.DataFrame:
    a, b = group_links(links["a"].to_numpy("int64"), links["b"].to_numpy("int64"))
    return pd.DataFrame({"a": a[a != b], "b": b[a != b]})


def _is_settled(links: DataFrame) -> bool:
    """Whether every node is tied to one other, which itself is tied to none."""
    ends = links.selectExpr("a as id", "1 as ties", "0 as centre").unionByName(
        links.selectExpr("b as id", "0 as ties", "1 as centre"))
    return ends.groupBy("id").agg(F.sum("ties").alias("ties"), F.max("centre").alias("centre")).where(
        "ties + centre > 1").isEmpty()


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """id and component_id (the smallest id reachable) of every node in ``links`` (columns a, b).

    Each round first joins the links within shares of bounded size. Where groups
    of several shares meet, nodes are then tied to the smallest node among their
    neighbours, first for larger neighbours, then for smaller ones, so that chains
    shorten in a few rounds. Every round is written under ``folder``: a lost
    executor costs one round, and Spark splits the joins of nodes with many links.
    """
    read, turn = links.sparkSession.read.parquet, 0
    links.where("a <> b").select("a", "b").write.parquet(f"{folder}/links")
    links = read(f"{folder}/links")
    while True:
        shares = max(1, -(-links.count() // TASK_LINKS))
        links.groupBy(F.pmod(F.xxhash64("a"), F.lit(shares))).applyInPandas(_join_groups, "a long, b long").write.parquet(
            f"{folder}/links-{turn}")
        links = read(f"{folder}/links-{turn}")
        if shares == 1 or _is_settled(links):
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = _stars(both.where("b > a"), nearest).unionByName(nearest.where("a > least").select("a", F.col("least").alias("b")))
        large.distinct().write.parquet(f"{folder}/large-{turn}")
        large = read(f"{folder}/large-{turn}")
        nearest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = _stars(large, nearest).where("a <> b").unionByName(nearest.select("a", F.col("least").alias("b")))
        small.distinct().write.parquet(f"{folder}/small-{turn}")
        links, turn = read(f"{folder}/small-{turn}"), turn + 1
