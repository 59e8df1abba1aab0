"""Mixing sources to target weights by balanced sampling (the cube method).

Each source gets a target amount of words. Its documents are taken whole: as
many full copies as the target holds, and one more of some documents. Which
ones is a balanced sample: every document of a source starts with the same
fractional chance, and chances move, three documents at a time, along the
direction that changes neither the expected words nor the expected number of
documents, until each is 0 or 1. A few documents per group stay undecided and
meet in a smaller round. What is left of a source at the end is a small landing
problem: of all ways to settle it, the one nearest to the target is taken, and
what a very large text still leaves over is made up for by other documents.

Odd input: a null text has no words; documents without words may be taken but
add nothing. The null source is a source of its own, last in order. Repeated
rows are sampled one by one. The sample depends only on the rows, so reruns
agree. An empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.words import word_count
from meterflow.session import run_folder

# Documents in one balancing group: bounds a task's memory.
GROUP_ROWS = 20_000
# Smallest documents of a source that are settled together at the end.
LANDING_ROWS = 12
SAMPLE = "row string, source string, size long, whole int, chance double, draw double"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), share: float = 1.0,
                   max_repeat: float = 3.0) -> DataFrame:
    """source, documents, source_size and target of every source, from columns source and size.

    Sources in code point order (null last) weigh ``weights``, repeating. They
    share ``share`` of all words by weight; no target exceeds ``max_repeat``
    times its source, and what that cuts off goes to the others by weight. The
    outcome is one level for all: target = min(weight * level, cap).
    """
    place = F.expr(f"cast((row_number() over (order by source asc nulls last) - 1) % {len(weights)} as int)")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    weighed = sources.withColumns({"weight": F.get(F.array(*map(F.lit, weights)), place).cast("double"),
                                   "cap": F.col("source_size") * float(max_repeat)})
    # In the order in which rising sources reach their caps: the level if all before this one are full.
    levels = weighed.selectExpr(
        "*", f"(sum(source_size) over () * {float(share)}D - coalesce(sum(cap) over (order by cap / weight, source"
             " rows between unbounded preceding and 1 preceding), 0)) / sum(weight) over (order by cap / weight, source"
             " rows between current row and unbounded following) as level")
    return levels.selectExpr(
        "source", "documents", "source_size",
        "least(cap, coalesce(max(case when level * weight <= cap then level end) over () * weight, cap)) as target")


def move_chances(sizes: list[float], chances: list[float], draws: list[float]) -> list[float]:
    """Move chances until at most two are neither 0 nor 1, keeping their sum and the expected words.

    ``draws`` are uniform numbers that pick the way to go, so that every
    document keeps its chance on average.
    """
    chances, active = list(chances), []
    for i, chance in enumerate(chances):
        if not 0 < chance < 1:
            continue
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = (sizes[j] for j in active)
        way = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
        moving = [(j, w) for j, w in zip(active, way) if w]
        up = min((1 - chances[j]) / w if w > 0 else -chances[j] / w for j, w in moving)
        down = min(chances[j] / w if w > 0 else (chances[j] - 1) / w for j, w in moving)
        step = up if draws[i] * (up + down) < down else -down
        for j, w in moving:
            moved = chances[j] + step * w
            chances[j] = moved if 1e-9 < moved < 1 - 1e-9 else float(round(moved))
        active = [j for j in active if 0 < chances[j] < 1]
    return chances


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Settle a few open chances in the way whose words come nearest to the expected ones."""
    ways = (np.arange(2 ** len(sizes))[:, None] >> np.arange(len(sizes))) & 1
    return ways[np.argmin(np.abs(ways @ sizes - chances @ sizes))]


def correct(sizes: np.ndarray, taken: np.ndarray, expected: float) -> np.ndarray:
    """Change single decisions, large documents first, while that brings the words nearer to the expected ones.

    A text too large for the landing to balance is made up for by others.
    """
    taken, missing = taken.copy(), expected - taken @ sizes
    for i in np.argsort(-sizes, kind="stable"):
        change = sizes[i] if not taken[i] else -sizes[i]
        if abs(missing - change) < abs(missing):
            taken[i], missing = 1 - taken[i], missing - change
    return taken


def _balancer(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def balance(group: pd.DataFrame) -> pd.DataFrame:
        # Large documents first, so that small ones are left for the landing.
        order = group["size"].where(group["size"] > 0, np.inf)
        group = group.assign(order=order).sort_values(["order", "draw", "row"], ascending=[False, True, True])
        sizes, chances = group["size"].to_numpy("float64"), group["chance"].to_numpy("float64").copy()
        expected, open_ = chances @ sizes, (chances > 0) & (chances < 1)
        flying = max(len(group) - LANDING_ROWS, 0) if last else len(group)
        chances[:flying] = move_chances(sizes[:flying].tolist(), chances[:flying].tolist(),
                                        group["draw"].to_numpy()[:flying].tolist())
        if last:
            left = np.flatnonzero((chances > 0) & (chances < 1))
            chances[left] = land(sizes[left], chances[left])
            chances[open_] = correct(sizes[open_], chances[open_], expected - chances[~open_] @ sizes[~open_])
        return group.assign(chance=chances).drop(columns="order")

    return balance


def sample_sources(rows: DataFrame, folder: str, **mix) -> DataFrame:
    """row, source, size, source_size, target and taken (copies) of every row.

    ``rows`` has row (a string that names it), source and size. ``mix`` are the
    arguments of ``source_targets``. Each round is written under ``folder``.
    """
    spark = rows.sparkSession
    source_targets(rows, **mix).write.parquet(f"{folder}/targets")
    targets = spark.read.parquet(f"{folder}/targets")
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    same_source = F.col("t.source").eqNullSafe(F.col("r.source"))
    open_ = rows.alias("r").join(targets.alias("t"), same_source).select(
        "row", "r.source", "size", F.floor(rate + 1e-9).cast("int").alias("whole"),
        F.greatest(rate - F.floor(rate + 1e-9), F.lit(0.0)).alias("chance"),
        (F.xxhash64("row") / F.lit(2.0**64) + 0.5).alias("draw"))
    largest = targets.agg(F.max("documents")).first()[0] or 0
    rounds, settled = 0, []
    while True:
        groups = -(-largest // GROUP_ROWS)
        last = groups <= 1
        group = F.pmod(F.xxhash64("row", F.lit(rounds)), F.lit(max(groups, 1)))
        path = f"{folder}/round-{rounds}"
        (open_.groupBy("source", group.alias("group")).applyInPandas(_balancer(last), SAMPLE).write.parquet(path))
        done = spark.read.parquet(path)
        if last:
            break
        settled.append(done.where("chance = 0 or chance = 1"))
        open_ = done.where("chance > 0 and chance < 1")
        largest, rounds = open_.groupBy("source").count().agg(F.max("count")).first()[0] or 0, rounds + 1
    for part in settled:
        done = done.unionByName(part)
    return done.alias("r").join(targets.alias("t"), same_source).select(
        "row", "r.source", "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("int")).alias("taken"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    rows = spark.read.parquet(f"{root}/documents.parquet").select(
        F.col("doc_id").cast("string").alias("row"), "source", word_count(F.col("text")).alias("size"))
    folder = run_folder(spark, "source-mix")
    rows.write.parquet(f"{folder}/rows")
    mixed = sample_sources(spark.read.parquet(f"{folder}/rows"), folder)
    return mixed.select(F.col("row").cast("long").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("taken")).alias("taken"), "source")
