"""Near-duplicate vectors by cosine, through small-world graphs per shard.

Equal vectors are merged first, so a vector that fills a third of the table
costs one node. The distinct vectors are dealt into shards of bounded size; each
shard gets a graph, and every distinct vector searches every shard. A search
beam that ends full of links is widened until it no longer does, and an audit of
each shard against exact search widens all its beams until they find what is
there. Where that takes more than the widest beam, all its vectors are compared.
Cosines are verified in double precision. Links join into groups, whose vectors
are compared once more to count the links of each, and the smallest id of each
group is kept.

Odd input: vectors that are null, empty, zero or hold null or non-finite
components link with nothing, and so do rows without an id. Rows that share an
id form one node of the groups. A shorter vector counts as zero in the missing
dimensions. An empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components, group_links
from meterflow.llm.vector_graph import Graph
from meterflow.session import run_folder

SHARD_ROWS = 50_000
QUERY_ROWS = 200_000
MIN_SHARDS = 8
# Queries searched together; first and widest beam: comparing a whole shard costs less than wider ones.
BATCH = 2_048
BEAM, WIDEST_BEAM = 32, 64
# Vectors audited per shard, and the mean share of its links that a query must find.
AUDITED = 1_000
AUDIT_RECALL = 0.99
# Single-precision cosines may be this much too low; links are verified in double precision.
ROUNDING = 1e-4

# Vectors of one group that one task compares with as many others when links are counted.
COUNTED_ROWS = 20_000

FOUND = "id long, least long"


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _compare_all(vectors: np.ndarray, queries: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, node) pairs over the threshold, by exact search."""
    for start in range(0, len(queries), 256):
        query, node = np.nonzero(queries[start:start + 256] @ vectors.T >= threshold)
        yield query + start, node


def _search_all(graph: Graph, queries: np.ndarray, width: int, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, node) pairs over the threshold; beams that end full of links are doubled."""
    waiting = np.arange(len(queries))
    while len(waiting) and width <= min(WIDEST_BEAM, len(graph.vectors) - 1):
        ids, scores = graph.search(queries[waiting], width)
        full = (scores >= threshold).all(1)
        row, column = np.nonzero((scores >= threshold) & ~full[:, None])
        yield waiting[row], ids[row, column]
        waiting, width = waiting[full], 2 * width
    for query, node in _compare_all(graph.vectors, queries[waiting], threshold):
        yield waiting[query], node


def _audited_beam(graph: Graph, threshold: float) -> int:
    """The first beam width whose searches find the links of the graph's own vectors.

    A vector's hit on itself does not count. Since few may have other links here,
    each is also searched from a random point that is just near enough to it.
    Every query weighs the same, so large groups cannot hide missed small ones.
    """
    vectors = graph.vectors
    own = np.unique(np.linspace(0, len(vectors) - 1, AUDITED).astype(int))
    aside = np.random.default_rng(1).normal(size=vectors[own].shape)
    aside -= (aside * vectors[own]).sum(1, keepdims=True) * vectors[own]
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    moved = (threshold * vectors[own] + np.sqrt(1 - threshold**2) * aside).astype(np.float32)

    def links(pairs: Iterator[tuple[np.ndarray, np.ndarray]], itself: np.ndarray) -> np.ndarray:
        return sum(np.bincount(q[n != itself[q]], minlength=len(own)) for q, n in pairs)

    near, beam = threshold - ROUNDING, BEAM
    audits = [(q, itself, links(_compare_all(vectors, q, near), itself))
              for q, itself in ((vectors[own], own), (moved, np.full(len(own), -1)))]
    while beam <= WIDEST_BEAM and any(
            (links(_search_all(graph, q, beam, near), itself)[there > 0] / there[there > 0]).mean() < AUDIT_RECALL
            for q, itself, there in audits if there.any()):
        beam *= 2
    return beam


def _linker(threshold: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def link(nodes: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        nothing = pd.DataFrame({name: pd.Series(dtype="Int64") for name in ("id", "least")})
        if nodes.empty or queries.empty:
            return nothing
        nodes = nodes.sort_values("key", ignore_index=True)
        width = max(map(len, [*nodes["vector"], *queries["vector"]]))
        exact, asked = _units(nodes["vector"], width), _units(queries["vector"], width)
        graph, singles = Graph(exact.astype(np.float32)), asked.astype(np.float32)
        keys, ids = (nodes[c].to_numpy() for c in ("key", "id"))
        query_keys, query_ids = queries["key"].to_numpy(), queries["id"].to_numpy()
        near, beam = threshold - ROUNDING, _audited_beam(graph, threshold)

        out = []
        for start in range(0, len(queries), BATCH):
            pairs = [(q + start, n) for q, n in _search_all(graph, singles[start:start + BATCH], beam, near)]
            query, node = (np.concatenate(side) for side in zip(*pairs))
            real = np.concatenate([np.einsum("nd,nd->n", asked[query[i:i + 65536]], exact[node[i:i + 65536]])
                                   for i in range(0, len(query), 65536)] or [np.zeros(0)]) >= threshold
            real &= query_keys[query] != keys[node]
            query, node = query[real], node[real]
            if len(query):
                members, least = group_links(query_ids[query], ids[node])
                out.append(pd.DataFrame({"id": members, "least": least}).astype("Int64"))
        return pd.concat(out) if out else nothing

    return link


def _counter(threshold: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def count(ones: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        """How many vectors of its own group each one is linked with, here among the given others."""
        out = [pd.DataFrame({"key": pd.Series(dtype="int64"), "links": pd.Series(dtype="int64")})]
        rest = dict(list(others.groupby("group")))
        for group, members in ones.groupby("group"):
            if (partners := rest.get(group)) is None:
                continue
            width = max(map(len, [*members["vector"], *partners["vector"]]))
            vectors, asked = _units(partners["vector"], width), _units(members["vector"], width)
            keys, copies, links = partners["key"].to_numpy(), partners["copies"].to_numpy(), np.zeros(len(members), int)
            for start in range(0, len(members), 256):
                near = asked[start:start + 256] @ vectors.T >= threshold
                near &= members["key"].to_numpy()[start:start + 256, None] != keys
                links[start:start + 256] = near @ copies
            out.append(pd.DataFrame({"key": members["key"], "links": links}))
        return pd.concat(out)

    return count


def _each_of(parts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), parts - 1))


def _count_links(distinct: DataFrame, groups: DataFrame, threshold: float, folder: str) -> DataFrame:
    """key and links of every distinct vector in a group with others.

    A search may find a link from one of its ends only. Both ends are in one
    group then, so comparing each group's vectors counts every link twice, once
    for each end. Large groups are compared part by part.
    """
    members = distinct.join(groups.select("id", F.col("component_id").alias("group")), "id").select("key", "vector", "copies", "group")
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / COUNTED_ROWS).cast("int").alias("parts"), F.count("*").alias("n"))
    members.join(sizes.where("n > 1"), "group").withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int")).write.parquet(
        f"{folder}/members")
    read = distinct.sparkSession.read.parquet
    tasks = max(MIN_SHARDS, -(-read(f"{folder}/members").count() // COUNTED_ROWS))
    task = F.when(F.col("parts") > 1, F.col("group")).otherwise(F.pmod(F.xxhash64("group"), F.lit(tasks))).alias("task")
    large = (F.col("parts") > 1).alias("large")
    ones = read(f"{folder}/members").select(
        "key", "vector", "group", large, task, F.col("part").alias("one"), _each_of(F.col("parts")).alias("other"))
    others = read(f"{folder}/members").select(
        "key", "vector", "copies", "group", large, task, _each_of(F.col("parts")).alias("one"), F.col("part").alias("other"))
    by = ["large", "task", "one", "other"]
    return ones.groupBy(*by).cogroup(others.groupBy(*by)).applyInPandas(_counter(threshold), "key long, links long").groupBy(
        "key").agg(F.sum("links").alias("others"))


def near_duplicate_vectors(vectors: DataFrame, folder: str, threshold: float = 0.9) -> DataFrame:
    """vec_id, n_links (other vectors linked), component_id and kept, one row per row of ``vectors``.

    ``vectors`` has vec_id and embedding. Steps are written under ``folder``.
    """
    read = vectors.sparkSession.read.parquet
    key = F.when(usable(F.col("embedding")) & F.col("vec_id").isNotNull(), F.xxhash64("embedding"))
    rows = vectors.select("vec_id", key.alias("key"), "embedding")
    rows.where("key is not null").groupBy("key", F.col("embedding").alias("vector")).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).write.parquet(f"{folder}/distinct")
    distinct = read(f"{folder}/distinct")
    count = distinct.count()
    shards, blocks = max(MIN_SHARDS, -(-count // SHARD_ROWS)), max(1, -(-count // QUERY_ROWS))

    shard, block = F.pmod("key", F.lit(shards)), F.pmod(F.xxhash64("key"), F.lit(blocks))
    nodes = distinct.select("*", shard.cast("int").alias("shard"), _each_of(F.lit(blocks)).alias("block"))
    queries = distinct.select("*", _each_of(F.lit(shards)).alias("shard"), block.cast("int").alias("block"))
    (nodes.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
     .applyInPandas(_linker(threshold), FOUND).write.parquet(f"{folder}/found"))
    found = read(f"{folder}/found")
    # Copies of one vector link with each other, and their ids are one group.
    twins = rows.where("key is not null").join(distinct.where("copies > 1").select("key", "id"), "key").select(
        F.col("vec_id").alias("a"), F.col("id").alias("b"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")).unionByName(twins), folder)
    links = _count_links(distinct, groups, threshold, folder)
    per_key = distinct.select("key", "copies").join(links, "key", "left")
    group = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "key").join(per_key, "key", "left").join(
        groups.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "vec_id", (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("others", F.lit(0))).alias("n_links"),
        group.alias("component_id"), (F.col("vec_id") == group).alias("kept"))


def deduplicated_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9, and which row of each group stays."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), run_folder(spark, "near-vectors"))
