"""Exact join of texts whose word shingles have a Jaccard similarity of 0.75 or more.

One minus the similarity is a distance, so pivots and the triangle inequality
can split the work. It is split twice:

* The outer pivots are single shingles. Unrelated texts are all at distance 1
  from one another and from any text that could serve as pivot, but a text is
  nearer to the shingles it holds than to all others. Its region is that of its
  rarest shingle, and since a partner may lack some shingles, the text is also
  copied to the regions of its next rarest ones, as many as a partner within
  the distance can lack. Regions with one text are done.
* Texts that share a region and may be near each other form a family. A text's
  profile counts its shingles per cell of the hash range; how far two profiles
  differ bounds the distance from below, again by the triangle inequality. Inside a family texts are the pivots: whatever is
  near the pivot is linked to it, only texts within twice the distance can have
  partners among those, and the rest goes on with the next pivot.

The result is exact; how common a shingle is only steers the order. Equal sets
of shingles are one node throughout, however many texts have them.

Odd input: null texts and texts without words have no shingles and link with
nothing; shorter texts are one shingle. Rows without an id never stand for
others. An empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components, group_links
from meterflow.llm.word_hashes import FACTOR, block_words, mixed, runs_of, text_blocks
from meterflow.session import run_folder

SHINGLE_WORDS = 5
# Similarity as a fraction, so that comparisons are exact: share * size.
NEAR, OF = 3, 4
# Shingles per profile cell; shingles listed as common; shingles in one task's families.
CELL_SHINGLES = 8
COMMON_SHINGLES = 1_000_000
FAMILY_SHINGLES = 1_000_000
# Texts of regions with more than this are one family without looking at pairs.
CROWDED = 128
# Pairs of sets counted at once; a shingle is frequent if more than one in this many sets hold it.
BLOCK_PAIRS = 2**21
FREQUENT_PART = 16
# Fewest files of a step that is saved for the next ones.
LEAST_FILES = 24
# Places of the marks that tell texts of families from others: bounds what every task receives.
MARKS = 2**26


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, offsets, data in text_blocks(column):
        words, firsts = block_words(offsets, data, lower=True)
        runs = runs_of(words, SHINGLE_WORDS)
        for start, end in zip(firsts[:-1], firsts[1:]):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(runs[start:end - SHINGLE_WORDS + 1])
            else:
                yield runs_of(words[start:end], end - start) if end > start else words[:0]


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit name per set of shingles."""
    return int(mixed(mixed(shingles ^ FACTOR).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def profile(shingles: np.ndarray) -> np.ndarray:
    """Shingles in each cell of the hash range; larger sets have more cells, by powers of two."""
    bits = min(max(int(len(shingles) // CELL_SHINGLES).bit_length(), 4), 16)
    return np.bincount((shingles >> np.uint64(64 - bits)).astype(int), minlength=2**bits).astype("<u2")


def may_be_near(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two profiles allow a similarity of NEAR / OF."""

    def near(a: bytes, b: bytes) -> bool:
        short, long = sorted((np.frombuffer(a, "<u2").astype(int), np.frombuffer(b, "<u2").astype(int)), key=len)
        apart = np.abs(long.reshape(len(short), -1).sum(1) - short).sum()
        return (OF + NEAR) * apart <= (OF - NEAR) * (short.sum() + long.sum())

    return pd.Series([near(x, y) for x, y in zip(a, b)], dtype=bool)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text its set's size, key and profile; per batch the shingles that several of its texts share."""
    for batch in batches:
        sizes, keys, profiles, seen = [], [], [], {}
        for shingles in shingle_sets(batch.column("text")):
            key = set_key(shingles) if len(shingles) else None
            sizes.append(len(shingles))
            keys.append(key)
            profiles.append(profile(shingles).tobytes() if key is not None else None)
            seen.setdefault(key, shingles)
        shared, times = np.unique(np.concatenate(list(seen.values()) or [np.zeros(0, np.uint64)]), return_counts=True)
        shared, times = shared[times > 1].view(np.int64), times[times > 1]
        rows, more = len(sizes), len(shared)
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.concat_arrays([batch.column("doc_id"), pa.nulls(more, pa.int64())]),
            "n_shingles": pa.array(sizes + [None] * more, pa.int64()),
            "node": pa.array(keys + [None] * more, pa.int64()),
            "profile": pa.array(profiles + [None] * more, pa.binary()),
            "shingle": pa.concat_arrays([pa.nulls(rows, pa.int64()), pa.array(shared)]),
            "times": pa.concat_arrays([pa.nulls(rows, pa.int64()), pa.array(times, pa.int64())])})


def _regions(common: np.ndarray, times: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each distinct set of a batch with the shingles whose regions it belongs to, rarest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, np.ndarray] = {}
            sizes = {}
            for shingles in shingle_sets(batch.column("text")):
                if not len(shingles) or (key := set_key(shingles)) in seen:
                    continue
                place = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
                known = np.where(common[place] == shingles, times[place], 0) if len(common) else np.zeros(len(shingles))
                # A partner shares at least NEAR / OF of this set, so it lacks at most the rest.
                lacking = len(shingles) - -(-NEAR * len(shingles) // OF)
                seen[key], sizes[key] = shingles[np.argsort(known, kind="stable")[:lacking + 1]], len(shingles)
            counts = [len(x) for x in seen.values()]
            yield pa.RecordBatch.from_pydict({
                "shingle": pa.array(np.concatenate(list(seen.values()) or [np.zeros(0, np.uint64)]).view(np.int64)),
                "node": pa.array(np.repeat(np.array(list(seen), np.int64), counts)),
                "size": pa.array(np.repeat(np.array(list(sizes.values()), np.int32), counts))})

    return run


def _pairs_in_regions(regions: pd.DataFrame) -> pd.DataFrame:
    """Pairs of each region that are similar in size; a crowded region only chains its nodes by size."""
    regions = regions.sort_values(["shingle", "size", "node"], ignore_index=True)
    shingle, node, size = (regions[c].to_numpy() for c in ("shingle", "node", "size"))
    _, count = np.unique(shingle, return_counts=True)
    crowded = np.repeat(count, count) > CROWDED
    found, step, left = [], 1, np.arange(len(shingle))
    while len(left := left[left + step < len(shingle)]):
        left = left[(shingle[left] == shingle[left + step]) & (~crowded[left] | (step == 1))]
        left = left[OF * size[left] >= NEAR * size[left + step]]
        found.append(pd.DataFrame({"a": node[left], "b": node[left + step], "sure": crowded[left]}))
        step += 1
    pairs = pd.concat(found) if found else pd.DataFrame({"a": node[:0], "b": node[:0], "sure": crowded[:0]})
    pairs[["a", "b"]] = np.sort(pairs[["a", "b"]].to_numpy("int64"), axis=1)
    return pairs.drop_duplicates()


def _common_counts(sets: list[np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    """A function from places to how many shingles those sets have in common with each set.

    Shingles that many sets hold are counted by a matrix product, the others through an index.
    """
    size = np.array([len(s) for s in sets])
    owner, values = np.repeat(np.arange(len(sets)), size), np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    _, start, place, count = np.unique(values[order], return_index=True, return_inverse=True, return_counts=True)
    column = np.empty(len(order), int)
    column[order] = place
    holders, ends = owner[order], np.cumsum(size)
    frequent = count > max(1, len(sets) // FREQUENT_PART)
    held = np.zeros((len(sets), frequent.sum()), np.float32)
    dense = frequent[column]
    held[owner[dense], (np.cumsum(frequent) - 1)[column[dense]]] = 1
    indexed = (count > 1) & ~frequent

    def common(places: np.ndarray) -> np.ndarray:
        found = (held[places] @ held.T).astype(int)
        for row, i in zip(found, places):
            own = column[ends[i] - size[i]:ends[i]]
            own = own[indexed[own]]
            lengths = count[own]
            rows = np.repeat(start[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            row += np.bincount(holders[rows], minlength=len(sets))
        return found

    return common


def link_sets(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs of places that connect all sets within the distance, directly or through others.

    Each pivot takes the sets near it; only those up to twice as far can have
    partners among them. A set is counted against the others at most twice, as a
    possible pivot and when a pivot takes it, however many pivots there are.
    """
    size = np.array([len(s) for s in sets])
    common_with, open_ = _common_counts(sets), np.ones(len(sets), bool)
    order, block = np.argsort(size, kind="stable"), max(1, BLOCK_PAIRS // len(sets))
    while len(order := order[open_[order]]):
        pivots, order = order[:block], order[block:]
        for pivot, common in zip(pivots, common_with(pivots)):
            if not open_[pivot]:
                continue
            open_[pivot] = False
            union = size + size[pivot] - common
            near = np.flatnonzero(open_ & (OF * common >= NEAR * union))
            open_[near] = False
            for other in near:
                yield int(pivot), int(other)
            # Distance over 2 * (1 - NEAR / OF) from the pivot: no partner among its near sets.
            far = np.flatnonzero(open_ & (OF * common >= (2 * NEAR - OF) * union) & (common > 0))
            for first in range(0, len(near), block):
                if not len(far):
                    break
                taken = near[first:first + block]
                theirs = common_with(taken)[:, far]
                partners = OF * theirs >= NEAR * (size[taken][:, None] + size[far] - theirs)
                linked = partners.any(0)
                for other, partner in zip(far[linked], taken[partners.argmax(0)[linked]]):
                    yield int(other), int(partner)
                far = far[~linked]


def _link_families(texts: pd.DataFrame) -> pd.DataFrame:
    families: dict[int, dict[int, np.ndarray]] = {}
    for family, shingles in zip(texts["component_id"], shingle_sets(pa.array(texts["text"], pa.string()))):
        if len(shingles):
            families.setdefault(family, {})[set_key(shingles)] = shingles
    links = []
    for sets in families.values():
        nodes = list(sets)
        links += [(nodes[a], nodes[b]) for a, b in link_sets(list(sets.values()))]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    a, b = group_links(a, b)
    return pd.DataFrame({"a": a, "b": b})


def _pairs_of_parts(parts: Column, part: Column) -> Column:
    """The tasks that one part of a large family takes part in: one per other part."""
    return F.transform(F.sequence(F.lit(0), parts - 1),
                       lambda other: F.least(part, other) * parts + F.greatest(part, other))


def _marked(docs: DataFrame, members: DataFrame) -> DataFrame:
    """All rows of ``docs`` whose doc_id is in ``members``, and few others.

    Every task receives one bit per hashed id, of at most MARKS, so that the other texts are not shuffled.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    word, bit = F.floor(place / 64).alias("word"), (place % 64).cast("int")
    marks = members.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))
    return (docs.select("*", word, bit.alias("bit")).join(F.broadcast(marks), "word")
            .where("getbit(marks, bit) = 1").select(docs.columns))


def in_few_files(frame: DataFrame, like: DataFrame) -> DataFrame:
    """``frame``, to be saved in no more files than ``like`` was read from, or LEAST_FILES.

    Steps of a few numbers per text would else leave one tiny file per shuffle partition.
    """
    return frame.coalesce(max(LEAST_FILES, len(like.inputFiles())))


def near_duplicate_texts(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) of every row.

    ``docs`` has doc_id and text. Steps are written under ``folder``.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")

    def saved(name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    profiles = saved("profiles", docs.mapInArrow(
        _profiles, "doc_id long, n_shingles long, node long, profile binary, shingle long, times long"))
    common = (profiles.where("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
              .where("times >= 4").orderBy(F.desc("times"), "shingle").limit(COMMON_SHINGLES).toPandas())
    common = common.assign(shingle=common["shingle"].to_numpy("int64").view("uint64")).sort_values("shingle")
    texts = profiles.where("n_shingles is not null").select("doc_id", "n_shingles", "node", "profile")

    region = Window.partitionBy("shingle").orderBy("node")
    regions = (docs.mapInArrow(_regions(common["shingle"].to_numpy(), common["times"].to_numpy("int64")),
                               "shingle long, node long, size int")
               .select("*", F.lag("node").over(region).alias("before"), F.lead("node").over(region).alias("after"))
               .where("before <> node or after <> node").select("shingle", "node", "size"))
    regions = saved("regions", regions.distinct())
    per_node = texts.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("profile").alias("profile"), F.max("n_shingles").alias("size"))
    buckets = F.pmod(F.xxhash64("shingle"), F.lit(max(24, regions.count() // 50_000)))
    pairs = saved("pairs", in_few_files(regions.groupBy(buckets).applyInPandas(_pairs_in_regions, "a long, b long, sure boolean")
                  .groupBy("a", "b").agg(F.max("sure").alias("sure")), profiles))
    profile_of = per_node.select("node", "profile")
    near = (pairs.where("not sure").join(profile_of.toDF("a", "profile_a"), "a").join(profile_of.toDF("b", "profile_b"), "b")
            .where(F.pandas_udf(may_be_near, "boolean")("profile_a", "profile_b")).select("a", "b"))
    ties = in_few_files(near.unionByName(pairs.where("sure").select("a", "b")), profiles)
    families = saved("families", in_few_files(connected_components(ties, f"{folder}/ties"), profiles))

    # Small families share a task; a large one is cut into parts, and each pair of parts is a task.
    members = families.join(per_node.select(F.col("node").alias("id"), "doc_id", "size"), "id")
    sizes = saved("sizes", in_few_files(members.groupBy("component_id").agg(F.sum("size").alias("shingles")), profiles))
    half = FAMILY_SHINGLES // 2
    tasks = max(24, (sizes.agg(F.sum("shingles")).first()[0] or 0) // half)
    parts = F.ceil(F.col("shingles") / half).cast("int")
    own = F.when(F.col("shingles") > FAMILY_SHINGLES, F.col("component_id"))
    shared = F.array(F.pmod(F.xxhash64("component_id"), F.lit(tasks)).cast("int"))
    members = saved("members", in_few_files(members.join(sizes, "component_id").select(
        "doc_id", "component_id", own.alias("family"), F.explode(F.when(own.isNull(), shared).otherwise(
            _pairs_of_parts(parts, F.pmod(F.xxhash64("id"), parts).cast("int")))).alias("task")), profiles))
    groups = saved("grouped", _marked(docs, members).join(members, "doc_id").groupBy("family", "task").applyInPandas(
        _link_families, "a long, b long")).toDF("node", "component_id")
    if not groups.groupBy("node").count().where("count > 1").isEmpty():  # groups of several tasks may meet
        groups = saved("groups", connected_components(groups.toDF("a", "b"), f"{folder}/links").withColumnRenamed("id", "node"))

    grouped = texts.drop("profile").join(groups, "node", "left").withColumn("node", F.coalesce("component_id", "node")).drop("component_id")
    least = grouped.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its shingle set and the group of near copies it belongs to."""
    return near_duplicate_texts(spark.read.parquet(f"{root}/documents.parquet"), run_folder(spark, "jaccard-join"))
