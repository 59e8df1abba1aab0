"""Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs.

Rows are leaves. Each part of the dataset (say, a language) has its own tree, and
the parts' roots are the leaves of the tree above. A node is the digest of its
two children, or of its only one at a ragged end.

Trees are cut into aligned segments of a fixed number of leaves. One builder per
segment appends its nodes to a log in the order in which they are complete:
children before parents. A node's place in that log follows from its level and
number alone, since it follows all subtrees that end before it; so a leaf's
siblings are read from their places, without links or search. The segments' roots are
the leaves of the next, much smaller round.

Odd input: nulls in any column have a digest form of their own. Rows that share
the order columns are ordered by digest. A part of one row is its own root. An
empty table gives no rows. Extra columns are kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Levels of one segment, which thus has up to 4,096 leaves: bounds a task's memory.
LEVELS = 12
PROOF = "segment long, subroot string, root string, left array<string>, right array<string>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: ``-`` for null, else the text's bytes, a colon and the text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column, left: Column, right: Column) -> Column:
    """The root that follows from a leaf and its siblings, one left and one right entry per level ('' for none)."""
    return F.aggregate(F.arrays_zip(left.alias("l"), right.alias("r")), leaf,
                       lambda node, level: F.sha2(F.concat(level["l"], node, level["r"]), 256))


def position(level: int, number: int, leaves: int) -> int:
    """Place of a node in the log of a tree: the nodes that are complete before it."""
    end = (number + 1) << level
    if end <= leaves:
        later = (number + 1 & -(number + 1)).bit_length() - 1  # parents that end with the same leaf
        return 2 * end - end.bit_count() - later - 1
    # At the ragged end, one node of each further level follows when all leaves are in.
    return 2 * leaves - leaves.bit_count() + level - (leaves & -leaves).bit_length()


def append_nodes(leaves: list[str], height: int) -> list[str]:
    """The log of a tree: all its digests, each as soon as its children are there."""
    log, count = [], len(leaves)

    def close(level: int, number: int) -> None:
        children = [log[position(level - 1, child, count)] for child in (2 * number, 2 * number + 1)
                    if child << (level - 1) < count]
        log.append(hashlib.sha256("".join(children).encode()).hexdigest())

    for index, leaf in enumerate(leaves, 1):
        log.append(leaf)
        for level in range(1, (index & -index).bit_length()):
            close(level, (index >> level) - 1)
    for level in range((count & -count).bit_length(), height + 1):
        close(level, count >> level)
    return log


def siblings(log: list[str], index: int, leaves: int, height: int) -> tuple[list[str], list[str]]:
    """Left and right sibling of a leaf and of each node above it; '' where there is none."""
    left, right = [], []
    for level in range(height):
        other = (index >> level) ^ 1
        found = log[position(level, other, leaves)] if other << level < leaves else ""
        left.append(found if other % 2 == 0 else "")
        right.append(found if other % 2 else "")
    return left, right


def _builder(levels: int) -> Callable[[pa.Table], pa.Table]:
    def build(rows: pa.Table) -> pa.Table:
        """One segment's row: its log, and its root as a leaf of the next round."""
        rows = rows.sort_by("index")
        size, index = rows["size"][0].as_py(), rows["index"][0].as_py()
        log = append_nodes(rows["digest"].to_pylist(), min((size - 1).bit_length(), levels))
        return pa.Table.from_pydict({"tree": [rows["tree"][0].as_py()], "index": [index >> levels],
                                     "size": [-(-size >> levels)], "digest": [log[-1]], "log": [log]})

    return build


def _extractor(levels: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def extract(rows: pa.Table, segments: pa.Table) -> pa.Table:
        """Every leaf's siblings: those inside the segment, then those of the segment's root."""
        segment = {name: segments[name][0].as_py() for name in ("subroot", "root", "left", "right", "log")}
        height = min((rows["size"][0].as_py() - 1).bit_length(), levels)
        proofs = [siblings(segment["log"], index % 2**levels, len(rows), height) for index in rows["index"].to_pylist()]
        texts, lists = pa.string(), pa.list_(pa.string())
        return (rows.append_column("subroot", pa.array([segment["subroot"]] * len(rows), texts))
                .append_column("root", pa.array([segment["root"]] * len(rows), texts))
                .append_column("left", pa.array([left + segment["left"] for left, _ in proofs], lists))
                .append_column("right", pa.array([right + segment["right"] for _, right in proofs], lists)))

    return extract


def numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with index (place within its tree by ``order``, from 0) and size (the tree's rows).

    Rows are sorted into files by range; each file's start within a tree is the
    sum of the rows in earlier files, so no task sorts a whole tree.
    """
    rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).write.parquet(f"{folder}/sorted")
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    placed = rows.sparkSession.read.parquet(f"{folder}/sorted").select(
        "*", part.alias("file"), F.col("_metadata.row_index").alias("place"))
    tree = Window.partitionBy("tree")
    starts = placed.groupBy("tree", "file").agg(F.count("*").alias("n"), F.min("place").alias("first")).select(
        "tree", "file", (F.sum("n").over(tree.orderBy("file")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("size"))
    return placed.join(starts, ["tree", "file"]).select(*rows.columns, (F.col("place") + F.col("shift")).alias("index"), "size")


def _prove(rows: DataFrame, folder: str, levels: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rows`` (tree, index, size, digest and others) with their proofs; ``finish`` proves the trees' roots."""
    segment = F.shiftright("index", levels).alias("segment")
    rows.select("tree", "index", "size", "digest", segment).groupBy("tree", "segment").applyInArrow(
        _builder(levels), "tree string, index long, size long, digest string, log array<string>").write.parquet(f"{folder}/log")
    log = rows.sparkSession.read.parquet(f"{folder}/log")
    heads = log.drop("log")
    whole = heads.where("size > 1").isEmpty()
    above = finish(heads) if whole else _prove(heads, f"{folder}/above", levels, finish)
    segments = log.select("tree", "index", "log").join(
        above.select("tree", "index", "subroot", "root", "left", "right"), ["tree", "index"]).withColumnRenamed("index", "segment")
    return rows.withColumn("segment", segment).groupBy("tree", "segment").cogroup(
        segments.groupBy("tree", "segment")).applyInArrow(
        _extractor(levels), StructType(rows.schema.fields + StructType.fromDDL(PROOF).fields)).drop("segment")


def dataset_proofs(rows: DataFrame, part: str, order: list[str], folder: str, levels: int = LEVELS) -> DataFrame:
    """``rows`` with subroot (of their part), root, and their siblings left and right, level by level.

    ``rows`` has a column leaf with each row's digest. Parts are ordered by
    their text, null first. The logs are kept under ``folder``.
    """
    def prove_parts(heads: DataFrame) -> DataFrame:
        parts = heads.select(F.lit("").alias("tree"), F.col("tree").alias("part"), "digest")
        nothing = F.array().cast("array<string>")
        proved = _prove(numbered(parts, ["part"], f"{folder}/parts"), f"{folder}/parts", levels, lambda top: top.select(
            "*", F.col("digest").alias("subroot"), F.col("digest").alias("root"), nothing.alias("left"), nothing.alias("right")))
        return proved.select(F.col("part").alias("tree"), F.lit(0).cast("long").alias("index"),
                             F.col("digest").alias("subroot"), "root", "left", "right")

    name = F.coalesce(F.concat(F.lit("="), F.col(f"row.{part}")), F.lit(""))
    packed = rows.select(F.struct("*").alias("row")).select(
        name.alias("tree"), F.col("row.leaf").alias("digest"), *[F.col(f"row.{c}").alias(f"order_{i}") for i, c in enumerate(order)], "row")
    by = [f"order_{i}" for i in range(len(order))] + ["digest"]
    return _prove(numbered(packed, by, folder), folder, levels, prove_parts).select("row.*", "subroot", "root", "left", "right")


def verified_rows(rows: DataFrame, part: str, order: list[str], folder: str, levels: int = LEVELS) -> DataFrame:
    """``rows`` checked against the manifest of their leaves: each row's received digest is folded with its siblings.

    ``rows`` has leaf (the digest on record) and received (that of the copy to
    check). Adds subroot, root, proof_sha256, folded_root and verified.
    """
    pairs = F.transform(F.arrays_zip(F.col("left").alias("l"), F.col("right").alias("r")), lambda s: F.concat(s["l"], s["r"]))
    return dataset_proofs(rows, part, order, folder, levels).select(
        *rows.columns, "subroot", "root", F.sha2(F.array_join(pairs, ""), 256).alias("proof_sha256"),
        folded(F.col("received"), F.col("left"), F.col("right")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
