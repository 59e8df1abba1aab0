"""Roots and proofs agree with trees built level by level in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from meterflow.llm import merkle_manifest as M
from pyspark.sql import functions as F


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def proof(tree: list[list[str]], index: int) -> str:
    return "".join("".join(level[i] for i in ((index >> k) ^ 1,) if i < len(level)) for k, level in enumerate(tree[:-1]))


def test_log_holds_each_node_at_its_place():
    for count in range(1, 40):
        leaves = [str(i) for i in range(count)]
        tree = levels(leaves)
        log = M.append_nodes(leaves, len(tree) - 1)
        assert len(log) == sum(map(len, tree))
        assert all(log[M.position(k, i, count)] == node for k, level in enumerate(tree) for i, node in enumerate(level))


@pytest.mark.parametrize("segment_levels", [2, 12])
def test_equals_plain_trees(spark, tmp_path, segment_levels):
    draw = random.Random(3)
    rows = [(i, draw.choice(["en", "en", "en", "de", "é", None]), f"text {i}") for i in range(150)]
    rows += [(None, "en", "no id"), (7, "en", "again"), (2**60 + 1, "one", None), (8, "", "")]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, lang string, index string").withColumn(
        "leaf", M.leaf_digest(F.col("doc_id"), F.col("index"))).withColumn(
        "received", F.when(F.col("doc_id") % 5 == 0, F.lit("changed")).otherwise(F.col("leaf")))

    def form(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    parts: dict = {}
    for doc_id, lang, text in rows:
        parts.setdefault(lang, []).append((doc_id is not None, doc_id or 0, digest(form(doc_id), form(text))))
    trees = {lang: levels([leaf for _, _, leaf in sorted(part)]) for lang, part in parts.items()}
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    top = levels([trees[lang][-1][0] for lang in order])
    got = M.verified_rows(table, "lang", ["doc_id"], str(tmp_path / "run"), segment_levels).collect()
    assert sorted((str(r["doc_id"]), str(r["lang"]), str(r["index"])) for r in got) == sorted(tuple(map(str, r)) for r in rows)
    for r in got:
        tree = trees[r["lang"]]
        assert (r["subroot"], r["root"]) == (tree[-1][0], top[-1][0])
        assert r["proof_sha256"] == digest(proof(tree, tree[0].index(r["leaf"])), proof(top, order.index(r["lang"])))
        assert r["verified"] == (r["folded_root"] == r["root"]) == (r["leaf"] == r["received"])


def test_small_tables(spark, tmp_path):
    one = spark.createDataFrame([(1, None, "a", "a")], "doc_id long, lang string, leaf string, received string")
    got = M.verified_rows(one, "lang", ["doc_id"], str(tmp_path / "one")).collect()
    assert [(r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in got] == [("a", "a", digest(), True)]
    assert M.verified_rows(one.limit(0), "lang", ["doc_id"], str(tmp_path / "none")).count() == 0
