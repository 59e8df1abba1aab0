"""Top scores against a plain search."""

from __future__ import annotations

import math

from meterflow.llm import exact_top_k

VECTORS = "vec_id long, embedding array<float>, label int"


def plain(rows, every, k=20):
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in whole:
        if q % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)[:k]
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored)]
    return sorted(out)


def found(spark, root, every):
    return sorted(map(tuple, exact_top_k.nearest_vectors(spark, root, every=every).collect()))


def test_whole_table(spark, small_root):
    rows = spark.read.parquet(f"{small_root}/embeddings.parquet").select("vec_id", "embedding").collect()
    assert found(spark, small_root, 20) == plain(rows, 20)


def test_odd_vectors_and_ties(spark, saved, monkeypatch):
    monkeypatch.setattr(exact_top_k, "QUERY_ROWS", 5)
    rows = [(i, [1.0, -0.5, (i % 3) / 3]) for i in range(60)]
    rows += [(60, None), (61, [None, 1.0]), (62, [float("nan")]), (63, [float("inf")]), (64, [2.0]), (65, [0.0, 0.0, 0.0])]
    root = saved("embeddings", [(i, v, 0) for i, v in rows], VECTORS)
    assert found(spark, root, 3) == plain([(i, v) for i, v in rows], 3)


def test_no_vectors(spark, saved):
    assert found(spark, saved("embeddings", [], VECTORS), 20) == []
