"""Links and groups of vectors against exact search."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from meterflow.llm import components, near_vectors, vector_graph

VECTORS = "vec_id long, embedding array<float>, label int"


def plain(rows, threshold=0.9):
    """(links, smallest id reached) per row, by comparing all pairs."""
    good = [v is not None and i is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)
            for i, v in rows]
    units = [np.array(v, float) / np.linalg.norm(v) if g else None for (_, v), g in zip(rows, good)]
    near = {i: [j for j in range(len(rows)) if j != i and good[i] and good[j] and units[i] @ units[j] >= threshold]
            for i in range(len(rows))}
    out = []
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            fresh = [j for j in near[todo.pop()] if j not in seen]
            seen.update(fresh)
            todo += fresh
        ids = [rows[j][0] for j in seen]
        out.append((rows[i][0], len(near[i]), min(ids) if None not in ids else None))
    return out


def test_whole_table(spark, small_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_root}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got = near_vectors.deduplicated_vectors(spark, small_root).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in got) == sorted(plain(rows))
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_odd_vectors_copies_and_chains(spark, saved):
    rows = [(100 + i, [math.cos(i * 0.3), math.sin(i * 0.3), 0.0]) for i in range(8)]  # a chain of neighbours
    rows += [(i, [0.0, 0.0, 1.0]) for i in range(40)] + [(50, [0.0, 0.0, 5.0])]
    rows += [(60, None), (61, []), (62, [0.0, 0.0, 0.0]), (63, [None, 1.0, 0.0]), (64, [float("nan"), 1.0, 1.0]), (None, [1.0, 0.0, 0.0])]
    got = near_vectors.deduplicated_vectors(spark, saved("embeddings", [(i, v, 0) for i, v in rows], VECTORS)).collect()
    assert sorted(map(str, ((r[0], r[1], r[2]) for r in got))) == sorted(map(str, plain(rows)))
    assert near_vectors.deduplicated_vectors(spark, saved("none/embeddings", [], VECTORS) + "/none").count() == 0


def test_graph_finds_groups_of_many_sizes():
    random = np.random.default_rng(5)
    middles = random.normal(size=(400, 32))
    vectors = np.repeat(middles, random.integers(1, 30, 400), axis=0)
    vectors = random.permutation(vectors + random.normal(size=vectors.shape) * 0.1).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    _, scores = vector_graph.Graph(vectors).search(vectors, 48)
    assert (scores >= 0.9).sum() >= 0.97 * (vectors @ vectors.T >= 0.9).sum()


@pytest.mark.parametrize("crowd", [0, 300])
def test_rare_links_are_found(crowd):
    """Few queries have a link in the shard, among unrelated vectors or beside a large group."""
    random = np.random.default_rng(3)

    def beside(vectors, cosine):
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        aside = random.normal(size=vectors.shape)
        aside -= (aside * vectors).sum(1, keepdims=True) * vectors
        return cosine * vectors + math.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)

    def table(vectors, first):
        ids = np.arange(first, first + len(vectors))
        return pd.DataFrame({"key": ids, "vector": list(vectors), "id": ids, "copies": 1})

    middle = np.repeat(random.normal(size=(1, 128)), crowd, axis=0)
    nodes = np.concatenate([random.normal(size=(3000, 128)), beside(middle, 0.98)])
    queries = np.concatenate([beside(nodes[:90], 0.46), random.normal(size=(9000, 128)), beside(middle, 0.98)])
    found = near_vectors._linker(0.45)(table(nodes, 0), table(queries, 10_000))
    assert found["id"].between(10_000, 10_089).sum() >= 0.99 * 90
    assert found.loc[found["id"] >= 19_090, "least"].tolist() == [3000] * crowd


def test_links_count_at_both_ends(spark, saved, monkeypatch):
    monkeypatch.setattr(near_vectors, "COUNTED_ROWS", 150)
    random = np.random.default_rng(8)
    sizes = [*random.integers(1, 9, 1500), 400]
    vectors = np.repeat(random.normal(size=(len(sizes), 24)), sizes, axis=0)
    vectors = (vectors + random.normal(size=vectors.shape) * 0.3).astype(np.float32)
    units = vectors.astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9).sum(1) - 1
    root = saved("embeddings", [(i, v.tolist(), 0) for i, v in enumerate(vectors)], VECTORS)
    got = {r["vec_id"]: r for r in near_vectors.deduplicated_vectors(spark, root).collect()}
    missed = sum(got[i]["n_links"] != n for i, n in enumerate(links.tolist()))
    assert links.sum() > 10_000 and missed <= 0.001 * len(links)
    assert all((r["n_links"] == 0) <= (r["component_id"] == r["vec_id"]) for r in got.values())


def test_components_of_chains_and_stars(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(components, "TASK_LINKS", 90)
    links = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(201, 400)] + [(500, 500), (401, 300), (401, 300)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long"), str(tmp_path / "c")).collect())
    assert got == {i: 0 for i in range(61)} | {i: 200 for i in [*range(200, 400), 401]}
