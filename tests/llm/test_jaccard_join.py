"""Groups of near copies against comparing all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
from meterflow.llm import jaccard_join
from meterflow.llm.components import group_links

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def shingles(text: str | None) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else frozenset()


def plain(rows):
    sets = {i: shingles(t) for i, t in rows}
    holders, group = {}, {i: i for i in sets}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    pairs = {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            group[high] = low
    return sorted((i, len(s), top(i)) for i, s in sets.items())


def found(spark, root):
    return sorted((r["doc_id"], r["n_shingles"], r["component_id"])
                  for r in jaccard_join.near_duplicate_documents(spark, root).collect())


def test_whole_table(spark, small_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect()]
    assert found(spark, small_root) == plain(rows)


def test_chains_passages_and_odd_texts(spark, saved, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FAMILY_SHINGLES", 2000)
    monkeypatch.setattr(jaccard_join, "CROWDED", 12)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(4000)]
    passage = draw.choices(words, k=60)
    texts = [None, "", "  ", "one", "ONE", "one two", "a b c d e", "A\tb\nc  d e", "é É", "é é", "x " * 5000]
    for _ in range(12):  # chains: each text has a few words of the one before replaced
        text = draw.choices(words, k=draw.randint(20, 300))
        for _ in range(draw.randint(1, 9)):
            text = list(text)
            for _ in range(max(1, len(text) // 45)):
                text[draw.randrange(len(text))] = draw.choice(words)
            texts.append(" ".join(text))
    texts += [" ".join(passage + draw.choices(words, k=draw.randint(5, 80))) for _ in range(50)]
    texts += [" ".join(passage)] * 30
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    assert found(spark, saved("documents", [(i, t, None, None, None) for i, t in rows], DOCUMENTS)) == plain(rows)


def test_large_families_count_each_set_at_most_twice(monkeypatch):
    draw = np.random.default_rng(5)
    common = draw.integers(0, 2**63, 300).astype(np.uint64)
    sets = []
    for i in range(400):  # variants of one text, many of them too far apart to link
        kept = common[draw.random(300) > draw.choice([0.02, 0.1, 0.2])]
        sets.append(np.unique(np.concatenate([kept, draw.integers(0, 2**63, 300 - len(kept)).astype(np.uint64)])))
    counted, counts = [], jaccard_join._common_counts

    def watched(sets):
        common = counts(sets)
        return lambda places: counted.extend(places) or common(places)

    monkeypatch.setattr(jaccard_join, "_common_counts", watched)
    monkeypatch.setattr(jaccard_join, "BLOCK_PAIRS", 400 * 30)
    a, b = np.array(list(jaccard_join.link_sets(sets))).T
    assert np.bincount(counted).max() <= 2

    near = [(i, j) for i in range(400) for j in range(i)
            if 4 * (shared := len(np.intersect1d(sets[i], sets[j]))) >= 3 * (len(sets[i]) + len(sets[j]) - shared)]
    for found, expected in zip(group_links(a, b), group_links(*np.array(near).T)):
        assert (found == expected).all()
    assert 0 < len(np.unique(np.concatenate([a, b]))) < 400


def test_only_texts_of_families_are_shuffled(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "concat('text ', id) as text")
    members = spark.createDataFrame([(i,) for i in [*range(0, 5000, 100), None]], "doc_id long")
    marked = jaccard_join._marked(docs, members)
    assert marked.columns == docs.columns
    kept = [r["doc_id"] for r in marked.collect()]
    assert len(kept) == len(set(kept)) < 60 and set(range(0, 5000, 100)) <= set(kept)


def test_no_documents(spark, saved):
    assert found(spark, saved("documents", [], DOCUMENTS)) == []


def test_small_steps_are_saved_in_few_files(spark, tmp_path):
    """However many partitions a shuffle has: 80 pairs of near copies, made up here, would fill most of 60."""
    texts = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(80)]
    docs = spark.createDataFrame([(2 * i + k, t + " end" * k) for i, t in enumerate(texts) for k in (0, 1)], "doc_id long, text string")
    conf = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    former = {k: spark.conf.get(k) for k in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        groups = jaccard_join.near_duplicate_texts(docs, str(tmp_path / "join")).collect()
    finally:
        for key, value in former.items():
            spark.conf.set(key, value)
    assert all(r["component_id"] == r["doc_id"] // 2 * 2 for r in groups) and len(groups) == 160
    for step in ("pairs", "families", "sizes", "members", "ties/links"):
        assert len(list((tmp_path / "join" / step).glob("*.parquet"))) <= jaccard_join.LEAST_FILES, step
