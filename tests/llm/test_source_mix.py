"""Targets by hand, and samples that meet them."""

from __future__ import annotations

import re

import pytest
from meterflow.llm import source_mix

ROWS = "row string, source string, size long"


def test_targets_reshare_what_a_cap_cuts_off(spark):
    # 120 words by weights 1, 2, 3, 1: the second source stops at 3 * 4, the rest share 108 by 1 : 3 : 1.
    sizes = [("a", 36), ("b", 4), ("c", 40), (None, 40)]
    got = {r["source"]: r["target"] for r in source_mix.source_targets(
        spark.createDataFrame(sizes, "source string, size long")).collect()}
    assert got == pytest.approx({"a": 21.6, "b": 12.0, "c": 64.8, None: 21.6})


def test_samples_meet_their_targets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(source_mix, "GROUP_ROWS", 300)
    rows = [(f"{s}{i}", s, (i * 7919) % 211) for s, n in (("a", 2000), ("b", 40), (None, 300)) for i in range(n)]
    rows += [("tiny", "one document", 5), ("none", "no words", 0), ("again", "a", 50), ("again", "a", 50)]
    mixed = source_mix.sample_sources(spark.createDataFrame(rows, ROWS), str(tmp_path / "one")).collect()
    assert sorted(r["row"] for r in mixed) == sorted(r[0] for r in rows)
    assert all(0 <= r["taken"] <= 3 for r in mixed)
    for source in ("a", "b", None):
        own = [r for r in mixed if r["source"] == source]
        assert sum(r["taken"] * r["size"] for r in own) == pytest.approx(own[0]["target"], abs=10)
        expected = len(own) * own[0]["target"] / own[0]["source_size"]
        assert sum(r["taken"] for r in own) == pytest.approx(expected, abs=15)
    again = source_mix.sample_sources(spark.createDataFrame(rows[::-1], ROWS), str(tmp_path / "two")).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again))


def test_one_very_large_text_does_not_shift_its_source(spark, tmp_path):
    rows = [(f"{s}{i}", s, 50 + (i * 7919) % 311) for s in "abcdef" for i in range(400)] + [(f"large {s}", s, 20_000) for s in "abcdef"]
    mixed = source_mix.sample_sources(spark.createDataFrame(rows, ROWS), str(tmp_path / "run")).collect()
    for source in "abcdef":
        own = [r for r in mixed if r["source"] == source]
        assert sum(r["taken"] * r["size"] for r in own) == pytest.approx(own[0]["target"], rel=0.002)


def test_chances_hold_on_average():
    sizes, kept = [9.0, 5.0, 4.0, 2.0, 1.0], [0.0] * 5
    for a in range(200):
        draws = [((a + 1) * (i + 3) * 0.6180339887) % 1 for i in range(5)]
        moved = source_mix.move_chances(sizes, [0.4] * 5, draws)
        assert sum(0 < c < 1 for c in moved) <= 2
        assert sum(moved) == pytest.approx(2) and sum(s * c for s, c in zip(sizes, moved)) == pytest.approx(8.4)
        kept = [k + c for k, c in zip(kept, moved)]
    assert all(k / 200 == pytest.approx(0.4, abs=0.12) for k in kept)


def test_whole_and_empty_tables(spark, small_root, saved):
    rows = source_mix.mixed_documents(spark, small_root).collect()
    texts = dict(spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect())
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes and len(rows) == len(sizes)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.05)
        assert all(r["taken"] in [k * r["size"] for k in range(4)] for r in own)
    root = saved("documents", [], "doc_id long, text string, lang string, source string, n_chars long")
    assert source_mix.mixed_documents(spark, root).count() == 0
