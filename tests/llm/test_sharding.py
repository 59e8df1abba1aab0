"""Shards are near equal, positions have no gaps, and rebalancing moves little."""

from __future__ import annotations

import zlib

from meterflow.llm import sharding

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_whole_table(spark, small_root):
    texts = dict(spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect())
    rows = sharding.sharded_documents(spark, small_root, shards=4).collect()
    assert len(rows) == len(texts)
    loads = [0] * 4
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert r["size"] == len(data) + 8 and r["text_crc32"] == zlib.crc32(data)
        loads[r["shard"]] += r["size"]
    assert max(loads) - min(loads) < 0.02 * sum(loads)
    for shard in range(4):
        places = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert places == list(range(len(places)))


def test_odd_rows(spark, saved):
    rows = [(1, None), (1, None), (None, "a"), (None, "b"), (2, ""), (2, "é")]
    root = saved("documents", [(i, t, None, None, None) for i, t in rows], DOCUMENTS)
    got = sharding.sharded_documents(spark, root, shards=2).collect()
    assert sorted(r["size"] for r in got) == [8, 8, 8, 9, 9, 10]
    assert sharding.sharded_documents(spark, saved("none/documents", [], DOCUMENTS) + "/none").count() == 0


def test_rebalancing_keeps_most_slots():
    sizes = {slot: 100 + slot % 7 for slot in range(400)}
    first = sharding.rebalance(sizes, 8)
    grown = sharding.rebalance(sizes, 9, first)
    assert all(grown[s] in (first[s], 8) for s in sizes)
    loads = [sum(sizes[s] for s in sizes if grown[s] == shard) for shard in range(9)]
    assert max(loads) - min(loads) < 0.1 * loads[0]
    assert sharding.rebalance(sizes, 8, first) == first


def test_versions_stay_readable(spark, tmp_path):
    path = str(tmp_path / "map")
    sharding.save_slot_map(spark, {0: 0, 1: 1}, path, version=1)
    sharding.save_slot_map(spark, {0: 0, 1: 2}, path, version=2)
    assert dict(sharding.read_slot_map(spark, path).collect()) == {0: 0, 1: 2}
    assert dict(sharding.read_slot_map(spark, path, version=1).collect()) == {0: 0, 1: 1}


def test_a_lasting_map_is_edited_for_one_more_shard(spark, small_root, tmp_path):
    path = str(tmp_path / "map")

    def shard_of(shards):
        rows = sharding.sharded_documents(spark, small_root, shards, slot_map=path).collect()
        loads = [sum(r["size"] for r in rows if r["shard"] == shard) for shard in range(shards)]
        assert max(loads) - min(loads) < 0.05 * sum(loads)
        return {r["doc_id"]: r["shard"] for r in rows}

    first, again, grown = shard_of(4), shard_of(4), shard_of(5)
    assert again == first
    moved = [i for i in first if grown[i] != first[i]]
    assert 0 < len(moved) < 0.4 * len(first)
    assert sorted(r[0] for r in spark.read.parquet(path).select("version").distinct().collect()) == [1, 2, 3]


def test_slots_without_records_keep_their_shard(spark, tmp_path):
    path = str(tmp_path / "map")
    first = dict(sharding.edit_slot_map(spark, {0: 5, 1: 5, 2: 5}, 3, path).collect())
    assert dict(sharding.edit_slot_map(spark, {0: 5, 1: 5}, 3, path).collect()) == first
