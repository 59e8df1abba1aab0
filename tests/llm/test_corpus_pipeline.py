"""The stages take effect, keep clean documents, and hand on the documents' columns."""

from __future__ import annotations

import corpus_pipeline
from meterflow.llm import language_id

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, saved, tmp_path):
    # All texts, addresses and numbers are made up for the test.
    base = [" ".join(f"{w}{(i * 7 + k) % 97}" for k, w in enumerate(["alpha", "beta", "gamma", "delta"] * 15)) for i in range(12)]
    rows = [(i, t + f" mail a{i}@mail.example.com now", "en", f"s{i % 3}", None) for i, t in enumerate(base)]
    rows += [(100, rows[0][1], "en", "s0", 1), (101, rows[0][1] + " more", None, None, 1), (102, "12 34 !!", "en", "s1", 8),
             (103, None, "en", "s1", None), (0, rows[0][1], "en", "s0", None)]
    root = saved("documents", rows, DOCUMENTS)
    docs, left = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, root).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        left[name] = docs.collect()
        if name != "byte_bpe":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r["doc_id"] for r in left["language_id"]) == [0, *range(12), 100, 101]
    assert sorted(r["doc_id"] for r in left["near_copies"]) == list(range(12))
    assert all("@" not in r["text"] and "<email>" in r["text"] for r in left["personal_data"])
    assert {r["doc_id"] for r in left["source_mix"]} <= set(range(12)) and len(left["source_mix"]) >= 10
    assert all(len(r["token_ids"]) == r["n_tokens"] > 0 for r in left["byte_bpe"])


def test_one_row_of_each_group_stays_whatever_the_ids(spark, saved):
    # All texts are made up for the test.
    first, second, third, fourth = (" ".join(f"{w}{k}" for k in range(60)) for w in ("red", "green", "blue", "grey"))
    rows = [(1, first), (2, first + " more"), (2, second), (3, third), (3, third + " more"), (None, fourth), (None, fourth + " more")]
    root = saved("documents", [(i, t, "en", "s", None) for i, t in rows], DOCUMENTS)
    left = corpus_pipeline.keep_one_of_near_copies(spark, spark.read.parquet(f"{root}/documents.parquet"), root).collect()
    assert sorted((str(r["doc_id"]), r["text"].removesuffix(" more")) for r in left) == [
        ("1", first), ("2", second), ("3", third), ("None", fourth)]


def test_further_columns_pass_whatever_their_names(spark, saved, tmp_path):
    # All texts are made up for the test.
    names = ("count", "file", "terms", "row", "spans", "place", "score", "taken", "text_key", "a b")
    rows = [(i, " ".join(f"word{i}{chr(97 + k % 26)}{k}" for k in range(30)), "en", "s", 9, *[f"{n}{i}" for n in names]) for i in range(8)]
    root = saved("documents", rows, DOCUMENTS + "".join(f", `{n}` string" for n in names))
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, root).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *names]
    left = docs.collect()
    assert len(left) >= 6 and all(r[n] == f"{n}{r['doc_id']}" for r in left for n in names)
    assert language_id.document_languages(spark, root).count() == 8


def test_whole_and_empty_tables(spark, small_root, saved):
    assert corpus_pipeline.run(spark, small_root).count() > 50
    assert corpus_pipeline.run(spark, saved("documents", [], DOCUMENTS)).count() == 0
