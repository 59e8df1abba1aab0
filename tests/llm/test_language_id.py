"""Held-out accuracy of the language network, and texts without letters."""

from __future__ import annotations

import zlib

import pytest
from meterflow.llm import language_id

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_held_out_accuracy(spark):
    from support import data_dir

    root = data_dir("sf0.01")
    truth = {r["doc_id"]: r for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = language_id.document_languages(spark, root).collect()
    assert len(rows) == len(truth)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    held = [r for r in rows if r["held_out"] and r["lang_pred"] != "und"]
    assert sum(r["lang_pred"] == truth[r["doc_id"]]["lang"] for r in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_texts(spark, saved):
    texts = [(None, "en"), ("", "en"), ("12 + 3!", "en"), ("the cat and the dog " * 30, "en"), ("le chat et la souris " * 30, "fr"),
             ("the house " * 20_000, None), ("é", None)] * 3
    root = saved("documents", [(i, t, lang, None, None) for i, (t, lang) in enumerate(texts)] + [(None, "the", "en", None, 1)], DOCUMENTS)
    got = {r["doc_id"]: r for r in language_id.document_languages(spark, root).collect()}
    assert [got[i]["lang_pred"] for i in range(3)] == ["und"] * 3 and got[0]["score"] == 0
    assert {got[i]["lang_pred"] for i in range(3, 21) if i % 7 > 2} <= {"en", "fr"}
    assert len(got) == 22


def test_without_labels_and_without_rows(spark, saved):
    assert [r["lang_pred"] for r in language_id.document_languages(
        spark, saved("documents", [(1, "text", None, None, None)], DOCUMENTS)).collect()] == ["und"]
    assert language_id.document_languages(spark, saved("none/documents", [], DOCUMENTS) + "/none").count() == 0


def test_training_repeats_exactly():
    texts, labels = ["the cat and dog " * 30, "le chat et la souris " * 30] * 4, ["en", "fr"] * 4
    one, two = (language_id.train(texts, labels, rounds=60) for _ in range(2))
    chances = language_id.predict(one, [b"the cat and the dog", "le chat".encode()])
    assert chances == pytest.approx(language_id.predict(two, [b"the cat and the dog", "le chat".encode()]))
    assert chances[0, 0] > 0.5 > chances[1, 0]
