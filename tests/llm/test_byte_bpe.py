"""Token ids equal those of the whole text, and decoding gives the text back."""

from __future__ import annotations

import hashlib

from meterflow.llm import byte_bpe

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_pieces_encode_like_the_whole_text():
    encoding = byte_bpe.load_encoding(byte_bpe.read_ranks())
    text = "It's  a b \n c'll 12 34!! ?? x\n\n  y été   <|endoftext|> " * 40
    for size in (1, 7, 50, 999):
        parts = list(byte_bpe.pieces(text, size))
        assert "".join(parts) == text
        assert [i for p in parts for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)
    assert len(list(byte_bpe.pieces(text, 50))) > 10


def test_documents_round_trip(spark, saved):
    texts = [None, "", "été 😀", "x y " * 60_000, "é" * 300_000, "same", "same"]
    root = saved("documents", [(i, t, None, None, None) for i, t in enumerate(texts)], DOCUMENTS)
    encoding = byte_bpe.load_encoding(byte_bpe.read_ranks())
    rows = {r["doc_id"]: r for r in byte_bpe.encode_documents(
        spark.read.parquet(f"{root}/documents.parquet"), byte_bpe.read_ranks()).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        assert rows[i]["token_ids"] == encoding.encode_ordinary(text or "")
        assert rows[i]["n_tokens"] == len(rows[i]["token_ids"])


def test_no_documents(spark, saved):
    assert byte_bpe.encoded_documents(spark, saved("documents", [], DOCUMENTS)).count() == 0
