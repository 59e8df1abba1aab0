"""Byte-level BPE: texts to token ids and back, with the tiktoken library and a local rank file.

Very long texts are encoded piece by piece. They are cut only before a single
space between two non-spaces, where no match of the split pattern can cross, so
the ids are those of the whole text.

Odd input: a null text encodes like an empty one, to no ids. Text that looks
like a special token is ordinary text. Repeated rows are encoded one by one; an
empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from meterflow.llm.slices import small_slices

# How the vocabulary's authors split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
PIECE_CHARS = 100_000


def load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    """An encoding without special tokens from the lines ``base64-token rank``."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, cut only at safe boundaries."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of a text as unsigned 32-bit integers."""
    ids = [encoding.encode_to_numpy(piece, disallowed_special=()) for piece in pieces(text or "")]
    return (np.concatenate(ids) if len(ids) > 1 else ids[0]).astype("<u4", copy=False)


def encode_documents(docs: DataFrame, rank_file: bytes, keep_ids: bool = True) -> DataFrame:
    """doc_id, n_tokens and digests of the ids and the decoded bytes; with ``keep_ids`` also token_ids.

    ``rank_file`` is the file's content (about a megabyte), which is sent to the
    executors, so they need no copy of the file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(shared.value)
        for batch in small_slices(batches):
            rows = {"doc_id": batch.column("doc_id"), "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
            kept = []
            for text in batch.column("text"):
                ids = encode(encoding, text.as_py())
                rows["n_tokens"].append(len(ids))
                rows["ids_sha256"].append(hashlib.sha256(ids.tobytes()).hexdigest())
                rows["decoded_sha256"].append(hashlib.sha256(encoding.decode_bytes(ids.tolist())).hexdigest())
                if keep_ids:
                    kept.append(ids.view("<i4"))
            if keep_ids:
                rows["token_ids"] = pa.array(kept, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(rows)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema + (", token_ids array<int>" if keep_ids else ""))


def read_ranks(folder: str | None = None) -> bytes:
    """Content of the rank file in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"), read_ranks(), keep_ids=False)
