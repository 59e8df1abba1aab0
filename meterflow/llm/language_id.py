"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length. Filters of several widths slide over
a window's UTF-8 bytes, each keeps its strongest response, and a softmax layer
turns those into language probabilities. A text's probabilities are the mean of
its windows', weighted by their bytes, so every byte of every text counts.

Since a filter sees one byte per place, its response is a sum of table entries:
the network runs as look-ups and additions in numpy, on Arrow batches.

Odd input: a null text, or one without any letter, is ``und`` with score 0. With
no labelled text to learn from, every text is. Very long texts are worked off in
blocks of windows. Repeated rows get equal results; an empty table gives no
rows. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.llm.slices import small_slices

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
BLOCK_WINDOWS = 256
# Most texts per language used for learning, and the characters taken of each.
TRAINING_TEXTS = 600
TRAINING_CHARS = 1_000


class Network(NamedTuple):
    """Filter tables (one per width: place, byte, filter), then the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    shift: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def _windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows (zero-padded), the text of each and its number of bytes."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], int)
    data = np.frombuffer(b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts)), np.uint8)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    lengths = np.array([len(t) for t in texts], int)
    return data.reshape(-1, WINDOW), owner, np.minimum(lengths[owner] - place * WINDOW, WINDOW)


def _responses(tables: list[np.ndarray], windows: np.ndarray) -> list[np.ndarray]:
    """Each width's filter responses at every place: window, place, filter."""
    out = []
    for table in tables:
        places = WINDOW - len(table) + 1
        total = table[0][windows[:, :places]]
        for i in range(1, len(table)):
            total += table[i][windows[:, i:i + places]]
        out.append(total)
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train(texts: list[str], labels: list[str], rounds: int = 8, rate: float = 0.01) -> Network:
    """Fit the network with Adam on the windows of labelled texts; the same rows give the same network."""
    random = np.random.default_rng(1)
    languages = sorted(set(labels))
    windows, owner, _ = _windows([t.encode("utf-8", "replace") for t in texts])
    target = np.searchsorted(languages, labels)[owner]
    size = FILTERS * len(WIDTHS)
    state = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    state += [np.zeros(size, np.float32), random.normal(0, 0.3, (size, len(languages))).astype(np.float32),
              np.zeros(len(languages), np.float32)]
    moment, spread, step = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state], 0
    for _ in range(rounds):
        order = random.permutation(len(windows))
        for start in range(0, len(order), 64):
            batch = order[start:start + 64]
            part, step = windows[batch], step + 1
            responses = _responses(state[:-3], part)
            strongest = [r.argmax(1) for r in responses]
            pooled = np.concatenate([r.max(1) for r in responses], 1) + state[-3]
            active = np.maximum(pooled, 0)
            error = _softmax(active @ state[-2] + state[-1])
            error[np.arange(len(batch)), target[batch]] -= 1
            error /= len(batch)
            back = (error @ state[-2].T) * (pooled > 0)
            slopes = [np.zeros_like(x) for x in state]
            slopes[-3:] = back.sum(0), active.T @ error, error.sum(0)
            for k, place in enumerate(strongest):
                own = back[:, k * FILTERS:(k + 1) * FILTERS]
                for i in range(WIDTHS[k]):
                    np.add.at(slopes[k][i], (np.take_along_axis(part, place + i, 1), np.arange(FILTERS)), own)
            for x, slope, m, v in zip(state, slopes, moment, spread):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(languages, state[:-3], *state[-3:])


def predict(network: Network, texts: list[bytes]) -> np.ndarray:
    """Language probabilities of each (non-empty) text."""
    windows, owner, size = _windows(texts)
    out = np.zeros((len(texts), len(network.languages)))
    for start in range(0, len(windows), BLOCK_WINDOWS):
        part = slice(start, start + BLOCK_WINDOWS)
        pooled = np.concatenate([r.max(1) for r in _responses(network.tables, windows[part])], 1)
        scores = _softmax(np.maximum(pooled + network.shift, 0) @ network.weights + network.bias)
        np.add.at(out, owner[part], scores * size[part, None])
    return out / out.sum(1, keepdims=True)


def training_sample(labelled: DataFrame, order: Column) -> DataFrame:
    """At most TRAINING_TEXTS (text, lang) per language, the first by ``order``, a hash of the row.

    Counting the languages first lets the scan of the texts keep only about as
    many rows as are needed.
    """
    usable = labelled.where("lang is not null and text is not null and text <> ''").select("text", "lang", order.alias("place"))
    counts = usable.groupBy("lang").count()
    share = F.lit(2.0 * TRAINING_TEXTS) / F.col("count")
    drawn = usable.join(F.broadcast(counts), "lang").where(F.pmod("place", F.lit(1_000_003)) / 1_000_003 < share)
    first = F.expr("1 + pmod(place, greatest(char_length(text) - %d, 1))" % TRAINING_CHARS).cast("int")
    return (drawn.select("lang", "place", F.substr("text", first, F.lit(TRAINING_CHARS)).alias("text"))
            .withColumn("rank", F.expr("row_number() over (partition by lang order by place, text)"))
            .where(F.col("rank") <= TRAINING_TEXTS).select("text", "lang"))


def train_on(sample: DataFrame) -> Network | None:
    """The network for a bounded sample of (text, lang); None without any row."""
    rows = sorted(tuple(r) for r in sample.collect())
    return train([r[0] for r in rows], [r[1] for r in rows]) if rows else None


def identify_languages(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` (with a text column) plus lang_pred and score."""
    schema = StructType(docs.schema.fields + StructType.fromDDL("lang_pred string, score double").fields)
    has_letter = F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            has = np.array(batch.column("has_letter").to_pylist(), bool)
            texts = batch.column("text").filter(pa.array(has)).cast(pa.large_binary()).to_pylist()
            names, scores = np.full(len(has), "und", object), np.zeros(len(has))
            if network and texts:
                chances = predict(network, texts)
                names[has] = np.array(network.languages, object)[chances.argmax(1)]
                scores[has] = np.minimum(chances.max(1), 1.0)
            columns = dict(zip(batch.schema.names[:-1], batch.columns[:-1]))
            yield pa.RecordBatch.from_pydict(columns | {"lang_pred": pa.array(names, pa.string()), "score": scores})

    return docs.withColumn("has_letter", has_letter).mapInArrow(run, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    network = train_on(training_sample(docs.where(~held_out), F.xxhash64("doc_id")))
    return identify_languages(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
