"""Removal of passages that stand earlier in the corpus, word for word.

Every window of 20 words that also starts earlier goes, and nothing else. Few
windows repeat, so the texts are first reduced by recompression: in each of three
rounds neighbouring symbols are joined into pairs, and a pair's name depends only
on its parts. Which pairs are joined is decided by the names too, so equal
passages get the same symbols except near their ends, without looking at each
other. Where a symbol ends is therefore a mark that two equal windows share, and
only windows around marks that occur more than once can repeat. Those windows
are compared as a whole; the first place of each stays.

(Runs of one word never pair, as both parts would have to be the left one. They
keep a mark at every word.)

Odd input: null texts have no words. Rows that share an id count as one
document. Rows without an id are left as they are. Very long texts are one row
of a batch. An empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.word_hashes import FACTOR, block_words, mixed, runs_of, text_blocks
from meterflow.session import run_folder

WINDOW = 20
ROUNDS = 3
# After three rounds a mark depends on up to 1 + 2 + 4 words on either side. No
# symbol is longer than that, so every window has a mark with that much around it.
REACH = 7
NONE = np.uint64(2**64 - 1)


def symbol_ends(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Whether a symbol starts at each word, after pairing the words of each text in rounds.

    ``firsts`` are the places of the texts' first words; no pair spans two texts.
    """
    names, starts = words, np.arange(len(words))
    fixed = np.zeros(len(words) + 1, bool)
    fixed[firsts] = True
    for turn in range(ROUNDS):
        lengths = np.diff(starts, append=len(words))
        left = (mixed(names + np.uint64(turn + 1) * FACTOR) & np.uint64(1)).astype(bool)
        joined = left[:-1] & ~left[1:] & (lengths[:-1] + lengths[1:] <= REACH) & ~fixed[starts[1:]]
        names = names.copy()
        pair = np.flatnonzero(joined)
        names[pair] = mixed(names[pair] * FACTOR + names[pair + 1])
        stays = np.ones(len(names), bool)
        stays[pair + 1] = False
        names, starts = names[stays], starts[stays]
    ends = np.zeros(len(words) + 1, bool)
    ends[starts] = True
    return ends


def window_marks(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window start, the least mark inside it, a hash of the words around a symbol's end, and its place.

    Windows that would cross the end of the block or of a text are meaningless.
    """
    count = max(len(words) - WINDOW + 1, 0)
    around = runs_of(words, 2 * REACH)
    marks = np.full(len(words) + 1, NONE)
    marks[REACH:REACH + len(around)] = around
    marks[~symbol_ends(words, firsts)] = NONE
    least, place = marks[REACH:REACH + count].copy(), np.arange(REACH, REACH + count)
    for i in range(REACH + 1, WINDOW - REACH + 1):
        lower = marks[i:i + count] < least
        least[lower], place[lower] = marks[i:i + count][lower], np.flatnonzero(lower) + i
    return least, place


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Row, marks, their places and window hashes, by window, of each text that has a window."""
    for row, offsets, data in text_blocks(batch.column("text")):
        words, firsts = block_words(offsets, data)
        (marks, places), windows = window_marks(words, firsts), runs_of(words, WINDOW)
        for i in np.flatnonzero(np.diff(firsts) >= WINDOW):
            part = slice(firsts[i], firsts[i + 1] - WINDOW + 1)
            yield row + int(i), marks[part], places[part], windows[part]


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's marks. Of marks repeated within the batch only one row goes to meet other batches' rows."""
    for batch in batches:
        rows, marks = [], []
        for row, least, places, _ in _texts(batch):
            runs = least[np.flatnonzero(np.diff(places, prepend=-1))]  # a mark serves several windows
            rows.append(np.full(len(runs), row))
            marks.append(runs)
        rows, marks = (np.concatenate(x) if x else np.zeros(0, t) for x, t in ((rows, int), (marks, np.uint64)))
        _, first, place, count = np.unique(marks, return_index=True, return_inverse=True, return_counts=True)
        ids = batch.column("doc_id").to_numpy().astype(np.uint64)[rows]
        meet = mixed(marks ^ mixed(ids * FACTOR + np.arange(len(marks), dtype=np.uint64)))  # nobody else's place
        meet[first] = marks[first]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id").take(pa.array(rows)), "mark": pa.array(marks.view(np.int64)),
            "meet": pa.array(meet.view(np.int64)), "repeats": pa.array(count[place] > 1)})


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows around repeated marks; of equal ones in a batch the first."""
    for batch in batches:
        ids, marks = batch.column("doc_id").to_numpy(), batch.column("marks")
        found = []
        for row, least, _, windows in _texts(batch):
            at = np.flatnonzero(np.isin(least, marks[row].values.to_numpy().view(np.uint64)))
            found.append((windows[at], np.full(len(at), ids[row]), at))
        window, doc, at = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), ids[:0], ids[:0])
        order = np.lexsort((at, doc, window))
        order = order[np.flatnonzero(np.diff(window[order], prepend=~window[order][:1]))]
        yield pa.RecordBatch.from_pydict({
            "window": pa.array(window[order].view(np.int64)), "doc_id": pa.array(doc[order].astype(np.int64)),
            "start": pa.array(at[order].astype(np.int32))})


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of those windows around repeated marks that are not the first of their kind."""
    for batch in batches:
        marks, firsts = batch.column("marks"), batch.column("firsts")
        keep = {}
        for row, least, _, _ in _texts(batch):
            if not marks[row].is_valid:
                continue
            repeated = np.isin(least, marks[row].values.to_numpy().view(np.uint64))
            if firsts[row].is_valid:
                repeated[firsts[row].values.to_numpy()] = False
            edges = np.zeros(len(least) + WINDOW, int)
            edges[:len(least)] += repeated
            edges[WINDOW:] -= repeated
            keep[row] = np.cumsum(edges)[:-1] == 0
        kept, counts, removed = [], [], []
        for row, text in enumerate(batch.column("text")):
            words = (text.as_py() or "").encode().split()  # bytes split at exactly the ASCII white space
            left = list(compress(words, keep[row])) if row in keep else words
            counts.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string())})


def remove_repeated_passages(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text (words joined by one space) of every row.

    ``docs`` has doc_id and text. The repeated marks are written under ``folder``.
    """
    docs = docs.select("doc_id", "text")
    meeting = Window.partitionBy("meet").orderBy("doc_id")
    (docs.where("doc_id is not null").mapInArrow(_marks, "doc_id long, mark long, meet long, repeats boolean")
     .select("*", F.lag("mark").over(meeting).alias("before"), F.lead("mark").over(meeting).alias("after"))
     .where("repeats or before is not null or after is not null")
     .groupBy("doc_id").agg(F.collect_set("mark").alias("marks")).write.parquet(f"{folder}/marks"))
    marked = docs.join(docs.sparkSession.read.parquet(f"{folder}/marks"), "doc_id", "left")
    firsts = (marked.where("marks is not null").mapInArrow(_windows, "window long, doc_id long, start int")
              .groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"))
              .groupBy("first.doc_id").agg(F.collect_list("first.start").alias("firsts")))
    return marked.join(firsts, "doc_id", "left").mapInArrow(
        _cleaned, "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of what is left."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"), run_folder(spark, "repeated-passages"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
