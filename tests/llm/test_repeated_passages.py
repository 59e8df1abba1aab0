"""Removed words against a plain scan for windows that were seen before."""

from __future__ import annotations

import hashlib
import random
import re

from meterflow.llm import repeated_passages

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def plain(rows, length=20):
    seen, out = set(), []
    for i, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        keep = [True] * len(words)
        for start in range(len(words) - length + 1):
            window = tuple(words[start:start + length])
            if window in seen:
                keep[start:start + length] = [False] * length
            seen.add(window)
        kept = [w for w, k in zip(words, keep) if k]
        out.append((i, len(words), len(words) - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest()))
    return out


def found(spark, root):
    return sorted(map(tuple, repeated_passages.documents_without_repeats(spark, root).collect()))


def test_whole_table(spark):
    from support import data_dir

    root = data_dir("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    assert found(spark, root) == plain(rows)


def test_passages_of_all_lengths_runs_and_odd_texts(spark, saved):
    draw = random.Random(7)
    few, many = ["a", "b"], [f"w{i}" for i in range(900)]
    texts = [None, "", " \t ", "x " * 19, "x " * 20, "x " * 21, "x " * 300, "é é " * 50, "a b " * 40, "b a " * 40]
    for length in range(17, 45):
        passage = draw.choices(many, k=length)
        for _ in range(3):
            texts.append(" ".join(draw.choices(many, k=draw.randint(0, 40)) + passage + draw.choices(many, k=draw.randint(0, 40))))
    texts += [" ".join(draw.choices(few, k=400)) for _ in range(8)] + ["same words " * 3000] * 4
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    assert found(spark, saved("documents", [(i, t, None, None, None) for i, t in rows], DOCUMENTS)) == plain(rows)


def test_rows_without_or_with_equal_ids_and_no_rows(spark, saved):
    text = " ".join(f"w{i}" for i in range(50))
    root = saved("documents", [(i, text, None, None, None) for i in (None, 3, 3, 4)], DOCUMENTS)
    got = repeated_passages.documents_without_repeats(spark, root).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in got) == [("3", 0), ("3", 0), ("4", 50), ("None", 0)]
    assert found(spark, saved("none/documents", [], DOCUMENTS) + "/none") == []
