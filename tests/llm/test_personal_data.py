"""Personal data spans against plain Python matching, and the terms that give values away.

All addresses, numbers and names are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re

from meterflow.llm import personal_data
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

TEXTS = [
    None,
    "",
    "no data here",
    "a@b.c%d@e.f x@y@z.org. .a.@b-.c..d @no.pe",
    "é😀 joe@mail.example.com and 10.0.0.256 10.0.0.255 1.2.3.4.5.6.7.8 999.1.1.1.2.3.4.5 00001.2.3.0255",
    "4539 1488 0343 6467 and 4539-1488-0343-6467-- 4539148803436467 45391488034364671 1 2  4539148803436467",
    "+1 (386) 555-3733, +44 20 7946 0958. +1 2 +123456789012345678 +1+1 (386) 555-3733-",
    "4539148803436467@mail.example.com 4539148803436467.1.1.1",
    "1" * 5000 + " " + "a" * 5000 + " " + "1." * 3000,
    " ".join(f"u{i}@mail.example.com" for i in range(300)),
]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def expected(text: str | None) -> list[tuple[int, int, str]]:
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255
                    or kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits))
                    or kind == "phone" and not 10 <= len(digits) <= 15):
                continue
            out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return sorted(out)


def check(rows, texts):
    for row in rows:
        spans = [s[2] for s in expected(texts[row["doc_id"]])]
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest(), (row, spans)
        assert set(spans) <= set(row["spans"].split(",")) or not spans
        for kind in PLAIN:
            assert row[f"n_{kind}"] == sum(s.startswith(kind) for s in spans)


def test_odd_texts(spark, saved):
    root = saved("documents", [(i, t, None, None, None) for i, t in enumerate(TEXTS)], DOCUMENTS)
    rows = personal_data.document_personal_data(spark, root).collect()
    assert len(rows) == len(TEXTS)
    check(rows, TEXTS)


def test_whole_table(spark, small_root):
    texts = dict(spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text").collect())
    rows = personal_data.document_personal_data(spark, small_root).collect()
    assert len(rows) == len(texts) and any(r["n_card"] for r in rows)
    check(rows, texts)


def test_a_name_that_gives_an_address_away_is_found_and_removed(spark, tmp_path):
    fill = ["one two", "red green", "sun moon", "salt pepper"]
    texts = [f"{a} Zebulon wrote from zeb@mail.example.com {a}. Zebulon." for a in fill]
    texts += ["wrote from home"] * 9
    docs = spark.createDataFrame([(t, "extra") for t in texts], "text string, hit string")
    found = personal_data.find_personal_data(docs, str(tmp_path / "run"), max_doubt_bits=1.0)
    cleaned = [r[0] for r in found.select(personal_data.redacted(F.col("text"), F.col("spans"))).collect()]
    assert "one two <term> wrote from <email> one two. <term>." in cleaned
    assert cleaned.count("wrote from home") == 9


def test_a_name_is_also_found_where_its_address_is_missing_and_further_columns_stay(spark, tmp_path):
    texts = [f"{a} Zebulon wrote from zeb@mail.example.com" for a in ("one", "red", "sun", "salt")]
    texts += ["wrote from home"] * 9 + ["Zebulon came home", "", None]
    docs = spark.createDataFrame([("a", t, "b", "c") for t in texts], "hit string, text string, terms string, text_key string")
    found = personal_data.find_personal_data(docs, str(tmp_path / "run"))
    assert found.columns == [*docs.columns, "spans"]
    assert {(r["hit"], r["terms"], r["text_key"]) for r in found.collect()} == {("a", "b", "c")}
    cleaned = [r[0] for r in found.select(personal_data.redacted(F.col("text"), F.col("spans"))).collect()]
    assert "<term> came home" in cleaned and "one <term> wrote from <email>" in cleaned
    assert len(cleaned) == len(texts) and {"", None} <= set(cleaned)


def test_copies_prove_nothing(spark, tmp_path):
    docs = spark.createDataFrame([("Zebulon wrote from zeb@mail.example.com",)] * 9, "text string")
    found = personal_data.find_personal_data(docs, str(tmp_path / "run"))
    assert {len(r["spans"]) for r in found.collect()} == {1}


def test_no_documents(spark, saved):
    assert personal_data.document_personal_data(spark, saved("documents", [], DOCUMENTS)).count() == 0
