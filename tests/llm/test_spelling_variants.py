"""Near words, forms and roots agree with comparing all words in pairs."""

from __future__ import annotations

import random

from meterflow.llm import spelling_variants as S


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_pairs(words: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in words if is_near(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        if best is not None and words[best] >= 2 * words[w]:
            form[w] = best
    out = set()
    for w in words:
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, words[w], len(near[w]), words.get(form.get(w))))
    return out


def test_equals_comparison_in_pairs(spark, tmp_path):
    # Made-up words over few letters, so that many are near, with runs of one letter.
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 7))): draw.choice([3, 3, 4, 7, 9, 20, 50, 400])
             for _ in range(500)}
    words |= {"x" * 90: 5, "x" * 91: 11, "x" * 90 + "y": 30, "\U0001f600bc": 4, "bc": 9}
    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    got = S.spelling_variants(rows, str(tmp_path / "run")).collect()
    assert len(got) == len(words)
    assert {tuple(r) for r in got} == by_pairs(words)


def test_odd_rows(spark, tmp_path):
    rows = [("colour", 4, "a"), ("colour", 4, "b"), ("color", 16, None), (None, 3, None), ("other", None, None), ("", 2, None)]
    table = spark.createDataFrame(rows, "word string, n long, key string")
    got = {r["word"]: tuple(r)[1:] for r in S.spelling_variants(table, str(tmp_path / "odd")).collect()}
    assert got == {"colour": ("color", "color", 8, 1, 16), "color": (None, "color", 16, 1, None), "": (None, "", 2, 0, None)}
    assert S.spelling_variants(table.limit(0), str(tmp_path / "empty")).count() == 0


def test_words_of_texts(spark):
    rows = [(1, "Été ÉTÉ-été, naïve! x"), (2, None), (3, ""), (4, "12 34")]
    runs = S.letter_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r["run"] for r in runs.collect()] == ["Été", "ÉtÉ", "été", "naïve", "x"]
    words = spark.createDataFrame([("abcde",)] * 3 + [("abcd",)] * 3 + [("abcdef",)] * 2, "word string")
    assert [tuple(r) for r in S.vocabulary(words).collect()] == [("abcde", 3)]
