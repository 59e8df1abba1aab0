"""Grouping the spelling variants of a vocabulary through rotated words.

Two words are near when one inserted, deleted or replaced character turns one
into the other. A terminator marks the end of each word, and the marked word is
rotated until the character to edit stands last. What is then before it is the
rest of the word: the same for every word that differs only there, and equal to a
whole rotation of the word that lacks the character. Sorted rotations thus bring
near words together, and one scan of each group finds its neighbours without
comparing words in pairs. A group holds at most one word per letter of the
alphabet, and one more.

A word's form is its most frequent near word, if that is frequent enough to be
what was meant; following forms from word to word leads to its root.

Odd input: rows without a word or count are ignored; repeated words count once,
with their counts added. Words must not hold the terminator, a zero character.
An empty vocabulary gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

END = "\0"
# Longer rotations are compared by digest, so that a very long word needs little room.
LONGEST_KEY = 64

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[A-Za-zÀ-ÿ]+"


def letter_runs(texts: DataFrame) -> DataFrame:
    """``texts`` with one row per run of letters (A-Z in lower case) in its column run instead of text."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return texts.select(*[c for c in texts.columns if c != "text"], F.explode(runs).alias("run"))


def vocabulary(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """word and n (occurrences) of the long and frequent enough words in the column word."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """word, key, near (its count and text), and whether the key skips a character.

    A skipped character counts as deleted only where it differs from the one
    before it: in a run of equal characters, deleting any gives the same word.
    """
    marked = F.concat("word", F.lit(END))
    turned = words.select(
        "word", F.struct((-F.col("n")).alias("rank"), "word").alias("near"),
        F.posexplode(F.sequence(F.lit(1), F.length(marked))).alias("place", "last"), marked.alias("marked"))
    before, after = F.substr("marked", F.lit(1), F.col("last") - 1), F.substr("marked", F.col("last") + 1)
    edited = F.substr("marked", "last", F.lit(1))
    kinds = F.array(
        F.struct(F.lit(False).alias("skips"), F.lit(False).alias("deletes"), F.concat(after, before, edited).alias("key")),
        F.struct(F.lit(True).alias("skips"), (edited != F.substr("marked", F.col("last") - 1, F.lit(1))).alias("deletes"),
                 F.concat(after, before).alias("key")))
    rows = turned.select("word", "near", "last", F.length("marked").alias("end"), F.inline(kinds)).where(
        "not skips or last < end")
    return rows.select("word", "near", "skips", (F.col("deletes") | (F.col("last") == 1)).alias("deletes"),
                       F.when(F.length("key") > LONGEST_KEY, F.sha2("key", 256)).otherwise(F.col("key")).alias("key"))


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near and best (the most frequent near word, ties by text) of every word that has near words."""
    group = Window.partitionBy("key")
    skipping, deleting = F.when(F.col("skips"), F.col("near")), F.when(F.col("skips") & F.col("deletes"), F.col("near"))
    scanned = rotations(words).select(
        "word", "near", "skips", "deletes",
        F.min(skipping).over(group).alias("first"),
        F.lead(skipping).over(group.orderBy(F.desc("skips"), "near")).alias("second"),
        F.count(skipping).over(group).alias("n_skipping"),
        F.min(deleting).over(group).alias("longer"),
        F.count(deleting).over(group).alias("n_longer"),
        F.min(F.when(~F.col("skips"), F.col("near"))).over(group).alias("shorter"))
    shorter = F.when(F.col("deletes"), F.col("shorter"))
    other = F.when(F.col("near") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    found = scanned.select(
        "word",
        F.when(F.col("skips"), F.col("n_skipping") - 1 + shorter.isNotNull().cast("long")).otherwise(
            F.col("n_longer")).alias("found"),
        F.when(F.col("skips"), F.least(other, shorter)).otherwise(F.col("longer")).alias("best"))
    return found.where("found > 0").groupBy("word").agg(F.sum("found").alias("n_near"), F.min("best").alias("best"))


def follow_forms(forms: DataFrame, folder: str) -> DataFrame:
    """word and root of every word in ``forms`` (word, form): the last word reached by following forms.

    Every round doubles the steps that a word has taken. Forms must lead nowhere
    twice; they do here, since each is more frequent than the word before.
    """
    read, turn = forms.sparkSession.read.parquet, 0
    forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{folder}/roots-0")
    while not read(f"{folder}/roots-{turn}").where("moved").isEmpty():
        steps = read(f"{folder}/roots-{turn}").select("word", "root")
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(
            f"{folder}/roots-{turn + 1}")
        turn += 1
    return read(f"{folder}/roots-{turn}").select("word", "root")


def spelling_variants(words: DataFrame, folder: str, min_ratio: int = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word in ``words`` (word, n).

    The form is the most frequent near word, if it is at least ``min_ratio``
    (2 or more) times as frequent as the word. Steps are written under ``folder``.
    """
    read = words.sparkSession.read.parquet
    words.where("word is not null and n is not null").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(
        f"{folder}/words")
    words = read(f"{folder}/words")
    near = words.join(near_words(words), "word", "left")
    best_n = -F.col("best.rank")
    near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                F.when(best_n >= min_ratio * F.col("n"), F.struct(F.col("best.word").alias("form"), best_n.alias("form_n")))
                .alias("found")).select("word", "n", "n_near", "found.*").write.parquet(f"{folder}/forms")
    forms = read(f"{folder}/forms")
    roots = follow_forms(forms.where("form is not null"), folder)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
