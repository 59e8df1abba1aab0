"""From raw documents to token ids: the stages of a training corpus, one after another.

Each stage takes the documents that the one before left, as Parquet, and works
on all of them. All but the last return the columns of the documents.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from meterflow.llm import byte_bpe, jaccard_join, language_id, personal_data, source_mix
from meterflow.session import run_folder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How far a text's best language must stand out: 0 is an even split among all languages, 1 is certain.
MIN_CERTAINTY = 0.13

FIELDS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """Hand further columns of the documents past a stage, whatever their names, and return all in the given order."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        more = [c for c in docs.columns if c not in FIELDS]
        if not more:
            return stage(spark, docs, root)
        packed = docs.select(*FIELDS, F.struct(*[F.col(f"`{c}`") for c in more]).alias("further_columns"))
        return stage(spark, packed, root).select(
            *[F.col(c) if c in FIELDS else F.col(f"further_columns.`{c}`") for c in docs.columns])

    return run_stage


@keeps_columns
def keep_language_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters and those that look like none of the labelled languages."""
    network = language_id.train_on(language_id.training_sample(docs, F.xxhash64("doc_id")))
    found = language_id.identify_languages(docs, network)
    even = 1 / len(network.languages) if network else 0
    certain = F.col("score") >= even + MIN_CERTAINTY * (1 - even)
    return found.where(certain if network else F.rlike("text", F.lit(r"\p{L}"))).select(docs.columns)


@keeps_columns
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, or any if none has an id.

    Ids may be missing or shared by different texts, so rows are numbered and
    saved first. Only the numbers of the rows that go are joined to the texts.
    """
    folder = run_folder(spark, "near-copies")
    docs.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    found = jaccard_join.near_duplicate_texts(rows.select(F.col("row").alias("doc_id"), "text"), f"{folder}/join")
    jaccard_join.in_few_files(found.select(F.col("doc_id").alias("row"), "component_id"), rows).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(F.min(order).alias("first"))
    copies = groups.join(first.select("first.row"), "row", "left_anti").select("row")
    jaccard_join.in_few_files(copies, rows).write.parquet(f"{folder}/copies")
    return rows.join(spark.read.parquet(f"{folder}/copies"), "row", "left_anti").select(docs.columns)


@keeps_columns
def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in every text by the kind of data it was."""
    found = personal_data.find_personal_data(docs, run_folder(spark, "redaction"))
    cleaned = found.withColumn("text", personal_data.redacted(F.col("text"), F.col("spans")))
    changed = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return cleaned.withColumn("n_chars", changed).select(docs.columns)


@keeps_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's documents as often as the mix says; a document taken twice is two rows."""
    row = F.concat_ws(":", "_metadata.file_name", "_metadata.row_index")
    rows = docs.select(row.alias("row"), "source", source_mix.word_count(F.col("text")).alias("size"))
    folder = run_folder(spark, "mix")
    rows.write.parquet(f"{folder}/rows")
    taken = source_mix.sample_sources(spark.read.parquet(f"{folder}/rows"), f"{folder}/sample")
    return docs.select("*", row.alias("row")).join(taken.where("taken > 0").select("row", "taken"), "row").select(
        *docs.columns, F.explode(F.sequence(F.lit(1), "taken")).alias("copy")).drop("copy")


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, with digests to verify them."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks())


STAGES = [
    ("language_id", keep_language_texts),
    ("near_copies", keep_one_of_near_copies),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; returns the last one's result."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
