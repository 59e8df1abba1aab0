"""Personal data: fixed patterns, plus words that give a protected value away.

Removing an e-mail address is not enough when a name beside it always comes
with that address. The corpus tells how strongly a word reveals a protected
value: of all the places where the word stands, the share that lies next to the
value. When that share leaves at most ``max_doubt_bits`` of uncertainty, and the
pair is seen in enough different surroundings (so copies of one text prove
nothing), the word is a disclosure: it counts as personal data wherever it
stands, also in texts that do not hold the value, since it gives it away there too.

Odd input: a null or empty text has no spans and stays as it is. Repeated rows
each get their own spans. Positions count code points, the end is exclusive.
An empty table gives no rows. Extra columns are kept, except that a column called
``spans`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import run_folder

# One pattern per kind, in the order in which spans with one start are listed.
# Possessive parts and look-behinds only keep the search linear on long runs of
# letters or digits; the matches are those of the plain patterns.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    # A whole run of 14 to 19 digits with at most one space or hyphen between two.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WORD = r"\p{L}[\p{L}\p{N}]+"
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,hit:string>>"


def _matches(text: Column, pattern: Column, kind: str, rank: int) -> Column:
    """Every match as a span; positions add up from the texts between and inside matches."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), piece["hit"].alias("hit"))
        spans = F.when(piece["hit"].isNull(), done["spans"]).otherwise(F.array_append(done["spans"], span))
        return F.struct(end.alias("at"), spans.alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(F.rlike(text, pattern), F.aggregate(pieces, first.cast(f"struct<at:int,spans:{SPANS}>"), add,
                                                   lambda done: done["spans"])).otherwise(F.array().cast(SPANS))


def _valid(span: Column) -> Column:
    """The checks beyond the pattern: parts up to 255, the Luhn sum, 10 to 15 digits."""
    kind, hit = span["kind"], span["hit"]
    digits = F.regexp_replace(hit, "[^0-9]", "")
    part_over_255 = r"(?:^|\.)0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\.|$)"
    return (F.when(kind == "ip", ~hit.rlike(part_over_255))
            .when(kind == "card", F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(10, 15))
            .otherwise(True))


def base_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by start, then by kind as listed."""
    found = F.concat(*(_matches(text, F.lit(pattern), kind, rank)
                       for rank, (kind, pattern) in enumerate(PATTERNS.items())))
    return F.array_sort(F.filter(found, _valid))


def disclosing_terms(found: DataFrame, texts: DataFrame, folder: str, window: int = 60, min_contexts: int = 3,
                     max_doubt_bits: float = 1.0) -> DataFrame:
    """Pairs (hit, term) where the term gives the protected value away.

    ``found`` has text and spans; ``texts`` has every text of the corpus. Terms
    are words of at least four characters within ``window`` characters of the
    value. ``min_contexts`` different surroundings of value and term are needed.
    Candidates are written under ``folder``, so their size is known to the join
    that counts them over the corpus.
    """
    around = F.expr(f"concat_ws(' ', substring(text, greatest(s.start - {window}, 0) + 1, least(s.start, {window})),"
                    f" substring(text, s.end + 1, {window}))")
    (found.select("text", F.explode("spans").alias("s"))
     .select(F.col("s.hit").alias("hit"), around.alias("around"))
     .select("hit", F.xxhash64("around").alias("context"),
             F.explode(F.array_distinct(F.regexp_extract_all("around", F.lit(WORD), F.lit(0)))).alias("term"))
     .where("length(term) >= 4")
     .groupBy("hit", "term", "context").agg(F.count("*").alias("times"))
     .groupBy("hit", "term").agg(F.sum("times").alias("together"), F.count("*").alias("contexts"))
     .where(F.col("contexts") >= min_contexts)
     .write.parquet(f"{folder}/candidates"))
    candidates = found.sparkSession.read.parquet(f"{folder}/candidates")
    totals = (texts.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("term"))
              .groupBy("term").agg(F.count("*").alias("total")))
    doubt = F.log2(F.greatest("total", "together") / F.col("together"))
    return candidates.join(totals, "term").where(doubt <= max_doubt_bits).select("hit", "term")


def find_personal_data(docs: DataFrame, folder: str, **limits) -> DataFrame:
    """``docs`` with a column ``spans``: base spans and disclosing terms of each text.

    The texts that hold base spans, the disclosing terms, and the terms of each
    text are written under ``folder``. ``limits`` are those of ``disclosing_terms``.
    """
    read = docs.sparkSession.read.parquet
    columns = [c for c in docs.columns if c != "spans"]
    others = F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"]).alias("others")
    docs = docs.select("text", others, base_spans(F.col("text")).alias("spans"))
    docs.where("size(spans) > 0").select("text", "spans").write.parquet(f"{folder}/found")
    found = read(f"{folder}/found")
    disclosing_terms(found, docs.select("text"), folder, **limits).select("term").distinct().write.parquet(f"{folder}/terms")
    words = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("term")
    (docs.select(F.xxhash64("text").alias("text_key"), words).join(read(f"{folder}/terms"), "term")
     .groupBy("text_key").agg(F.sort_array(F.collect_set("term")).alias("terms"))
     .write.parquet(f"{folder}/terms_of_texts"))
    docs = docs.withColumn("text_key", F.xxhash64("text")).join(read(f"{folder}/terms_of_texts"), "text_key", "left")
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    more = F.array_sort(F.concat("spans", _matches(F.col("text"), pattern, "term", len(PATTERNS))))
    return docs.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in columns],
                       F.when(F.col("terms").isNull(), F.col("spans")).otherwise(more).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans merge."""

    def cut(done: Column, span: Column) -> Column:
        clear = span["start"] >= done["at"]
        part = F.concat(F.substr(text, done["at"] + 1, span["start"] - done["at"]), F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(clear, F.array_append(done["parts"], part)).otherwise(done["parts"]).alias("parts"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    cleaned = F.aggregate(spans, first.cast("struct<at:int,parts:array<string>>"), cut,
                          lambda done: F.concat(F.array_join(done["parts"], ""), F.substr(text, done["at"] + 1)))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, a digest and the list of the personal data in every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, run_folder(spark, "personal-data"))
    spans = F.col("spans")
    base = F.filter(spans, lambda span: span["kind"] != "term")
    return found.select("doc_id", *(_count(spans, kind).alias(f"n_{kind}") for kind in PATTERNS),
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))
