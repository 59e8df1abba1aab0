"""Exact search: every query's highest inner products over all rows, by full accumulation.

Vectors become whole numbers, so scores are exact. Queries and candidates are
cut into blocks, and each pair of blocks is one task: term by term (dimension by
dimension), the non-zero query weights are scattered over the candidates'
posting weights into a dense array of scores. Each task keeps the best rows per
query, and the tasks' lists are merged.

Odd input: vectors that are null or hold null or non-finite components take no
part. Shorter vectors count as zero in the missing dimensions. Ties go to the
smaller id. Rows with a repeated id are all found, but a query never finds its
own id; a repeated query id asks once, with the smallest of its vectors. An
empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows in a block, which bound a task's memory at any table size.
QUERY_ROWS = 4_000
CANDIDATE_ROWS = 16_000
# Queries scored at once: their dense arrays stay in the processor's cache.
SCORED_ROWS = 32


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and the components as floor(scale * x), x in double precision; unusable vectors go."""
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.where(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("weights"))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def best_of_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k highest scores of each query within one block of candidates."""
    rows = rows.sort_values("vec_id", ignore_index=True)
    width = max(map(len, [*queries["weights"], *rows["weights"]]), default=0)
    postings, weights = _matrix(rows["weights"], width).T.copy(), _matrix(queries["weights"], width)
    if width * int(np.abs(postings).max(initial=0)) * int(np.abs(weights).max(initial=0)) < 2**31:
        postings, weights = postings.astype(np.int32), weights.astype(np.int32)
    ids, query_ids, found = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy(), []
    for start in range(0, len(queries), SCORED_ROWS):
        block = weights[start:start + SCORED_ROWS]
        scores = np.zeros((len(block), len(ids)), postings.dtype)
        for term in range(width):
            having = np.flatnonzero(block[:, term])
            scores[having] += block[having, term, None] * postings[term]
        for query_id, row in zip(query_ids[start:start + SCORED_ROWS], scores):
            other = np.flatnonzero(ids != query_id)
            row = row[other]
            if len(row) > k:
                floor = np.partition(row, len(row) - k)[len(row) - k]
                # Everything above the k-th score, then its ties in id order.
                keep = np.concatenate([np.flatnonzero(row > floor), np.flatnonzero(row == floor)])[:k]
                other, row = other[keep], row[keep]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[other], "score": row.astype(np.int64)}))
    return pd.concat(found)


def top_k(queries: DataFrame, rows: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score; both inputs as given by ``whole_vectors``."""
    queries = queries.groupBy("vec_id").agg(F.min("weights").alias("weights"))
    query_blocks = max(-(-queries.count() // QUERY_ROWS), 1)
    row_blocks = max(-(-rows.count() // CANDIDATE_ROWS), 8)

    def one_of(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "weights"), F.lit(blocks)).cast("int")

    def each_of(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = queries.select("*", one_of(query_blocks).alias("query_block"), each_of(row_blocks).alias("row_block"))
    right = rows.select("*", one_of(row_blocks).alias("row_block"), each_of(query_blocks).alias("query_block"))
    keys = ["query_block", "row_block"]

    def score(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        return best_of_block(a, b, k)

    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(score, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str, every: int = 20) -> DataFrame:
    """The 20 highest scores of each vector whose id is divisible by ``every``, against all others."""
    rows = whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return top_k(rows.where(F.col("vec_id") % every == 0), rows)
