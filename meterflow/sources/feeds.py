"""Raw CSV feeds: comma-separated, quoted text with one header line per file.

Fields are bound by position with an all-text schema (the header is skipped,
never used for names), and every line gets ``row_pos``, its 1-based position
in the feed: files in path order, lines in file order. Positions drive the
first-line-wins and last-line-wins rules and the import cap.

Positions are assigned without a global sort: each split's line count is
aggregated (one row per file split), running offsets are taken over that small
table, and each line adds its offset within the split. Within one split, the
ids of ``monotonically_increasing_id`` are consecutive in read order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.operators.feeds import capped_feed
from meterflow.sources.schemas import feed_schema


def read_csv_feed(spark: SparkSession, path: str, fields: tuple[str, ...],
                  max_rows: int | None = None) -> DataFrame:
    """``row_pos`` plus the named fields of every line of the feed at ``path``.

    A missing path is an error. With ``max_rows``, only the first lines by
    position are kept (the import cap).
    """
    raw = (
        spark.read.schema(feed_schema(fields))
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    located = raw.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    splits = located.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_seq").alias("_first_seq")
    )
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    positioned = located.join(offsets, ["_file", "_block"]).select(
        (F.col("_offset") + F.col("_seq") - F.col("_first_seq") + 1).alias("row_pos"),
        *fields,
    )
    if max_rows is not None:
        positioned = capped_feed(positioned, max_rows)
    return positioned
