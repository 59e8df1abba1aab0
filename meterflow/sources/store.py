"""Sinks of the Parquet store. Nothing stored is ever deleted or replaced.

* ``append_records``: bulk append with no existence check.
* ``insert_if_absent``: keeps the first row per key (by an ordering column),
  skips keys already stored, and appends the rest. Existing rows are never
  updated, so repeating a load adds nothing. It assumes one writer at a time.

Rebuilt tables go to a new run folder (see ``session.run_folder``), whose path is
then handed to the readers: they see either the old run or the new one, whole.

Rows of a partitioned table are gathered by folder before they are written, so
that a folder gets a few files of good size, however many tasks computed them.
Writes are counted with ``DataFrame.observe`` so no second pass is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing has been stored there."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _write(df: DataFrame, path: str, mode: str, partition_by: Sequence[str] = ()) -> int:
    observation = Observation()
    if partition_by:  # adaptive execution splits large folders again and joins small ones
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(observation.get.get("rows", 0) or 0)


def append_records(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Append every row; returns the number written."""
    return _write(df, path, "append", partition_by)


def first_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """One row per key: the one with the smallest ``order`` value.

    Done as an aggregation (``min_by`` over a struct of the other columns), so
    a key repeated many times collapses map-side instead of being sorted in
    one task.
    """
    others = [c for c in df.columns if c not in key]
    first = F.min_by(F.struct(*others), order).alias("_first")
    return df.groupBy(*key).agg(first).select(*key, *[F.col(f"_first.{c}").alias(c) for c in others])


def insert_if_absent(spark: SparkSession, df: DataFrame, path: str, key: Sequence[str],
                     order: str, partition_by: Sequence[str] = ()) -> int:
    """Append the first row of every key not yet stored at ``path``; returns rows added."""
    fresh = first_per_key(df, key, order).select(*df.columns)
    existing = read_table(spark, path)
    if existing is not None:
        fresh = fresh.join(existing.select(*key), list(key), "left_anti")
    return _write(fresh, path, "append", partition_by)


def restrict_to_partitions(table: DataFrame, touched: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Rows of ``table`` in the partitions listed by ``touched`` (columns ``parts``).

    The touched partitions are few (one per folder), so their names are
    collected into one filter on the folder columns, which prunes folders at
    planning time.
    """
    folder = F.concat_ws("/", *[F.col(p).cast("string") for p in parts])
    return table.where(folder.isin([r[0] for r in touched.select(folder).distinct().collect()]))
