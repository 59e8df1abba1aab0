"""Sharding over fixed virtual slots, so shards of near-equal bytes can be rebalanced by small moves.

Every record hashes into one of a few thousand slots and stays there for ever.
A small versioned table says which shard holds each slot. Balancing looks only
at the bytes per slot and edits that table: slots leave shards that are too
full for those with most room, and all others stay where they are.

Odd input: a null text counts as no bytes; null ids and repeated ids hash by
their text too; rows that are equal in id and text share a slot. An empty table
gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import run_folder
from meterflow.sources.store import read_table

SLOTS = 4096
ROW_OVERHEAD = 8


def with_slots(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and virtual_slot of every record."""
    return records.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def rebalance(slot_bytes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Edit a slot-to-shard map so that the shards' bytes are near equal.

    Slots keep their shard unless it is over the mean or no longer exists.
    From an over-full shard the largest slots that fit into its surplus leave.
    Slots to place go, largest first, to the shard with most room.
    """
    kept, loads, moving = {}, [0] * shards, []
    mean = sum(slot_bytes.values()) / shards
    for slot, size in slot_bytes.items():
        shard = (current or {}).get(slot, -1)
        if 0 <= shard < shards:
            kept[slot] = shard
            loads[shard] += size
        else:
            moving.append(slot)
    for slot in sorted(kept, key=lambda s: (-slot_bytes[s], s)):
        if slot_bytes[slot] and loads[kept[slot]] - slot_bytes[slot] >= mean:
            loads[kept.pop(slot)] -= slot_bytes[slot]
            moving.append(slot)
    room = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(room)
    for slot in sorted(moving, key=lambda s: (-slot_bytes[s], s)):
        load, shard = heapq.heappop(room)
        kept[slot] = shard
        heapq.heappush(room, (load + slot_bytes[slot], shard))
    return kept


def save_slot_map(spark: SparkSession, slot_map: dict[int, int], path: str, version: int) -> None:
    """Append one version of the map; earlier versions stay readable."""
    rows = [(version, slot, shard) for slot, shard in sorted(slot_map.items())]
    spark.createDataFrame(rows, "version int, virtual_slot int, shard int").coalesce(1).write.mode("append").parquet(path)


def read_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The newest version of the map, or the one asked for."""
    saved = spark.read.parquet(path)
    version = version or saved.agg(F.max("version")).first()[0]
    return saved.where(F.col("version") == F.lit(version)).select("virtual_slot", "shard")


def edit_slot_map(spark: SparkSession, slot_bytes: dict[int, int], shards: int, path: str) -> DataFrame:
    """Balance the newest map at ``path`` for the current bytes per slot and save it as the next version.

    Without an earlier map this makes the first one. Slots that hold nothing now
    keep their shard. It assumes one writer at a time.
    """
    saved = read_table(spark, path)
    last = saved.agg(F.max("version")).first()[0] if saved is not None else None
    current = dict(read_slot_map(spark, path, last).collect()) if last else {}
    save_slot_map(spark, rebalance(dict.fromkeys(current, 0) | slot_bytes, shards, current), path, (last or 0) + 1)
    return read_slot_map(spark, path, (last or 0) + 1)


def place_records(spark: SparkSession, slotted: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each record's shard and its position there, counted from 0 without gaps.

    Positions are numbered inside each virtual slot and shifted by the rows of
    the shard's earlier slots, so no task sorts a whole shard.
    """
    rows = slotted.groupBy("virtual_slot").agg(F.count("*").alias("rows")).join(F.broadcast(slot_map), "virtual_slot")
    starts = rows.selectExpr(
        "virtual_slot", "shard",
        "sum(rows) over (partition by shard order by virtual_slot) - rows as first_position")
    return slotted.withColumn("place", F.expr(
        "row_number() over (partition by virtual_slot order by doc_id, text_crc32, size)")).join(
        F.broadcast(starts), "virtual_slot").withColumn(
        "position", F.col("first_position") + F.col("place") - 1).drop("first_position", "place")


def sharded_documents(spark: SparkSession, root: str, shards: int = 24, slot_map: str | None = None) -> DataFrame:
    """Every document's shard of near-equal bytes and its place there.

    ``slot_map`` is the folder of a map that outlives the run: it is edited, so
    that few documents change their shard from one run to the next.
    """
    folder = run_folder(spark, "sharding")
    with_slots(spark.read.parquet(f"{root}/documents.parquet")).write.parquet(f"{folder}/slotted")
    slotted = spark.read.parquet(f"{folder}/slotted")
    # At most SLOTS rows reach the driver, whatever the table's size.
    slot_bytes = {r[0]: r[1] for r in slotted.groupBy("virtual_slot").agg(F.sum("size")).collect()}
    placed = place_records(spark, slotted, edit_slot_map(spark, slot_bytes, shards, slot_map or f"{folder}/slot_map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
