"""Dealing a corpus into shards of near-equal bytes through fixed virtual slots.

Records are hashed into a few thousand slots once and for all. Bytes are summed
per slot, and a small table maps each slot to a shard. Every change of that map is
a new version in a folder, so a reader can tell which version placed its files.
Rebalancing edits the map: it moves as few bytes as it can, and all other slots
stay where they are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import child_names, join_path
from ..sources.sinks import write_parquet

SLOTS = 4096


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) and one for the record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def virtual_slot(doc_id: Column, text: Column, slots: int = SLOTS) -> Column:
    """Slot of a record. The text's hash spreads records that share an id or have none."""
    return F.pmod(F.xxhash64(doc_id, text), F.lit(slots)).cast("int")


def slot_bytes(docs: DataFrame, slots: int = SLOTS) -> dict[int, int]:
    """Bytes of every slot that has records: at most ``slots`` numbers."""
    size = docs.select(virtual_slot(F.col("doc_id"), F.col("text"), slots).alias("slot"), record_bytes(F.col("text")).alias("n"))
    return {r.slot: r.n for r in size.groupBy("slot").agg(F.sum("n").alias("n")).collect()}


def first_map(load: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """A shard for every slot: heaviest slots first, each to the shard with the fewest bytes so far."""
    heap = [(0, s) for s in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-load.get(s, 0), s)):
        total, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (total + load.get(slot, 0), shard))
    return placed


def rebalanced(placed: dict[int, int], load: dict[int, int], shards: int, slack: float = 0.01) -> dict[int, int]:
    """``placed`` edited for new loads or another number of shards.

    Slots of shards that no longer exist move; then full shards give slots to
    the emptiest one until all are within ``slack`` of the mean or no move helps.
    """
    placed = dict(placed)
    total = [0] * shards
    own: list[list[int]] = [[] for _ in range(shards)]
    homeless = []
    for slot, shard in placed.items():
        if shard < shards:
            total[shard] += load.get(slot, 0)
            own[shard].append(slot)
        else:
            homeless.append(slot)

    def move(slot: int, to: int) -> None:
        placed[slot] = to
        total[to] += load.get(slot, 0)
        own[to].append(slot)

    for slot in sorted(homeless, key=lambda s: (-load.get(s, 0), s)):
        move(slot, total.index(min(total)))
    mean = sum(total) / shards
    while max(total) - min(total) > 2 * slack * mean:
        full, low = total.index(max(total)), total.index(min(total))
        fits = [s for s in own[full] if 0 < load.get(s, 0) < total[full] - total[low]]
        if not fits:
            break
        want = min(total[full] - mean, mean - total[low])
        slot = min(fits, key=lambda s: (abs(load[s] - want), s))
        own[full].remove(slot)
        total[full] -= load[slot]
        move(slot, low)
    return placed


def save_map(spark: SparkSession, placed: dict[int, int], folder: str) -> int:
    """Write ``placed`` as the next version under ``folder`` and return its number."""
    version = max(map_versions(spark, folder), default=-1) + 1
    rows = spark.createDataFrame(sorted(placed.items()), "slot int, shard int").coalesce(1)
    write_parquet(rows, join_path(folder, f"version={version}"))
    return version


def map_versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(n.split("=")[1]) for n in child_names(spark, folder) if n.startswith("version="))


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """(slot, shard) of a version, the latest unless one is named."""
    version = map_versions(spark, folder)[-1] if version is None else version
    return spark.read.schema("slot int, shard int").parquet(join_path(folder, f"version={version}"))


def place(docs: DataFrame, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Every record's shard by a slot map: (doc_id, size, text_crc32, virtual_slot, shard, place).

    ``place`` numbers a shard's records from 0 without gaps. Records are numbered
    inside their virtual slot, and each slot starts where the ones before it in
    the shard end, so no shard is ever sorted in one task. Null texts count as
    empty; repeated rows are placed one by one.
    """
    d = docs.select("doc_id", record_bytes(F.col("text")).alias("size"),
                    F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
                    virtual_slot(F.col("doc_id"), F.col("text"), slots).alias("virtual_slot"))
    counts = d.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.withColumnRenamed("slot", "virtual_slot").join(counts, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return d.withColumn("nth", F.row_number().over(inside)).join(F.broadcast(starts), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("nth") - 1).alias("place"))
