"""Shards of nearly equal size through a fixed set of virtual slots.

Each record hashes into one of thousands of slots, which never changes. Which
shard a slot belongs to is looked up in a small versioned map. The map is made
from the bytes in each slot and is edited, not remade, when shards are added
or drift apart, so only the records of the moved slots travel.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import path_exists

SLOTS = 4096


def virtual_slot(id_col: str, text_col: str, slots: int = SLOTS) -> Column:
    """The slot of a record, by its id; by its text where it has no id."""
    key = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).otherwise(F.xxhash64(id_col))
    return F.pmod(key, F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slot: str, size: str, slots: int = SLOTS) -> list[int]:
    """Bytes in each slot: one number per slot, however large the table."""
    found = {r[0]: r[1] for r in records.groupBy(slot).agg(F.sum(size)).collect()}
    return [int(found.get(i) or 0) for i in range(slots)]


def plan_shards(sizes: Sequence[int], shards: int) -> list[int]:
    """A first map: the largest slots first, each to the smallest shard."""
    heap = [(0, 0, s) for s in range(shards)]
    shard_of = [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        used, count, shard = heapq.heappop(heap)
        shard_of[slot] = shard
        heapq.heappush(heap, (used + sizes[slot], count + 1, shard))
    return shard_of


def rebalance(shard_of: Sequence[int], sizes: Sequence[int], shards: int, tolerance: float = 0.02) -> list[int]:
    """An edited map over ``shards`` shards, moving few slots.

    Slots leave the fullest shard for the emptiest one until the two differ by
    no more than ``tolerance`` of the mean, or no move brings them closer. All
    other slots stay where they are.
    """
    edited = list(shard_of)
    held: list[list[tuple[int, int]]] = [[] for _ in range(max(shards, max(edited, default=0) + 1))]
    for slot, shard in enumerate(edited):
        held[shard].append((sizes[slot], slot))
    used = [sum(size for size, _ in h) for h in held]
    for shard in range(shards, len(held)):  # shards that are given up
        for size, slot in sorted(held[shard], reverse=True):
            to = min(range(shards), key=used.__getitem__)
            edited[slot] = to
            held[to].append((size, slot))
            used[to] += size
    while True:
        full, empty = max(range(shards), key=used.__getitem__), min(range(shards), key=used.__getitem__)
        gap = used[full] - used[empty]
        fitting = [x for x in held[full] if 0 < x[0] < gap]
        if not fitting or gap <= tolerance * sum(used) / shards:
            return edited
        size, slot = min(fitting, key=lambda x: (abs(gap - 2 * x[0]), x[1]))
        held[full].remove((size, slot))
        held[empty].append((size, slot))
        edited[slot] = empty
        used[full] -= size
        used[empty] += size


def write_slot_map(spark: SparkSession, folder: str, version: int, shard_of: Sequence[int]) -> None:
    """Store a map as ``version``; an existing version is never overwritten."""
    listed = F.split(F.lit(",".join(map(str, shard_of))), ",")
    table = spark.range(0, len(shard_of), 1, 1).select(F.col("id").cast("int").alias("slot"), F.get(listed, F.col("id").cast("int")).cast("int").alias("shard"))
    table.write.mode("error").parquet(f"{folder}/version={version}")


def read_slot_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema("slot int, shard int").parquet(f"{folder}/version={version}")


def latest_version(spark: SparkSession, folder: str) -> int:
    """The newest version of the map in ``folder``, 0 if there is none."""
    if not path_exists(spark, folder):
        return 0
    return spark.read.schema("slot int, shard int, version int").parquet(folder).agg(F.max("version")).first()[0] or 0


def next_slot_map(spark: SparkSession, folder: str, sizes: Sequence[int], shards: int) -> int:
    """Bring the stored map up to date with the slots' sizes; its version.

    Without a map a first one is planned. Otherwise the newest one is edited,
    and stored as the next version if any slot moved.
    """
    version = latest_version(spark, folder)
    if not version:
        write_slot_map(spark, folder, 1, plan_shards(sizes, shards))
        return 1
    old = [r["shard"] for r in read_slot_map(spark, folder, version).orderBy("slot").collect()]
    if len(old) != len(sizes):
        raise ValueError(f"the stored map has {len(old)} slots, not {len(sizes)}")
    edited = rebalance(old, sizes, shards)
    if edited == old:
        return version
    write_slot_map(spark, folder, version + 1, edited)
    return version + 1


def place_in_shards(records: DataFrame, slot_map: DataFrame, slot: str, order: Sequence[str]) -> DataFrame:
    """Add ``shard`` and ``position`` (0, 1, 2, ... within the shard).

    Records are numbered within their slot, and each slot starts where the
    shard's previous one ends, so no shard is ever sorted in one task.
    """
    counts = records.groupBy(slot).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(counts, slot_map["slot"] == counts[slot]).select(
        slot_map["slot"].alias("_slot"), "shard", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    numbered = records.withColumn("_nth", F.row_number().over(Window.partitionBy(slot).orderBy(*order)))
    placed = numbered.join(F.broadcast(starts), numbered[slot] == starts["_slot"])
    return placed.withColumn("position", F.col("_start") + F.col("_nth") - 1).drop("_slot", "_start", "_nth")


def shard_documents(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", shards: int = 16, slots: int = SLOTS) -> DataFrame:
    """``id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and
    ``position`` of every row, shards having nearly equal sizes in bytes.

    The map is kept below ``folder``. A first call plans it; later ones, with
    a grown table or another number of shards, edit the newest version, so
    that few slots change their shard, and store the next one. A row's
    size is its text in UTF-8 plus 1, so null and empty texts count 1; the
    checksum of a null text is that of an empty one. Repeated rows are kept
    and get positions of their own. Other columns are ignored. Shards of an
    empty table are empty.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        virtual_slot(id_col, text_col, slots).alias("virtual_slot"),
    )
    version = next_slot_map(docs.sparkSession, folder, slot_sizes(rows, "virtual_slot", "size", slots), shards)
    return place_in_shards(rows, read_slot_map(docs.sparkSession, folder, version), "virtual_slot", ["id", "text_crc32", "size"])
