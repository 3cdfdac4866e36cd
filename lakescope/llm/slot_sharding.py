"""Sharding of documents through a fixed number of virtual slots.

A document's slot is a hash of its id and never changes. Only the small
slot-to-shard map does: it is computed from the bytes in each slot, stored
under a version number, and edited when shards are added or data has grown, so
that a rebalance moves few slots instead of dealing out every document anew.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

#: Virtual slots. Fixed for the life of a data set; the shard count must stay well below it.
SLOTS = 4096

MAP_SCHEMA = T.StructType([T.StructField("vslot", T.IntegerType()), T.StructField("shard", T.IntegerType())])


def slot_of(id: str, slots: int = SLOTS):
    """The virtual slot of an id; rows without an id share one."""
    return F.pmod(F.xxhash64(F.col(id)), F.lit(slots)).cast("int")


def slot_sizes(rows: DataFrame) -> DataFrame:
    """Bytes and rows in each slot of a table with columns ``vslot`` and ``size``."""
    return rows.groupBy("vslot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def balance(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None, slots: int = SLOTS) -> dict[int, int]:
    """Edit a slot-to-shard map until the shards' bytes are near equal.

    Slots without a shard below ``shards`` are placed first, largest first,
    each into the lightest shard. Then slots move, or change places, from the
    heaviest to the lightest shard as long as that narrows the gap between
    them. The work depends on the number of slots only.
    """
    found = {s: x for s, x in (current or {}).items() if x < shards}
    held: list[set[int]] = [set() for _ in range(shards)]
    for slot, shard in found.items():
        held[shard].add(slot)
    total = [sum(sizes.get(s, 0) for s in own) for own in held]
    lightest = [(t, i) for i, t in enumerate(total)]
    heapq.heapify(lightest)
    for slot in sorted(set(range(slots)) - found.keys(), key=lambda s: (-sizes.get(s, 0), s)):
        weight, shard = heapq.heappop(lightest)
        held[shard].add(slot)
        total[shard] = weight + sizes.get(slot, 0)
        heapq.heappush(lightest, (total[shard], shard))
    for _ in range(slots):
        high, low = max(range(shards), key=total.__getitem__), min(range(shards), key=total.__getitem__)
        half = (total[high] - total[low]) / 2
        give = sorted((sizes.get(s, 0), s) for s in held[high])
        take = [(0, -1), *sorted((sizes.get(s, 0), s) for s in held[low])]
        best, at = (half, None, None), 0
        for size, slot in give:  # the exchange that comes closest to half the gap
            while at + 1 < len(take) and size - take[at + 1][0] >= half:
                at += 1
            for weight, other in take[at : at + 2]:
                best = min(best, (abs(size - weight - half), slot, other), key=lambda x: x[0])
        if best[1] is None or best[0] >= half:
            break
        _, slot, other = best
        for s, a, b in ((slot, high, low), (other, low, high)):
            if s >= 0:
                held[a].remove(s)
                held[b].add(s)
                total[a] -= sizes.get(s, 0)
                total[b] += sizes.get(s, 0)
    return {slot: shard for shard, own in enumerate(held) for slot in own}


def write_map(spark: SparkSession, folder: str, version: int, shard_map: dict[int, int], note: dict | None = None) -> str:
    """Store a map as ``version=N`` under a folder that all executors can reach; a version is never overwritten."""
    path = f"{folder.rstrip('/')}/version={version}"
    rows = spark.createDataFrame(sorted(shard_map.items()), MAP_SCHEMA).withColumn("note", F.lit(json.dumps(note or {})))
    rows.coalesce(1).write.mode("error").parquet(path)
    return path


def read_map(spark: SparkSession, folder: str, version: int) -> dict[int, int]:
    """The map stored as a version."""
    return {r.vslot: r.shard for r in spark.read.parquet(f"{folder.rstrip('/')}/version={version}").collect()}


def assign_shards(
    docs: DataFrame,
    folder: str,
    shards: int = 16,
    id: str = "doc_id",
    text: str = "text",
    version: int = 1,
    slots: int = SLOTS,
) -> DataFrame:
    """Give every row a shard and a position in it, and store the slot map used.

    The size of a row is its text's UTF-8 bytes (none for null) plus 1. With
    version 1 the map is made from scratch; a later version starts from the one
    before it under ``folder`` and moves only the slots that balance needs.

    Returns ``id``, ``size``, ``text_crc32`` (of the UTF-8 text, null counts as
    empty), ``vslot``, ``shard`` and ``slot``, the row's position in its shard,
    without gaps from 0. Rows that repeat an id fall into one shard, as do rows
    without an id. An empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id).alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        slot_of(id, slots).alias("vslot"),
    )
    sizes = {r.vslot: (r.bytes, r.rows) for r in slot_sizes(rows).collect()}  # at most one row for each slot
    current = read_map(spark, folder, version - 1) if version > 1 else None
    shard_map = balance({s: b for s, (b, _) in sizes.items()}, shards, current, slots)
    write_map(spark, folder, version, shard_map, {"shards": shards, "slots": slots})
    begins, filled = [], [0] * shards
    for slot in range(slots):
        shard = shard_map[slot]
        begins.append((slot, shard, filled[shard]))
        filled[shard] += sizes.get(slot, (0, 0))[1]
    begins = spark.createDataFrame(begins, "vslot int, shard int, begin long")
    within = Window.partitionBy("vslot").orderBy("id", "text_crc32", "size")
    return (
        rows.withColumn("place", F.row_number().over(within))
        .join(F.broadcast(begins), "vslot")
        .select(
            F.col("id").alias(id), "size", "text_crc32", "vslot", "shard", (F.col("begin") + F.col("place") - 1).alias("slot")
        )
    )
