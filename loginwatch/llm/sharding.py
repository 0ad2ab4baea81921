"""Deals documents to shards through a fixed number of virtual slots.

A hash puts each row into one of ``SLOTS`` slots, for good. A small table maps slots to
shards; it is built from the bytes that each slot holds, so that shards get nearly equal
sizes. When shards are added or grow apart, a new version of the table moves a few slots,
and only their rows have to move. Every version stays in its own folder.

The map has a fixed number of rows, whatever the corpus. It is the only thing that the
driver sees.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from loginwatch.session import cut_lineage, new_work_dir
from loginwatch.sources.readers import read_table_or_empty

SLOTS = 8192
RECORD_BYTES = 16
MAP_VERSIONS = StructType([StructField(c, IntegerType(), True) for c in ("slot", "shard", "version")])


def assign_slots(loads: dict[int, int], shards: int, before: list[int] | None = None, slack: float = 0.01) -> list[int]:
    """The shard of every slot.

    Without an earlier map, the largest slots are placed first, each on the emptiest
    shard. With one, slots stay where they are, except those that must move until no shard
    is over its fair share by more than ``slack``, or no move helps.
    """
    size = [loads.get(s, 0) for s in range(SLOTS)]
    if before is None:
        free = [(0, shard) for shard in range(shards)]
        out = [0] * SLOTS
        for slot in sorted(range(SLOTS), key=lambda s: (-size[s], s)):
            held, shard = heapq.heappop(free)
            out[slot] = shard
            heapq.heappush(free, (held + size[slot], shard))
        return out
    out, held = list(before), [0] * shards
    own: list[set[int]] = [set() for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(out):
        if shard < shards:
            held[shard] += size[slot]
            own[shard].add(slot)
        else:
            homeless.append(slot)
    for slot in sorted(homeless, key=lambda s: (-size[s], s)):
        to = min(range(shards), key=lambda s: (held[s], s))
        out[slot], held[to] = to, held[to] + size[slot]
        own[to].add(slot)
    fair = sum(size) / shards
    while True:
        full, low = max(range(shards), key=lambda s: (held[s], -s)), min(range(shards), key=lambda s: (held[s], s))
        gap = held[full] - held[low]
        movable = [s for s in own[full] if 0 < size[s] < gap]
        if held[full] <= fair * (1 + slack) or not movable:
            return out
        # The slot nearest to half the gap evens the two shards out best.
        slot = min(movable, key=lambda s: (abs(2 * size[s] - gap), s))
        own[full].remove(slot)
        own[low].add(slot)
        out[slot] = low
        held[full] -= size[slot]
        held[low] += size[slot]


def store_slot_map(spark: SparkSession, shard_of: list[int], path: str, version: int) -> DataFrame:
    """Writes one version of the map (``slot``, ``shard``) and reads it back.

    A version has one file, so it is there or not. What a stopped write left is replaced.
    """
    listed = F.split(F.lit(",".join(map(str, shard_of))), ",")
    table = spark.range(SLOTS).select(F.col("id").cast("int").alias("slot"), F.element_at(listed, F.col("id").cast("int") + 1).cast("int").alias("shard"))
    folder = f"{path}/version={version}"
    table.coalesce(1).write.mode("overwrite").parquet(folder)
    return spark.read.schema("slot int, shard int").parquet(folder)


def next_slot_map(spark: SparkSession, loads: dict[int, int], shards: int, path: str) -> DataFrame:
    """Edits the latest map under ``path`` to fit ``loads`` and ``shards``, and stores the result
    as the next version. Without a stored map, version 1 is a new one."""
    versions = read_table_or_empty(spark, path, MAP_VERSIONS)
    latest = versions.agg(F.max("version")).first()[0]
    before = None
    if latest is not None:
        before = [r["shard"] for r in versions.where(F.col("version") == latest).orderBy("slot").collect()]
    return store_slot_map(spark, assign_slots(loads, shards, before), path, (latest or 0) + 1)


def slotted(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and virtual ``slot`` of each row of ``docs``.

    The slot depends on id and text, so rows without an id spread over all slots. A null
    text has no bytes. Other columns are ignored.
    """
    crc = F.crc32(F.coalesce("text", F.lit("")))
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("bigint").alias("size"), crc.alias("text_crc32"),
    ).withColumn("slot", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(SLOTS)).cast("int"))


def deal_to_shards(docs: DataFrame, shards: int, map_path: str) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``place`` (the row's number
    within its shard, from 0 without gaps) for each row of ``docs``.

    Edits the latest slot map under ``map_path``, if there is one, and stores the next version.
    Repeated rows share a slot and take one place each.
    """
    spark = docs.sparkSession
    rows = cut_lineage(slotted(docs))
    loads = cut_lineage(rows.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")))
    held = {r["slot"]: r["bytes"] for r in loads.select("slot", "bytes").collect()}
    mapped = next_slot_map(spark, held, shards, map_path).join(loads, "slot")
    first = F.sum("n").over(W.partitionBy("shard").orderBy("slot")) - F.col("n")
    # At most SLOTS rows, so every executor can hold them.
    known = F.broadcast(mapped.select("slot", "shard", first.alias("first")))
    number = F.row_number().over(W.partitionBy("slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return rows.withColumn("number", number).join(known, "slot").select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number")).alias("place"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The ``documents`` table in 40 shards of nearly equal bytes."""
    dealt = deal_to_shards(spark.read.parquet(f"{tables}/documents.parquet"), 40, new_work_dir(spark, "slot_map"))
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
