"""Sharding into contiguous runs of groups, with the smallest possible largest shard.

Equal texts form a group that no cut divides. Groups stand in the order of
their text hashes; groups whose hashes start with the same bits are cut
together, which bounds the list of sizes that the cuts are computed from,
whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.tables import save

# Sizes are summed over 2**GROUP_BITS ranges of text hashes.
GROUP_BITS = 14
# The rows of one range are numbered in so many parts, as one text may have
# a large share of all copies.
PARTS = 64
ROW_BYTES = 8


def _greedy_starts(sizes: Sequence[int], capacity: int) -> list[int]:
    """Where runs start if each takes sizes for as long as they fit."""
    starts, load = [0], 0
    for i, size in enumerate(sizes):
        if load + size > capacity and load:
            starts.append(i)
            load = 0
        load += size
    return starts


def smallest_capacity(sizes: Sequence[int], shards: int) -> int:
    """The least capacity that ``shards`` contiguous runs of sizes can keep to."""
    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(_greedy_starts(sizes, middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    return high


def shard_starts(sizes: Sequence[int], shards: int) -> list[int]:
    """The first position of each shard, at most ``shards`` of them.

    No shard exceeds the smallest feasible capacity. Within it, shards end
    where they come nearest to an even share of what is left, so that the last
    ones are not left with less.
    """
    capacity = smallest_capacity(sizes, shards)
    # latest[k]: the first position from which k shards can hold all that follows.
    latest = [len(sizes), *(len(sizes) - start for start in _greedy_starts(sizes[::-1], capacity)[1:]), 0]
    starts, load, rest = [0], 0, sum(sizes)
    for i, size in enumerate(sizes):
        left = shards - len(starts)
        full = load + size > capacity or load + size / 2 > rest / (left + 1)
        if load and left and full and (left >= len(latest) or i >= latest[left]):
            starts.append(i)
            rest, load = rest - load, 0
        load += size
    return starts


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard of every document.

    A document's size is its text's UTF-8 bytes (null: none) plus 8. Equal
    texts, null and empty among them, share a shard, so a text whose copies
    exceed an even share makes its shard larger. Slots count each shard's rows
    from 0. ``grown_shard`` is null, as cuts move when shards are added.
    """
    text = F.coalesce("text", F.lit(""))
    rows = save(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftright(F.xxhash64(text), 64 - GROUP_BITS).alias("group"),
            F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"),
        ),
        "shard-rows",
    )
    parts = save(rows.groupBy("group", "part").agg(F.count("*").alias("n"), F.sum("size").alias("size")), "shard-parts")
    groups = parts.groupBy("group").agg(F.sum("size").alias("size")).orderBy("group").collect()  # 2**GROUP_BITS at most
    firsts = [groups[i].group for i in shard_starts([g["size"] for g in groups], shards)] if groups else []
    shard = F.lit(0)
    for first in firsts[1:]:
        shard += (F.col("group") >= first).cast("int")
    before = Window.partitionBy("shard").orderBy("group", "part")
    offsets = parts.select("group", "part", "n", shard.alias("shard"))
    offsets = offsets.select("group", "part", "shard", (F.sum("n").over(before) - F.col("n")).alias("offset"))
    place = F.row_number().over(Window.partitionBy("group", "part").orderBy("doc_id", "size", "text_crc32")) - 1
    return rows.join(offsets, ["group", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("offset") + place).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
