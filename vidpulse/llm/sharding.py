"""Sharding documents by size without splitting groups of equal texts.

Groups enter shards of fixed capacity by best fit, largest first.  Only groups of notable
size are handled one by one; the many small ones are first bundled by hash, so the planner
sees a bounded number of items however large the corpus is.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.common import stored, with_rank

BUNDLES = 8192


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Each item's shard, for items in falling order of size.

    An item enters the shard with the least room that still holds it, found in a sorted
    list of rooms; an item larger than ``capacity`` gets a shard of its own.
    """
    rooms: list[tuple[int, int]] = []
    out, opened = [], 0
    for size in sizes:
        at = bisect_left(rooms, (size,))
        room, shard = rooms.pop(at) if at < len(rooms) else (capacity, opened)
        opened += shard == opened
        if room > size:
            insort(rooms, (room - size, shard))
        out.append(shard)
    return out


def even_best_fit(sizes: list[int], shards: int) -> list[int]:
    """`best_fit` with the smallest capacity that needs at most ``shards`` shards.

    Items above an even share take a shard each, and the others share what is left.
    """
    alone, rest = 0, sum(sizes)
    while alone < min(shards - 1, len(sizes)) and sizes[alone] * (shards - alone) >= rest:
        rest -= sizes[alone]
        alone += 1
    left = shards - alone
    low, high = -(-rest // left), max(rest, 1)
    best = best_fit(sizes[alone:], high)
    while low < high:
        middle = (low + high) // 2
        found = best_fit(sizes[alone:], middle)
        if max(found, default=0) < left:
            best, high = found, middle
        else:
            low = middle + 1
    return [*range(alone), *(alone + s for s in best)]


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document.

    Size is the text's UTF-8 bytes plus 1.  Equal texts share a shard, and shard sizes are as
    near to equal as that allows.  Slots run from 0 without gaps.  A null text counts as
    empty; rows without doc_id are left out; doc_id must not repeat.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.md5(text).alias("group")), "sizes")
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("bytes")), "groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    # Fewer than BUNDLES groups can hold a BUNDLES-th of all bytes each.
    large = F.col("bytes") * BUNDLES > total
    bundle = F.pmod(F.xxhash64("group"), F.lit(BUNDLES)).cast("string")
    items = groups.select(F.when(large, F.col("group")).otherwise(bundle).alias("item"), "bytes").groupBy(
        "item").agg(F.sum("bytes").alias("bytes")).orderBy(F.desc("bytes"), "item").collect()
    plan = list(zip([r["item"] for r in items], even_best_fit([r["bytes"] for r in items], shards)))
    placed = docs.sparkSession.createDataFrame(plan, "item string, shard int")
    of_group = groups.select("group", F.when(large, F.col("group")).otherwise(bundle).alias("item")).join(
        F.broadcast(placed), "item").select("group", "shard")
    dealt = stored(rows.join(of_group, "group").drop("group"), "shards")
    return with_rank(dealt, ["shard"], ["doc_id"], "slot", parts=1024).select(
        "doc_id", "size", "text_crc32", "shard", "slot")
