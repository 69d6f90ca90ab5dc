"""Exact duplicates, for corpora that grow by batches.

What is already kept is an immutable snapshot: one row per distinct text, and static
filters over their digests, one filter per shard.  An incoming batch is first grouped by
itself.  Its distinct texts then pass the filters; most are new and go no further, and only
the rest meet the snapshot's texts, where the bytes decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm import fuse_filter
from vidpulse.llm.common import stored

KEYS_PER_FILTER = 500_000
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def digests(docs: DataFrame) -> DataFrame:
    """doc_id and text_sha256 of every row that has a doc_id."""
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))


def grouped(rows: DataFrame) -> DataFrame:
    """One row per distinct text: text_sha256, keep_id (the smallest doc_id), group_size."""
    return rows.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"),
                                           F.count("*").alias("group_size"))


def _key() -> Column:
    return F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")


def build_filters(groups: DataFrame, shards: int) -> DataFrame:
    """One filter per shard of the digests: shard, seed, segment, marks."""
    def build(table: pa.Table) -> pa.Table:
        seed, segment, marks = fuse_filter.build(table["key"].to_numpy().astype(np.uint64))
        return pa.table({"shard": pa.array([table["shard"][0].as_py()], pa.int32()),
                         "seed": pa.array([seed], pa.int64()),
                         "segment": pa.array([segment], pa.int64()),
                         "marks": pa.array([marks], pa.binary())})

    keyed = groups.select(F.pmod(F.hash("text_sha256"), F.lit(shards)).alias("shard"), _key().alias("key"))
    return keyed.groupBy("shard").applyInArrow(build, "shard int, seed long, segment long, marks binary")


def screen(groups: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The text_sha256 of those ``groups`` that the filters don't rule out."""
    def pick(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        if not len(theirs) or not len(ours):
            return ours.select(["text_sha256"]).slice(0, 0)
        one = theirs.slice(0, 1).to_pylist()[0]
        may = fuse_filter.contains(ours["key"].to_numpy().astype(np.uint64),
                                   one["seed"], one["segment"], one["marks"])
        return ours.select(["text_sha256"]).filter(pa.array(may))

    keyed = groups.select(F.pmod(F.hash("text_sha256"), F.lit(shards)).alias("shard"),
                          _key().alias("key"), "text_sha256")
    return keyed.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(
        pick, "text_sha256 string")


def same_bytes(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (text_sha256, keep_id, old_id) whose two texts are equal byte by byte."""
    sides = pairs.select("text_sha256", F.explode(F.array("keep_id", "old_id")).alias("doc_id"))
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    # An id can come with several texts; only the one with the pair's digest is compared.
    return (sides.join(texts, "doc_id").where(F.sha2("text", 256) == F.col("text_sha256")).groupBy("text_sha256")
            .agg(F.min("text").alias("a"), F.max("text").alias("b"))
            .where(F.col("a") == F.col("b")).select("text_sha256"))


def find_duplicates(snapshot: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per document of both tables: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical once each run of white space is one space.  Of
    equal texts the smallest doc_id stays.  Null texts count as empty, and empty texts are
    equal to each other.  Rows without doc_id are left out; repeated rows, and rows that share
    a doc_id but not the text, each count and come back; other columns are ignored.  Either table may be empty.
    """
    rows = stored(digests(snapshot).withColumn("incoming", F.lit(False)).unionByName(
        digests(incoming).withColumn("incoming", F.lit(True))), "digests")
    kept = stored(grouped(rows.where(~F.col("incoming"))), "snapshot")
    batch = stored(grouped(rows.where("incoming")), "batch")

    shards = max(kept.count(), batch.count()) // KEYS_PER_FILTER + 1
    maybe = screen(batch, build_filters(kept, shards), shards)
    met = stored(batch.join(maybe, "text_sha256", "left_semi").join(
        kept.select("text_sha256", F.col("keep_id").alias("old_id"),
                    F.col("group_size").alias("old_size")), "text_sha256"), "met")
    known = met.join(same_bytes(met, snapshot.select("doc_id", "text").unionByName(
        incoming.select("doc_id", "text"))), "text_sha256", "left_semi")

    merged = known.select("text_sha256", F.least("keep_id", "old_id").alias("keep_id"),
                          (F.col("group_size") + F.col("old_size")).alias("group_size"))
    alone = kept.unionByName(batch).join(known, "text_sha256", "left_anti")
    groups = merged.unionByName(alone)
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256")


def find_duplicates_within(docs: DataFrame) -> DataFrame:
    """`find_duplicates` of one table: the lower half of the id range is taken as the
    snapshot and the upper half as the batch that comes in."""
    docs = docs.select("doc_id", "text")
    middle = docs.agg(F.floor((F.min("doc_id") + F.max("doc_id")) / 2)).first()[0] or 0
    return find_duplicates(docs.where(F.col("doc_id") <= middle), docs.where(F.col("doc_id") > middle))
