"""Token ids as ORC files.

ORC keeps integer lists run-length encoded in stripes with row indexes.  Files hold
ascending, disjoint ranges of doc_id and a Bloom filter on it, so readers split the files by
stripe and skip those without the documents they look for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vidpulse.llm.tokens import encoder

END_ID = 2
SCHEMA = "doc_id long, file int, start_in_file long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                      stripe_bytes: int = 64 << 20) -> None:
    """Encodes every whole text, adds the end id, and writes ``path`` in doc_id order.

    A null or empty text is the end id alone; rows without doc_id are left out.
    """
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, before, file = encoder(tokenizer), 0, TaskContext.get().partitionId()
        for whole in source:
            for at in range(0, len(whole), 512):
                batch = whole.slice(at, 512)
                ids, offsets = coder.encode(batch.column(1))
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(np.full(len(batch), file, np.int32)),
                    pa.array(before + offsets[:-1]),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                             pa.array(ids.astype(np.int32)))],
                    names=["doc_id", "file", "start_in_file", "ids"])
                before += int(offsets[-1])

    # Texts are smaller than their ids, so they are put in order before encoding.
    (docs.where(F.col("doc_id").isNotNull())
     .select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(batches, SCHEMA)
     .write.option("compression", "zstd")
     .option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.row.index.stride", "1000").option("orc.stripe.size", str(stripe_bytes))
     .orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows: doc_id, file, start_in_file and ids.  Filters on doc_id reach the files."""
    return spark.read.schema(SCHEMA).orc(path)


def token_digests(tokens: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            lists = batch.column(3)
            offsets = lists.offsets.to_numpy()
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(offsets).astype(np.int64)),
                 pa.array(crc, pa.int64())],
                names=["doc_id", "file", "start_in_file", "n_tokens", "ids_crc32"])

    found = tokens.mapInArrow(
        batches, "doc_id long, file int, start_in_file long, n_tokens long, ids_crc32 long")
    sizes = tokens.groupBy("file").agg(F.sum(F.size("ids")).alias("n"))
    # One row per file, so a single window over all of them stays small.
    ahead = sizes.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("ahead"))
    return found.join(ahead, "file").select(
        "doc_id", (F.col("ahead") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")
