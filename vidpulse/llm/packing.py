"""Packing documents into training sequences of fixed length by best fit.

The packing is planned on how many pieces there are of each length, never on the pieces
themselves: at most one count per length reaches the planner.  The pieces then take the
planned places by joining on their rank within their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.common import in_small_batches, stored, with_rank
from vidpulse.llm.tokens import encoder

END_ID = 2


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = END_ID) -> DataFrame:
    """Each document's token ids and an end id, cut into pieces of at most ``capacity``.

    Columns doc_id, piece (from 0), start, length, ids (little-endian unsigned 32-bit
    binary).  Only longer documents are cut; their first piece is the shorter one.  An
    empty or null text is the end id alone.
    """
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        for whole in source:
            for at in range(0, len(whole), 512):
                batch = whole.slice(at, 512)
                ids, offsets = coder.encode(batch.column(1))
                rows = []
                for doc, a, b in zip(batch.column(0).to_pylist(), offsets[:-1], offsets[1:]):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    end = (len(own) - 1) % capacity + 1
                    start = piece = 0
                    while start < len(own):
                        rows.append((doc, piece, start, end - start, own[start:end].tobytes()))
                        start, end, piece = end, end + capacity, piece + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, "doc_id long, piece int, start long, length long, ids binary")


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest pieces first, on counts.

    Returns runs (length, first rank, pieces, first sequence, offset): so many pieces of a
    length, from that rank on, go to as many sequences in a row, all at one offset.
    Sequences in the same state are handled together, so the work and the plan depend on
    the number of lengths, not on the number of pieces.
    """
    runs = []
    room: list[tuple[int, int, int]] = []  # (free, first sequence, sequences), sorted
    opened = 0
    for length in sorted((n for n, k in counts.items() if k), reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(room, (length,))
            if at == len(room):
                # open as many as are needed if each takes all it can of this length
                new = -(-left // max(1, capacity // length))
                insort(room, (capacity, opened, new))
                opened += new
                continue
            free, first, n = room.pop(at)
            take = min(n, left)
            if take < n:
                insort(room, (free, first + take, n - take))
            insort(room, (free - length, first, take))
            runs.append((length, rank, take, first, capacity - free))
            rank, left = rank + take, left - take
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds sequence_id and offset to ``pieces``, which have doc_id, piece and length.

    ``pieces`` is read several times, so pass a stored table.  All lengths must lie between 1
    and ``capacity``.  A length that most pieces share is ranked in many tasks.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_best_fit(counts, capacity),
                                 "length long, first_rank long, n long, first_sequence long, offset long")
    ranked = with_rank(pieces, ["length"], ["doc_id", "piece"], "rank", parts=64)
    ahead = F.col("rank") - F.col("first_rank")
    # The plan has a few runs per length, whatever the size of the corpus.
    return (ranked.join(F.broadcast(plan), "length").where((ahead >= 0) & (ahead < F.col("n")))
            .withColumn("sequence_id", F.col("first_sequence") + ahead)
            .drop("rank", "first_rank", "n", "first_sequence"))


def packed_digests(docs: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """Where each piece of each document lies, with a CRC-32 of its ids instead of the ids.

    Rows without doc_id are left out; repeated rows of one document must not occur, as
    doc_id and piece identify a piece.
    """
    pieces = token_pieces(docs.where(F.col("doc_id").isNotNull()), tokenizer, capacity)
    slim = stored(pieces.select("doc_id", "piece", "start", "length",
                                F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack(slim, capacity).select("doc_id", "piece", "start", "length", "ids_crc32",
                                       "sequence_id", "offset")
