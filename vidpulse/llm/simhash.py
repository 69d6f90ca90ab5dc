"""Near-duplicate documents by SimHash fingerprints.

A fingerprint of 64 bits sums up a text's word shingles; near copies differ in a few bits.
To find all pairs within ``max_distance`` bits without comparing every pair, fingerprints
are cut into so few segments that one of them differs in at most one bit.  Each segment is
indexed once per bit with that bit deleted, so such a pair meets under an equal key, and
the join then checks the whole distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.common import in_small_batches, stored
from vidpulse.llm.components import components

BITS = 64
SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text: a bit is set if over half of the shingle hashes have it.
    Fewer words than a shingle count as one shingle; no words give zero."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    size = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), _BLOCK):
        hashes = np.array([digest(line[s:e], SEED)
                           for s, e in zip(starts[i:i + _BLOCK], ends[i:i + _BLOCK])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (long) of each document; a null text has no words."""
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                     for t in batch.column(1).cast(pa.binary())]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())],
                                  ["doc_id", "fingerprint"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, "doc_id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def segments(max_distance: int) -> list[range]:
    """The fewest bit ranges of which one differs in at most one bit."""
    n = max_distance // 2 + 1
    return [range(BITS * i // n, BITS * (i + 1) // n) for i in range(n)]


def _mask(bits: range) -> int:
    return _signed(sum(1 << b for b in bits))


def _bits_in(difference: Column, mask: int) -> Column:
    return F.bit_count(difference.bitwiseAND(F.lit(mask)))


def close_pairs(marks: DataFrame, max_distance: int) -> DataFrame:
    """Pairs (a, b) of ``node`` whose ``fingerprint`` differs in 1 to ``max_distance`` bits, each
    pair once.  Fingerprints must be distinct.

    A pair can meet under several keys.  The join keeps it only under the first segment
    that differs in at most one bit, with the differing bit deleted (the lowest, if none
    differs), so no further step has to remove repeats.

    The index has a row per fingerprint and bit, but Spark estimates it by the file it is made
    from and would send it whole to every task.  So the join is told to sort and merge.
    """
    cuts = segments(max_distance)
    keys = [F.struct(F.lit(_signed(1 << b)).alias("bit"),
                     F.col("fingerprint").bitwiseAND(F.lit(_signed(
                         (_mask(cut) & (1 << 64) - 1) & ~(1 << b)))).alias("rest"))
            for cut in cuts for b in cut]
    index = marks.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key")).select(
        "node", "fingerprint", "key.bit", "key.rest")
    left, right = index.alias("l"), index.alias("r")
    difference = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    own = F.lit(_mask(cuts[-1]))
    for cut in reversed(cuts[:-1]):
        own = F.when(_bits_in(difference, _mask(cut)) <= 1, F.lit(_mask(cut))).otherwise(own)
    here = difference.bitwiseAND(own)
    lowest = [_signed(1 << cut[0]) for cut in cuts]
    bit = F.col("l.bit")
    chosen = (here == bit) | ((here == 0) & bit.isin(lowest) & (bit.bitwiseAND(own) != 0))
    return left.join(right.hint("merge"), (bit == F.col("r.bit")) & (F.col("l.rest") == F.col("r.rest"))
                     & (F.col("l.fingerprint") < F.col("r.fingerprint"))
                     & (F.bit_count(difference) <= max_distance) & chosen).select(
        F.col("l.node").alias("a"), F.col("r.node").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every document.

    Documents link when their fingerprints differ in at most ``max_distance`` bits;
    component_id is the smallest doc_id reachable over links.  Equal fingerprints are one
    node of the graph, so copies are never paired.  Empty and null texts have fingerprint
    zero and link like any other.  Repeated rows are returned as often as they came; rows
    without doc_id are left out; other columns are ignored.
    """
    marked = stored(fingerprints(docs.where(F.col("doc_id").isNotNull()), shingle_words), "fingerprints")
    nodes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    linked = components(close_pairs(nodes, max_distance), "a", "b")
    classes = nodes.join(linked, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
