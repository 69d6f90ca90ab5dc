"""Removing passages that occur more than once in a corpus.

A passage of ``window`` words is repeated if its words also start anywhere else.  Comparing
every document with an index of the whole corpus would cost the square of its size, so
texts are first brought together by content: of the short word groups in a window the one
with the smallest hash is its anchor, and equal windows have equal anchors.  Stretches of
text around an anchor that occurs once cannot be repeated and go no further.  The others are
dealt to shards by anchor.  Each shard builds a compressed full-text index of its stretches
and searches every stretch backwards through it, for the first and last window that the
index holds at least twice.

An anchor can stand in any number of different contexts, such as a phrase that most documents
use.  What would overfill a shard is not indexed: its windows are counted by a hash of all
their words, which spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.common import stored
from vidpulse.llm.fm_index import FMIndex
from vidpulse.llm.tokens import range_hashes, text_bytes

ANCHOR_WORDS = 8
STRETCHES_PER_SHARD = 10_000
CONTEXTS_PER_ANCHOR = 10_000
_BLOCK = 1 << 17
_PLACE = np.uint64((1 << 20) - 1)

STRETCH = "anchor long, content long, doc_id long, start long, words int"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretches(text: bytes, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (anchor, content, start, words) of a text whose words are joined by one space.

    Each window belongs to one stretch: neighbouring windows with the same anchor form one,
    from the first word of the first to the last word of the last.
    """
    data = np.frombuffer(text, np.uint8)
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.append(gaps, len(data))
    size = min(ANCHOR_WORDS, window)
    for a in range(0, len(starts) - window + 1, _BLOCK):
        first, last = starts[a:a + _BLOCK + window - 1], ends[a:a + _BLOCK + window - 1]
        part, first, last = data[first[0]:last[-1]], first - first[0], last - first[0]
        groups = range_hashes(part, first[:len(first) - size + 1], last[size - 1:])
        marked = groups & ~_PLACE | np.arange(len(groups), dtype=np.uint64)
        place = (_smallest(marked, window - size + 1) & _PLACE).astype(np.int64)
        begin = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        end = np.append(begin[1:], len(place)) + window - 1
        yield (groups[place[begin]].view(np.int64), range_hashes(part, first[begin], last[end - 1]).view(np.int64),
               begin + a, (end - begin).astype(np.int32))


def find_stretches(docs: DataFrame, window: int) -> DataFrame:
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                line = b" ".join(text.as_py().split()) if text.is_valid else b""
                if line.count(b" ") >= window - 1:
                    for anchor, content, start, words in stretches(line, window):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(anchor), pa.array(content), pa.array(np.full(len(anchor), doc, np.int64)),
                             pa.array(start), pa.array(words)],
                            names=["anchor", "content", "doc_id", "start", "words"])

    def joined(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches(source):
            held.append(batch)
            if len(held) == 2000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held = []
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return docs.mapInArrow(joined, STRETCH)


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, where each word starts and ends, and each text's number of
    words.  Words are joined by one space."""
    data, offsets = text_bytes(texts)
    begins = np.zeros(len(data), bool)
    begins[offsets[:-1]] = True
    begins[1:] |= data[:-1] == 32
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:] - 1, len(data))
    ends[np.searchsorted(starts, offsets[1:]) - 1] = offsets[1:]
    return data, starts, ends, np.diff(np.searchsorted(starts, offsets))


def repeated_spans(texts: pa.Array, copies: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """From which word to which each stretch is repeated (0, 0: nowhere) among all of them.

    A stretch that stands for several equal ones is indexed twice.  All windows of a stretch
    overlap, so the first and the last repeated one bound the span.
    """
    data, starts, ends, sizes = word_places(texts)
    words = np.unique(range_hashes(data, starts, ends), return_inverse=True)[1] + 2

    # Each stretch ends in 1, and the whole in 0; neither is ever searched for.
    line = np.insert(words, np.cumsum(sizes), 1)
    heads = np.cumsum(sizes + 1) - sizes - 1
    again = np.repeat(copies > 1, sizes + 1)
    index = FMIndex(np.concatenate([line, line[again], [0]]), window)

    def held_twice(at: np.ndarray) -> np.ndarray:
        """For the windows that start at ``at`` in ``line``: -1 if they occur twice, else the
        place from which on their words do not."""
        out = np.full(len(at), -1, np.int64)
        live = np.arange(len(at))
        low, high = np.zeros(len(at), np.int64), np.full(len(at), index.size, np.int64)
        for back in range(window - 1, -1, -1):
            low, high = index.extend(line[at[live] + back], low, high)
            lost = high - low < 2
            out[live[lost]] = at[live[lost]] + back
            live, low, high = live[~lost], low[~lost], high[~lost]
            if not len(live):
                break
        return out

    last = heads + sizes - window
    first, live = heads.copy(), np.arange(len(heads))
    while len(live):
        stop = held_twice(first[live])
        live, stop = live[stop >= 0], stop[stop >= 0]
        first[live] = stop + 1
        live = live[first[live] <= last[live]]
    some = first <= last
    final, live = last.copy(), np.flatnonzero(some & (first < last))
    while len(live):
        live = live[held_twice(final[live]) >= 0]
        final[live] -= 1
        live = live[final[live] > first[live]]
    return np.where(some, first - heads, 0), np.where(some, final - heads + window, 0)


def cut_out(docs: DataFrame, kinds: DataFrame) -> DataFrame:
    """anchor, content, copies and words of each of ``kinds``, read from its example document."""
    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for text, own in zip(batch.column(0).cast(pa.binary()), batch.column(1)):
                words, own = text.as_py().split(), own.values
                begin, size = own.field("start").to_pylist(), own.field("words").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [own.field("anchor"), own.field("content"), own.field("copies"),
                     pa.array([b" ".join(words[a:a + n]) for a, n in zip(begin, size)], pa.binary())],
                    names=["anchor", "content", "copies", "words"])

    by_doc = kinds.groupBy("doc_id").agg(F.collect_list(
        F.struct("anchor", "content", "copies", "start", "words")).alias("stretches"))
    return docs.join(by_doc, "doc_id").select("text", "stretches").mapInArrow(
        cut, "anchor long, content long, copies long, words binary")


def search_shards(texts: DataFrame, shards: int, window: int) -> DataFrame:
    """The repeated stretches among ``texts``, by one full-text index per shard of anchors."""
    def search(table: pa.Table) -> pa.Table:
        begin, stop = repeated_spans(table["words"], table["copies"].to_numpy(), window)
        return pa.table({"anchor": table["anchor"], "content": table["content"],
                         "begin": pa.array(begin), "stop": pa.array(stop)}).filter(pa.array(stop > 0))

    return texts.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards))).applyInArrow(
        search, "anchor long, content long, begin long, stop long")


def count_windows(texts: DataFrame, window: int) -> DataFrame:
    """The same, by counting equal windows."""
    def split(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            data, starts, ends, sizes = word_places(batch.column(3))
            each = sizes - window + 1
            own = np.repeat(np.arange(len(each)), each)
            at = np.arange(len(own)) - np.repeat(np.cumsum(each) - each, each)
            first = np.repeat(np.cumsum(sizes) - sizes, each) + at
            marks = range_hashes(data, starts[first], ends[first + window - 1]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(column.take(pa.array(own)) for column in batch.columns[:3]), pa.array(at), pa.array(marks)],
                names=["anchor", "content", "copies", "at", "mark"])

    windows = stored(texts.mapInArrow(
        split, "anchor long, content long, copies long, at long, mark long"), "windows")
    repeated = stored(windows.groupBy("mark").agg(F.sum("copies").alias("n")).where("n > 1").select("mark"),
                      "repeated-windows")
    return windows.join(repeated, "mark").groupBy("anchor", "content").agg(
        F.min("at").alias("begin"), (F.max("at") + window).alias("stop"))


def find_repeats(docs: DataFrame, found: DataFrame, window: int,
                 contexts_per_anchor: int = CONTEXTS_PER_ANCHOR) -> DataFrame:
    """anchor, content, begin and stop (words from the stretch's start) of repeated stretches."""
    kinds = stored(found.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "words")).alias("example")), "kinds")
    anchors = stored(kinds.groupBy("anchor").agg(
        F.sum("copies").alias("n"), F.count("*").alias("contexts")).where("n > 1"), "anchors")
    wanted = stored(kinds.join(anchors, "anchor").select(
        "anchor", "content", "copies", "example.*",
        (F.col("contexts") > contexts_per_anchor).alias("crowded")), "wanted")
    indexed, counted = wanted.where(~F.col("crowded")), wanted.where("crowded")
    shards = indexed.count() // STRETCHES_PER_SHARD + 1
    return search_shards(cut_out(docs, indexed), shards, window).unionByName(
        count_windows(cut_out(docs, counted), window))


def remove_repeats(docs: DataFrame, window: int = 35,
                   contexts_per_anchor: int = CONTEXTS_PER_ANCHOR) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of every document.

    Words are runs of anything but ASCII white space.  A word goes if a window over it is
    repeated in the input, in the same document or another.  kept_text has the other words,
    joined by one space.  A null text has no words; rows without doc_id are left out; doc_id
    must not repeat.  Other columns are ignored.  ``contexts_per_anchor`` bounds the size of a
    shard and changes no result.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = stored(find_stretches(docs, window), "stretches")
    repeats = stored(find_repeats(docs, found, window, contexts_per_anchor), "repeats")
    spans = found.join(repeats, ["anchor", "content"]).select(
        "doc_id", F.struct((F.col("start") + F.col("begin")).alias("a"),
                           (F.col("start") + F.col("stop")).alias("b")).alias("span")).groupBy(
        "doc_id").agg(F.collect_list("span").alias("spans"))

    def drop(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            total, gone, kept = [], [], []
            for text, own in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                words = text.as_py().split() if text.is_valid else []
                total.append(len(words))
                if own.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, own.values.field("a").to_numpy(), 1)
                    np.add.at(edges, own.values.field("b").to_numpy(), -1)
                    keep = np.cumsum(edges[:-1]) == 0
                    words = [words[i] for i in np.flatnonzero(keep)]
                gone.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        drop, "doc_id long, n_words long, n_removed long, kept_text string")
