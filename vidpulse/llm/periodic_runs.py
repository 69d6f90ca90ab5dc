"""Stretches of a text that repeat with a fixed period, such as a looping generator's output.

A run is a stretch of words with smallest period q, at least two periods long, that neither
neighbouring word extends.  Its first word and the word q later start two copies of the same
words, which differ in the word before and in the word after: a maximal pair.  Conversely a
maximal pair whose copies touch or overlap is a run as it stands.  So runs are read off the
tree of common prefixes:

1. a text without six repeated words that follow different words has no run of 12 or more;
2. the suffixes of the other texts are sorted, and neighbours compared;
3. intervals of suffixes with a common prefix are merged from the longest prefix to the
   shortest.  Each keeps its places in text order with the word to their left.  Where two
   intervals merge, the nearest places across them with different left words are maximal
   pairs; of a run, both starts are always nearest to each other.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.words import Words, chunks

CHUNK_BYTES = 4 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_ODD = np.uint64(0x9E3779B97F4A7C15)


def may_have_runs(ids: np.ndarray, text: np.ndarray, left: np.ndarray, size: int) -> np.ndarray:
    """The texts in which ``size`` words occur twice after different words.  Few others come along."""
    if len(ids) < size:
        return np.zeros(0, np.int64)
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * _ODD
    mixed ^= mixed >> np.uint64(29)
    groups = len(ids) - size + 1
    marks = text[:groups].astype(np.uint64)
    for i in range(size):
        marks = (marks * _ODD) ^ (marks >> np.uint64(31))
        marks += mixed[i:i + groups]
    whole = np.flatnonzero(text[:groups] == text[size - 1:])
    marks = marks[whole]
    order = np.argsort(marks)
    a, b = whole[order[:-1]], whole[order[1:]]
    again = (marks[order[:-1]] == marks[order[1:]]) & (text[a] == text[b]) & (left[a] != left[b])
    return np.unique(text[a[again]])


def sorted_suffixes(ids: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of all texts, text by text in the order of their words, and how many words
    each has in common with the one before it."""
    n = len(ids)
    ends = np.append(np.flatnonzero(np.diff(text)) + 1, n)[text - text[0]] if n else np.zeros(0, np.int64)
    keys = text.astype(np.int64) << 32 | ids.astype(np.int64)
    order = np.argsort(keys, kind="stable")
    new = np.append(True, np.diff(keys[order]) != 0)
    # A suffix's rank is the place of the first one with an equal start; 0 is an ended text.
    rank = np.empty(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(1, n + 1), 0))
    levels, size = [(1, rank)], 1
    while True:
        single = new & np.append(new[1:], True)
        open_ = np.flatnonzero(~single)
        if not len(open_):
            break
        at = order[open_]
        after = at + size
        second = np.where(after < ends[at], rank[np.minimum(after, n - 1)], 0).astype(np.int64)
        pair = rank[at].astype(np.int64) << 32 | second
        sort = np.argsort(pair, kind="stable")
        order[open_] = at[sort]
        new[open_] = np.append(True, np.diff(pair[sort]) != 0)
        rank = rank.copy()
        rank[order[open_]] = np.maximum.accumulate(np.where(new, np.arange(1, n + 1), 0))[open_]
        size *= 2
        levels.append((size, rank))
    a, b = order[:-1], order[1:]
    common = np.zeros(max(n - 1, 0), np.int64)
    for size, rank in reversed(levels):
        x, y = a + common, b + common
        live = np.flatnonzero((x < ends[a]) & (y < ends[b]))
        common[live[rank[x[live]] == rank[y[live]]]] += size
    return order, np.append(0, common)[:n]


def touching_pairs(places: list[int], common: list[int], left: list[int],
                   shortest: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of maximal pairs that touch or overlap, among suffixes in order."""
    intervals, depths = [[places[0]]], []
    for place, depth in zip([*places[1:], -1], [*common[1:], -1]):
        while depths and depths[-1] >= depth:
            shared, few = depths.pop(), intervals.pop()
            many = intervals.pop()
            if len(few) > len(many):
                few, many = many, few
            for x in few:
                i = bisect_left(many, x)
                for y in many[max(i - 1, 0):i + 1]:
                    gap = abs(x - y)
                    if gap <= shared and gap + shared >= shortest and left[x] != left[y]:
                        yield min(x, y), gap + shared, gap
            if len(few) * 8 < len(many):
                for x in few:
                    insort(many, x)
            else:
                many = sorted(many + few)
            intervals.append(many)
        intervals.append([place])
        depths.append(depth)


def runs_of(ids: np.ndarray, first: np.ndarray, shortest: int) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least ``shortest`` words in the texts whose
    words start at ``first``; start counts from the first word of all."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    left = np.append(-1, ids[:-1])[:len(ids)].astype(np.int64)
    left[first[:-1][first[:-1] < len(ids)]] = -1
    # With period q, at least max(q, shortest - q) words come again.
    least = -(-shortest // 2)
    some = np.isin(text, may_have_runs(ids, text, left, least))
    at = np.flatnonzero(some)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    order, common = sorted_suffixes(ids[at], np.unique(text[at], return_inverse=True)[1])
    order = at[order]
    bounds = np.append(np.flatnonzero(common < least), len(order))
    own = left[order]
    changes = np.append(0, np.cumsum(own[1:] != own[:-1]))
    mixed = changes[bounds[1:] - 1] != changes[bounds[:-1]]
    found, left = [], left.tolist() if mixed.any() else []
    for a, b in zip(bounds[:-1][mixed].tolist(), bounds[1:][mixed].tolist()):
        found.extend(touching_pairs(order[a:b].tolist(), common[a:b].tolist(), left, shortest))
    if not found:
        return np.zeros((0, 3), np.int64)
    # The same stretch can come with multiples of its period.
    rows = np.unique(np.array(found, np.int64), axis=0)
    same = np.append(False, (rows[1:, :2] == rows[:-1, :2]).all(axis=1))
    rows = rows[~same]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def find_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """doc_id, runs and kept_text of every document.

    runs: (start, length, period) of each run of at least ``shortest`` words, by start, then
    period; words are runs of anything but ASCII white space, numbered from 0.  kept_text
    has the words, joined by one space, that no run contains after its first period, so a
    loop is left once.  A null or empty text has no runs and an empty kept_text.  Rows come
    back as often as they came, whatever their doc_id; other columns are ignored.
    """
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for at, texts in chunks(batch.column(1), CHUNK_BYTES):
                words = Words.of(texts)
                rows = runs_of(words.ids, words.first, shortest)
                edges = np.zeros(len(words.ids) + 1, np.int64)
                np.add.at(edges, rows[:, 0] + rows[:, 2], 1)
                np.add.at(edges, rows[:, 0] + rows[:, 1], -1)
                of = np.searchsorted(words.first, rows[:, 0], side="right") - 1
                runs = pa.StructArray.from_arrays(
                    [rows[:, 0] - words.first[of], rows[:, 1], rows[:, 2]], fields=list(RUN))
                sizes = np.append(0, np.cumsum(np.bincount(of, minlength=len(texts)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(sizes, runs),
                     words.joined(np.cumsum(edges[:-1]) == 0).cast(pa.string())],
                    names=["doc_id", "runs", "kept_text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, "doc_id long, runs array<struct<start:long,length:long,period:long>>, kept_text string")


def summed_up(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (ties: the first, then the shortest
    period; null without runs), and digests of all runs and of the kept text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -longest["start"], longest["length"], -longest["period"]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept_text", 256).alias("collapsed_sha256"))
