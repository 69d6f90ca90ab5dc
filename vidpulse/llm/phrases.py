"""Phrases whose words stand together more often than chance would have it.

Phrases are counted one length at a time.  Frequent words get numbers by falling frequency, so
the pairs of common words lie in a small corner of the table of all pairs.  Pairs are counted
block by block of text: a well-filled tile of that table by direct address, all other pairs by
sorting their coordinates.  Frequent pairs then get numbers of their own, the text is written
in those, and neighbouring numbers are again pairs to count: phrases of one word more.  A
phrase can only be frequent if both of its shorter ends are, so the text thins out quickly.

The counts of all blocks are added up in parts, each with its share of all words or pairs.  A
part sends the numbers it gives back to the blocks they came from, so no list of all words or
phrases is sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.common import stored
from vidpulse.llm.packed import pack, pack_rising, unpack, unpack_rising
from vidpulse.llm.tokens import range_hashes, text_bytes
from vidpulse.llm.words import Words, chunks, gathered

#: Most bytes of text in a block.  The fewer blocks, the less often a word or pair is sent.
BLOCK_BYTES = 8 << 20
#: Counts of all blocks are added up in one part for each so many bytes of text.
PART_BYTES = 32 << 20
#: Words and pairs to a side of a tile, and how many tiles a side can be counted by direct address.
SIDE, TILES = 1024, 64
_BORDER = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\x0b\x0c\r"])
_GAP = _BORDER | np.isin(np.arange(256), [ord(" "), ord("\t")])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
UNKNOWN_LANGUAGE = "und"
NO_LANG = pa.array([None], pa.string())


ENTRIES = "block long, line binary, part int, lang string, entries binary, keys {}, n binary"
MERGED = ("block long, entries binary, ids binary, "
          "id long, lang string, word string, first long, second long, n long")


def _packed(how: Callable[[np.ndarray], bytes], values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each stretch of ``values`` between neighbouring ``bounds``, packed."""
    return pa.array([how(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())


def _rows(block: int, line: bytes, keys: np.ndarray | pa.Array, marks: np.ndarray, n: np.ndarray, parts: int,
          lang: np.ndarray, langs: pa.Array) -> Iterator[pa.RecordBatch]:
    """One row with the line, and its distinct entries in one row for each part and lang."""
    part = (marks >> np.uint64(20)) % np.uint64(parts)
    order = np.lexsort((lang, part))
    new = np.flatnonzero(np.append(True, (np.diff(part[order]) != 0) | (np.diff(lang[order]) != 0)))
    bounds, heads = np.append(new, len(order)), order[new]
    if isinstance(keys, pa.Array):
        # No word contains a space.
        keys = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                                       keys.take(pa.array(order))), " ")
    else:
        keys = _packed(pack_rising, keys[order], bounds)
    rows = {"part": pa.array(part[heads].astype(np.int32)), "lang": langs.take(pa.array(lang[heads])),
            "entries": _packed(pack_rising, order, bounds), "keys": keys, "n": _packed(pack, n[order], bounds)}
    yield pa.RecordBatch.from_arrays(
        [pa.array([block]), pa.array([line], pa.binary()), *(pa.nulls(1, c.type) for c in rows.values())],
        names=["block", "line", *rows])
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(new), block, np.int64)), pa.nulls(len(new), pa.binary()), *rows.values()],
        names=["block", "line", *rows])


def _spread(line: np.ndarray, new: np.ndarray) -> np.ndarray:
    """The line with -1 before each place marked in ``new``."""
    out = np.full(len(line) + new.sum(), -1)
    out[np.arange(len(line)) + np.cumsum(new)] = line
    return out


def pack_words(line: np.ndarray, repeated: int) -> bytes:
    """A block as entry numbers, packed.  Entries from ``repeated`` on must occur once each and in
    rising order, so the line only says where the next of them stands."""
    return pack(np.where(line < repeated, line, -2) + 2)


def unpack_words(packed: bytes) -> np.ndarray:
    line = unpack(packed) - 2
    once = np.flatnonzero(line == -2)
    line[once] = max(line.max() + 1, 0) + np.arange(len(once))
    return line


def blocks_of_words(docs: DataFrame, parts: int) -> DataFrame:
    """The texts in blocks.  Of each block one row has its words as entry numbers (-1 between
    pieces); the others have the words and counts of those entries, dealt to ``parts`` by word."""
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in gathered(source, BLOCK_BYTES // 2):
            for row, texts in chunks(batch.column(1), BLOCK_BYTES):
                data, offsets = text_bytes(texts)
                words = Words(_LOWER[data], offsets, _GAP)
                if not len(words.ids):
                    continue
                langs = batch.column(0).slice(row, len(texts)).dictionary_encode()
                of = np.repeat(langs.indices.to_numpy(), np.diff(words.first))
                both, at, entry, n = np.unique(of.astype(np.int64) << 32 | words.ids, return_index=True,
                                               return_inverse=True, return_counts=True)
                # Common words get small numbers, which pack well; single ones are numbered as they come.
                common = np.lexsort((at, -n))
                number = np.empty_like(common)
                number[common] = np.arange(len(common))
                both, entry, n = both[common], number[entry], n[common]
                borders = np.cumsum(_BORDER[data])[words.starts]
                new = np.append(False, borders[1:] != borders[:-1])
                firsts = words.first[:-1]
                new[firsts[(firsts > 0) & (firsts < len(new))]] = True
                spelled, ends = text_bytes(words.distinct)
                word = both & 0xFFFFFFFF
                line = pack_words(_spread(entry, new), np.count_nonzero(n > 1))
                yield from _rows(block, line, words.distinct.take(pa.array(word)).cast(pa.string()),
                                 range_hashes(spelled, ends[:-1], ends[1:])[word], n, parts, both >> 32,
                                 langs.dictionary)
                block += 1

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)),
                       F.col("text").cast("string")).mapInArrow(batches, ENTRIES.format("string"))


def merged(blocks: DataFrame, parts: int, least: int) -> DataFrame:
    """Adds up the entries of all blocks, part by part, and numbers those that occur at least
    ``least`` times.

    Three kinds of row come out: for a block, which entries have which ids; for an id, what it
    stands for and n; without either, how many words of a lang the part has.  The most frequent
    entry of each part comes first, then the second of each, so ids rise as frequency falls.
    """
    def merge(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        entries = [unpack_rising(e) for e in table["entries"].to_pylist()]
        row = np.repeat(np.arange(len(entries)), [len(e) for e in entries])
        entries, n = np.concatenate(entries), np.concatenate([unpack(c) for c in table["n"].to_pylist()])
        spelled = table["keys"].type == pa.string()
        if spelled:
            langs = table["lang"].chunk(0).dictionary_encode()
            words = pc.split_pattern(table["keys"].chunk(0), " ").flatten().dictionary_encode()
            codes = langs.indices.to_numpy()[row].astype(np.int64) << 32 | words.indices.to_numpy()
        else:
            codes = np.concatenate([unpack_rising(k) for k in table["keys"].to_pylist()])
        code, own = np.unique(codes, return_inverse=True)
        total = np.zeros(len(code), np.int64)
        np.add.at(total, own, n)
        first = np.argsort(-total, kind="stable")[:np.count_nonzero(total >= least)]
        ids = np.full(len(code), -1)
        ids[first] = np.arange(len(first)) * parts + table["part"][0].as_py()
        if len(first) and ids.max() >> 32:
            raise OverflowError("more than 2**32 frequent phrases of one length")
        kept = np.flatnonzero(ids[own] >= 0)
        some, starts = np.unique(row[kept], return_index=True)
        bounds = np.append(starts, len(kept))
        places = {"block": table["block"].take(pa.array(some)), "entries": _packed(pack_rising, entries[kept], bounds),
                  "ids": _packed(pack, ids[own][kept], bounds)}
        high, low = code[first] >> 32, code[first] & 0xFFFFFFFF
        found = {"id": pa.array(ids[first]), "n": pa.array(total[first])}
        out = [places, found]
        if spelled:
            found |= {"lang": langs.dictionary.take(pa.array(high)), "word": words.dictionary.take(pa.array(low))}
            out.append({"lang": langs.dictionary, "n": pa.array(
                np.bincount(code >> 32, total, len(langs.dictionary)).astype(np.int64))})
        else:
            found |= {"first": pa.array(high), "second": pa.array(low)}
        size = lambda t: len(next(iter(t.values())))
        return pa.concat_tables([pa.table([t[f.name].cast(f.type) if f.name in t else pa.nulls(size(t), f.type)
                                           for f in kinds], schema=kinds) for t in out])

    kinds = pa.schema([("block", pa.int64()), ("entries", pa.binary()), ("ids", pa.binary()),
                       ("id", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("first", pa.int64()),
                       ("second", pa.int64()), ("n", pa.int64())])
    return blocks.where("line is null").select("block", "part", "lang", "entries", "keys", "n").groupBy(
        "part").applyInArrow(merge, MERGED)


def count_pairs(first: np.ndarray, second: np.ndarray, side: int = SIDE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs, as sorted codes (first << 32 | second), and how often each occurs."""
    codes, counts = [], []
    rest = np.ones(len(first), bool)
    corner = np.flatnonzero((first < side * TILES) & (second < side * TILES))
    tile = first[corner] // side * TILES + second[corner] // side
    for t in np.flatnonzero(np.bincount(tile, minlength=1) >= side * side // 16):
        own = corner[tile == t]
        rest[own] = False
        found = np.bincount(first[own] % side * side + second[own] % side)
        cell = np.flatnonzero(found)
        codes.append((cell // side + t // TILES * side) << 32 | (cell % side + t % TILES * side))
        counts.append(found[cell])
    code, count = np.unique(first[rest] << 32 | second[rest], return_counts=True)
    codes, counts = np.concatenate([*codes, code]), np.concatenate([*counts, count])
    order = np.argsort(codes)
    return codes[order], counts[order]


def pairs_in(line: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of neighbours that both have an id, as sorted codes; how often each
    occurs; and the line as places in those codes, with -1 between stretches of pairs."""
    both = np.flatnonzero((line[:-1] >= 0) & (line[1:] >= 0))
    first, second = line[both], line[both + 1]
    codes, counts = count_pairs(first, second)
    return codes, counts, _spread(np.searchsorted(codes, first << 32 | second),
                                  np.diff(both, prepend=both[:1]) > 1)


def pack_ids(line: np.ndarray) -> bytes:
    """A block as ids (-1: none), packed without the ids that have no neighbour."""
    pair = (line[:-1] >= 0) & (line[1:] >= 0)
    paired = np.append(pair, False) | np.append(False, pair)
    return pack(np.where(paired, line, -1)[paired | np.append(False, paired[:-1])] + 1)


def unpack_pairs(packed: bytes) -> np.ndarray:
    """The entry numbers of a block packed by `pack_ids`.  Ids take less room than the many pairs
    they form, so the pairs are formed again."""
    return pairs_in(unpack(packed) - 1)[2]


def blocks_of_pairs(blocks: DataFrame, numbers: DataFrame, parts: int,
                    unpack_line: Callable[[bytes], np.ndarray]) -> DataFrame:
    """The same blocks, with each pair of neighbours that both have an id as an entry, whose key
    is first << 32 | second.  ``numbers``: block, entries, ids.  ``unpack_line`` gives the entry
    numbers of a line of ``blocks``; those of the result are for `unpack_pairs`."""
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for block, line, own in zip(*batch.columns):
                line = unpack_line(line.as_py())
                entry, ids = (np.concatenate([how(v) for v in own.values.field(i).to_pylist()])
                              for i, how in enumerate((unpack_rising, unpack)))
                # The last place answers for entry -1, a border.
                number = np.full(max(line.max(), entry.max()) + 2, -1)
                number[entry] = ids
                line = number[line]
                codes, counts, _ = pairs_in(line)
                if not len(codes):
                    continue
                marks = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                yield from _rows(block.as_py(), pack_ids(line), codes, marks, counts, parts,
                                 np.zeros(len(codes), np.int64), NO_LANG)

    own = numbers.groupBy("block").agg(F.collect_list(F.struct("entries", "ids")).alias("numbers"))
    return blocks.where("line is not null").select("block", "line").join(own, "block").mapInArrow(
        batches, ENTRIES.format("binary"))


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, list[DataFrame]]:
    """How many words each lang has, and a table for each length from 1 to ``longest``: id, lang,
    phrase, last (its last word), n, and first and second, the ids of its two shorter ends."""
    parts = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    blocks, tables, totals = stored(blocks_of_words(docs, parts), "words"), [], None
    for size in range(1, longest + 1):
        found = stored(merged(blocks, parts, least), "frequent")
        known = found.where("id is not null")
        if size == 1:
            totals = found.where("id is null and block is null").groupBy("lang").agg(F.sum("n").alias("total"))
            named = known.select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n",
                                 "first", "second")
        else:
            begin = tables[-1].select(F.col("id").alias("first"), "lang", F.col("phrase").alias("begin"))
            end = tables[-1].select(F.col("id").alias("second"), "last")
            named = known.select("id", "first", "second", "n").join(begin, "first").join(end, "second").select(
                "id", "lang", F.concat_ws(" ", "begin", "last").alias("phrase"), "last", "n", "first", "second")
        tables.append(stored(named, "phrases"))
        if size < longest:
            blocks = stored(blocks_of_pairs(blocks, found.where("block is not null").select(
                "block", "entries", "ids"), parts, unpack_words if size == 1 else unpack_pairs), "pairs")
    return totals, tables


def with_weakest_cut(phrases: DataFrame, parts: DataFrame, totals: DataFrame) -> DataFrame:
    """Adds l, r and score of the cut of each phrase into two parts that has the lowest score,
    1000 times how much oftener they stand together than apart chance would have it."""
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    halves = phrases.select("lang", "phrase", "n", cut.alias("cut")).select(
        "*", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.size(words)), " ").alias("right"))
    of = lambda side, n: parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    scored = (halves.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
              .join(totals, "lang")
              .withColumn("over", F.lit(1000).cast("decimal(4,0)") * exact("n") * exact("total"))
              .withColumn("under", exact("l") * exact("r"))
              .withColumn("score", F.expr("over div under")))
    return scored.groupBy("lang", "phrase", "n", "total").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest")).select(
        "lang", "phrase", "n", "total", "weakest.l", "weakest.r", "weakest.score")


def first_of_each(rows: DataFrame, key: str, order: list, most: int, parts: int = 64) -> DataFrame:
    """The first ``most`` rows of each key with their rank from 1.  Each key is first cut down in
    ``parts`` pieces, so that no task sorts a whole key."""
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
    piece = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    few = rows.withColumn("_piece", piece).withColumn("rank", rank(key, "_piece")).where(F.col("rank") <= most)
    return few.drop("_piece").withColumn("rank", rank(key)).where(F.col("rank") <= most)


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, most: int = 2000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each lang's ``most`` strongest phrases.

    Texts are cut into pieces at ASCII punctuation and line ends; A to Z count as lower case.
    A phrase has 2 to ``longest`` words of one piece and occurs at least ``least`` times (a),
    overlaps included.  Its score is the lowest, over all cuts into two parts that occur l and r
    times, of 1000 * a * n / (l * r), rounded down; n counts all words of the lang.  A phrase
    that only ever occurs within a longer one is left out.  Equal scores go by a, then by phrase.
    Null langs count as 'und'; null and empty texts have no words; repeated rows count as
    often as they come; other columns are ignored.  A corpus without frequent phrases gives no rows.
    """
    totals, tables = frequent_phrases(docs, longest, least)
    parts = tables[0].select("lang", "phrase", "n")
    free = None
    for size, table in enumerate(tables[1:], 2):
        parts = parts.unionByName(table.select("lang", "phrase", "n"))
        if size < longest:
            longer = tables[size].select(F.explode(F.array("first", "second")).alias("id"), F.col("n").alias("within"))
            table = table.join(longer.groupBy("id").agg(F.max("within").alias("within")), "id", "left").where(
                F.coalesce("within", F.lit(0)) < F.col("n"))
        table = table.select("lang", "phrase", "n")
        free = table if free is None else free.unionByName(table)
    scored = with_weakest_cut(free, parts, totals).select(
        "lang", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")
    return first_of_each(scored, "lang", [F.col("score").desc(), F.col("a").desc(), "phrase"], most).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
