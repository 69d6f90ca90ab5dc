"""Texts as arrays of words, for work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from vidpulse.llm.tokens import text_bytes

WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def gathered(source: Iterator[pa.RecordBatch], least_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``least_bytes``; only the last one may be smaller."""
    held = []
    for batch in source:
        held.append(batch)
        if sum(b.nbytes for b in held) >= least_bytes:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def chunks(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, pa.Array]]:
    """(first text, texts) with at most ``most_bytes`` together; a longer text comes alone."""
    ends = np.cumsum(text_bytes(texts)[1][1:] - text_bytes(texts)[1][:-1])
    first = 0
    while first < len(texts):
        limit = (ends[first - 1] if first else 0) + most_bytes
        last = max(first + 1, int(np.searchsorted(ends, limit, side="right")))
        yield first, texts.slice(first, last - first)
        first = last


class Words:
    """The words of some texts: runs of bytes that ``gap`` (256 flags) doesn't mark.

    ids: a number for each word, equal for equal words; first: where each text's words start
    in ids, and their total at the end.  A null text has no words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, gap: np.ndarray = WHITE_SPACE) -> None:
        self.data, self.offsets = data, offsets
        self.inside = ~gap[data]
        begins = np.ones(len(data), bool)
        begins[1:] = ~self.inside[:-1]
        begins[offsets[:-1][offsets[:-1] < len(data)]] = True
        begins &= self.inside
        self.starts = np.flatnonzero(begins)
        self.first = np.searchsorted(self.starts, offsets)
        self._of_byte = begins
        packed = data[self.inside]
        places = np.append(np.cumsum(self.inside)[self.starts] - 1, len(packed)).astype(np.int64)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.starts),
                                                 [None, pa.py_buffer(places), pa.py_buffer(packed)])
        coded = words.dictionary_encode()
        self.ids, self.distinct = coded.indices.to_numpy(), coded.dictionary

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        return cls(*text_bytes(texts))

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text's words marked in ``keep``, joined by one space."""
        mask = self.inside.copy()
        mask[mask] = keep[np.cumsum(self._of_byte)[self.inside] - 1]
        kept = np.flatnonzero(keep)
        of = np.searchsorted(self.first, kept, side="right")
        # A word with another one after it in its text also takes the white space behind it.
        more = kept[:-1][of[1:] == of[:-1]]
        stops = np.append(self.starts[1:], len(self.data))
        after = np.flatnonzero(~self.inside)
        gaps = after[np.searchsorted(after, self.starts[more])]
        assert (gaps < stops[more]).all()
        data = self.data.copy()
        data[gaps] = 32
        mask[gaps] = True
        offsets = np.append(0, np.cumsum(mask))[self.offsets].astype(np.int64)
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data[mask])]).cast(pa.large_string())
