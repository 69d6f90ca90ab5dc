"""Fast exact encoding of Arrow string arrays with a `tokenizers` vocabulary file.

Pre-tokenisation never joins the end of a word to the white space or the punctuation
after it, so a text's ids are the ids of its units (white space plus the word that
follows, or punctuation after a word) put one after another.  Each worker therefore asks the tokenizer only for units it has
not met yet and assembles all texts from those answers with array operations.
Units are told apart by a 64-bit polynomial hash of their bytes.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

WINDOW_BYTES = 4 << 20
MAX_CACHED_UNITS = 3_000_000
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C55
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_PRINTABLE = (_BYTES > 32) & (_BYTES < 127)
_LETTER = (_BYTES | 32 >= 97) & (_BYTES | 32 <= 122) & (_BYTES < 128)
# The apostrophe can join letters to the word before it, as in "it's".
_MARK = _PRINTABLE & ~_LETTER & ~((_BYTES >= 48) & (_BYTES <= 57)) & (_BYTES != 39)
_CONTINUATION = _BYTES >= 128
_TWO_BYTE_LETTER = (_BYTES >= 0xC3) & (_BYTES <= 0xDF)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64, by doubling."""
    out = np.ones(max(n, 1), np.uint64)
    done, step = 1, base
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * np.uint64(step)
        done, step = done + more, step * step & _MASK
    return out


class _Powers:
    """Both power tables, grown to the longest window met so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up, self.down


_TABLES = _Powers()


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range ``data[start:end]``; equal bytes, equal hash."""
    up, down = _TABLES.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    h = (total[ends] - total[starts]) * down[starts]
    h ^= (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h * np.uint64(0xD6E8FEB86659FD93)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and each text's offset; null counts as empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    values = texts.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _settled(data: np.ndarray) -> np.ndarray:
    """Whether white space after each byte would begin a new unit."""
    out = _PRINTABLE[data]
    out[1:] |= _CONTINUATION[data[1:]] & _TWO_BYTE_LETTER[data[:-1]]
    return out


class TextEncoder:
    """Encodes texts without adding special tokens.

    The string of a special token in a text becomes that token's id, as the library does by
    default, or with ``special_strings=False`` is encoded like any other text.
    """

    UNITS_AT_ONCE = 4096

    def __init__(self, path: str, special_strings: bool = True) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = not special_strings
        special = [t for t in self._tokenizer.get_added_tokens_decoder().values() if t.special]
        if any(t.lstrip or t.rstrip or t.single_word or t.normalized for t in special):
            raise ValueError(f"{path}: special tokens that depend on the text around them aren't supported")
        strings = sorted((t.content.encode() for t in special), key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, strings))) if special_strings and strings else None
        vocabulary = self._tokenizer.get_vocab()
        tokens, ids = list(vocabulary), list(vocabulary.values())
        # With a plain byte-level vocabulary each character of a token stands for one byte.
        self._token_bytes = self._ends_word = None
        if self._tokenizer.normalizer is None and isinstance(self._tokenizer.pre_tokenizer, ByteLevel):
            self._token_bytes = np.zeros(max(ids) + 1, np.int64)
            self._token_bytes[ids] = [len(token) for token in tokens]
        elif suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word = np.zeros(max(ids) + 1, bool)
            self._ends_word[ids] = [token.endswith(suffix) for token in tokens]
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._order = np.zeros(0, np.int64)
        self._first = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of each."""
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return (np.fromiter(chain.from_iterable(found), np.uint32),
                np.fromiter(map(len, found), np.int64, len(found)))

    def _last_ids(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray | None:
        """Where the last id of each unit stands among the ids of all units as one text, whose
        bytes end at ``ends``.  None if the vocabulary doesn't tell."""
        if self._token_bytes is not None:
            reached = np.cumsum(self._token_bytes[ids])
            last = np.searchsorted(reached, ends)
            return last if reached[-1] == ends[-1] and (reached[last] == ends).all() else None
        if self._ends_word is not None:
            # A unit has one word at least, so with as many words as units each has one.
            last = np.flatnonzero(self._ends_word[ids])
            return last if len(last) == len(ends) else None
        return None

    def _encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units end to end, and the number of each.

        Units that may follow one another in a text are encoded as one text where its ids
        can be told apart again, which is quicker.
        """
        line = b"".join(units)
        data, ends = np.frombuffer(line, np.uint8), np.cumsum([len(u) for u in units])
        if _settled(data)[ends - 1].all() and _SPACE[data[ends[:-1]]].all():
            ids = self._encode_each([line.decode("utf-8", "replace")])[0]
            last = self._last_ids(ids, ends)
            if last is not None:
                return ids, np.diff(last, prepend=-1)
        return self._encode_each([u.decode("utf-8", "replace") for u in units])

    def _window(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of one window whose units begin at ``starts``, and each unit's number of ids."""
        ends = np.append(starts[1:], len(data))
        distinct, example, which = np.unique(range_hashes(data, starts, ends),
                                             return_index=True, return_inverse=True)
        at = np.searchsorted(self._known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self._known)
        new[inside] = self._known[at[inside]] != distinct[inside]
        if new.any():
            if len(self._known) + int(new.sum()) > MAX_CACHED_UNITS and len(self._known):
                self._forget()
                new[:] = True
            # Plain words come first and odd units, such as the first of a text, last, so that
            # few batches hold units that can't be encoded as one text.
            example, hashes = example[new], distinct[new]
            first, last = starts[example], ends[example] - 1
            joins = _SPACE[data[first]] & _settled(data)[last]
            others = np.cumsum(~(_LETTER | _CONTINUATION)[data])
            turn = np.argsort(np.where(joins, others[last] > others[first], 2), kind="stable")
            raw = data.tobytes()
            self._learn(hashes[turn], [raw[starts[i]:ends[i]] for i in example[turn]])
            at = np.searchsorted(self._known, distinct)
        number = self._order[at][which]
        first, count = self._first[number], self._first[number + 1] - self._first[number]
        ahead = np.cumsum(count) - count
        total = int(count.sum())
        return self._ids[np.repeat(first - ahead, count) + np.arange(total)], count

    def _learn(self, hashes: np.ndarray, units: list[bytes]) -> None:
        step = self.UNITS_AT_ONCE
        found = [self._encode_units(units[i:i + step]) for i in range(0, len(units), step)]
        ids, counts = (np.concatenate(part) for part in zip(*found))
        turn = np.argsort(hashes)
        hashes, number = hashes[turn], turn + len(self._first) - 1
        self._first = np.concatenate([self._first, self._first[-1] + np.cumsum(counts)])
        self._ids = np.concatenate([self._ids, ids])
        at = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, at, hashes)
        self._order = np.insert(self._order, at, number)

    def _cut_out_special(self, data: np.ndarray, offsets: np.ndarray, begins: np.ndarray) -> None:
        """Makes each special token's string a unit of its own in ``begins``."""
        for found in self._special.finditer(data):
            start, end = found.span()
            # Texts lie end to end, so a match may consist of the end of one and the start of another.
            if np.searchsorted(offsets, start, side="right") == np.searchsorted(offsets, end):
                begins[start:end] = False
                begins[[start, end]] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end (uint32), and where each text's ids begin (one more
        entry than texts).  A null text counts as empty."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = _SPACE[data[1:]] & _settled(data)[:-1] | _MARK[data[1:]] & _LETTER[data[:-1]]
        if self._special:
            self._cut_out_special(data, offsets, begins)
        begins[offsets] = True
        starts = np.flatnonzero(begins[:-1])
        ids, counts, i = [], [], 0
        while i < len(starts):
            j = max(i + 1, int(np.searchsorted(starts, starts[i] + WINDOW_BYTES)))
            end = starts[j] if j < len(starts) else len(data)
            got, count = self._window(data[starts[i]:end], starts[i:j] - starts[i])
            ids.append(got)
            counts.append(count)
            i = j
        before = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        return np.concatenate(ids), before[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def encoder(path: str, special_strings: bool = True) -> TextEncoder:
    """The encoder of a vocabulary file, made once in each Python worker."""
    return TextEncoder(path, special_strings)
