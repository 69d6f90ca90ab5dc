"""Static binary-fuse filters: about nine bits a key, no false negatives, and one false
positive in 256 other keys.  A filter is built once over a fixed set of 64-bit keys."""

from __future__ import annotations

import numpy as np

_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed)
    for factor in _MIX:
        h = (h ^ (h >> np.uint64(33))) * factor
    return h ^ (h >> np.uint64(33))


def _slots(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three slots of each key, in three neighbouring segments."""
    first = ((h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    inner = np.uint64(segment - 1)
    return np.stack([(first + i) * segment + (h >> np.uint64(11 * i) & inner).astype(np.int64)
                     for i in range(3)])


def _marks(h: np.ndarray) -> np.ndarray:
    return (h ^ (h >> np.uint64(29))).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, int, bytes]:
    """(seed, segment length, marks) of a filter over ``keys`` (uint64, repeats allowed)."""
    keys = np.unique(keys)
    segment = 1 << int(np.clip(np.log2(max(len(keys), 4)) / 2 + 2, 2, 11))
    segments = -(-int(1.3 * len(keys) + 8) // segment)
    for seed in range(1, 200):
        h = _mixed(keys, seed)
        slots = _slots(h, segment, segments)
        size = segment * (segments + 2)
        count = np.bincount(slots.ravel(), minlength=size)
        total = np.bincount(slots.ravel(), np.tile(np.arange(len(keys), dtype=float), 3), size)
        total = total.astype(np.int64)
        order, ready = [], np.flatnonzero(count == 1)
        while len(ready):
            # Slots with one key left decide that key; taking it out frees further slots.
            mine, at = np.unique(total[ready], return_index=True)
            order.append((mine, ready[at]))
            gone = slots[:, mine]
            for line in gone:
                np.subtract.at(count, line, 1)
                np.subtract.at(total, line, mine)
            touched = np.unique(gone)
            ready = touched[count[touched] == 1]
        if sum(len(mine) for mine, _ in order) == len(keys):
            marks, own = np.zeros(size, np.uint8), _marks(h)
            for mine, slot in reversed(order):
                a, b, c = slots[:, mine]
                marks[slot] = 0
                marks[slot] = own[mine] ^ marks[a] ^ marks[b] ^ marks[c]
            return seed, segment, marks.tobytes()
    raise RuntimeError("no seed gives a filter for these keys")


def contains(keys: np.ndarray, seed: int, segment: int, marks: bytes) -> np.ndarray:
    """Whether each key may be in the filter."""
    table = np.frombuffer(marks, np.uint8)
    h = _mixed(keys, seed)
    a, b, c = _slots(h, segment, len(table) // segment - 2)
    return _marks(h) == table[a] ^ table[b] ^ table[c]
