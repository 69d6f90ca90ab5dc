"""Repeated passages against a dictionary of all windows, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from tests.llm.rows import ODD, documents, words
from vidpulse.llm import passages
from vidpulse.llm.fm_index import FMIndex


def reference(texts: list, window: int) -> dict:
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = {}
    for doc, own in enumerate(split):
        gone = {j for i in range(len(own) - window + 1) if seen[tuple(own[i:i + window])] > 1
                for j in range(i, i + window)}
        out[doc] = (len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode())
    return out


def check(spark, texts: list, window: int, **limits) -> None:
    want = reference(texts, window)
    found = passages.remove_repeats(documents(spark, texts), window, **limits)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == want
    assert sum(w[1] for w in want.values())


def test_shared_passages_of_all_lengths(spark):
    rng = random.Random(1)
    shared = [words(rng, n) for n in (33, 34, 35, 36, 50, 60, 90, 300)]
    texts = list(ODD)
    for i in range(160):
        parts = [words(rng, rng.randint(0, 80)), rng.choice(shared), words(rng, rng.randint(0, 80))]
        texts.append("\n".join(parts if i % 4 else parts[::2]))
    texts += [texts[20], texts[20], texts[21].replace(" ", "  "), "a " * 200, " ".join(["x y z"] * 30)]
    check(spark, texts, 35)


def test_few_different_words(spark):
    rng = random.Random(2)
    check(spark, [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)], 9)


def test_phrases_in_very_many_contexts_are_counted_instead_of_indexed(spark):
    rng = random.Random(4)
    phrase, passage = words(rng, 12), words(rng, 50)
    texts = list(ODD)
    for i in range(120):
        texts.append(" ".join([words(rng, 30), phrase, words(rng, 30), passage, words(rng, i % 40)]))
    texts += [texts[20], texts[21] + " end"]
    for most in (0, 5):
        check(spark, texts, 35, contexts_per_anchor=most)


def test_empty_table(spark):
    assert passages.remove_repeats(documents(spark, ["a"]).limit(0)).collect() == []


def test_index_counts_occurrences():
    rng = np.random.default_rng(3)
    text = np.append(rng.integers(1, 5, 400), 0)
    index, line = FMIndex(text, 6), text.tolist()
    for length in (1, 3, 6):
        for at in range(0, 390, 13):
            low, high = np.array([0]), np.array([index.size])
            for symbol in reversed(line[at:at + length]):
                low, high = index.extend(np.array([symbol]), low, high)
            assert high[0] - low[0] == sum(line[i:i + length] == line[at:at + length] for i in range(len(line)))
