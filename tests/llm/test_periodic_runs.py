"""Periodic runs against a direct search for every period, on made-up loops."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa

from tests.llm.rows import ODD, documents
from vidpulse.llm import periodic_runs
from vidpulse.llm.words import Words


def every_run(words: list, shortest: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing the words with themselves at every distance."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                if i - start + q >= max(shortest, 2 * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted(((a, n, q) for (a, n), q in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng: random.Random) -> list[str]:
    words = [f"w{rng.randrange(rng.choice([1, 2, 3, 40]))}" for _ in range(rng.randint(0, 70))]
    if words and rng.random() < 0.5:
        a, p = rng.randrange(len(words)), rng.randint(1, 12)
        for i in range(min(a + p, len(words)), len(words)):
            words[i] = words[i - p]
    return words


def test_runs_match_direct_search():
    rng = random.Random(1)
    for _ in range(400):
        texts = [looping(rng) for _ in range(4)]
        words = Words.of(pa.array([" ".join(t) for t in texts]))
        rows = periodic_runs.runs_of(words.ids, words.first, 12)
        want = [(int(words.first[i]) + a, n, q) for i, t in enumerate(texts) for a, n, q in every_run(t)]
        assert [tuple(r) for r in rows.tolist()] == want


def test_one_word_throughout_and_no_words():
    same = Words.of(pa.array(["x " * 5000, None, ""]))
    assert periodic_runs.runs_of(same.ids, same.first, 12).tolist() == [[0, 5000, 1]]
    none = Words.of(pa.array([None, " "], pa.string()))
    assert periodic_runs.runs_of(none.ids, none.first, 12).shape == (0, 3)


def test_documents_keep_each_loop_once(spark):
    rng = random.Random(2)
    texts = [*ODD, "a b c " * 6 + "end", "a b c " * 6 + "end", *(" \n".join(looping(rng)) for _ in range(40))]
    docs = documents(spark, texts).unionByName(documents(spark, ["again " * 20], first=3))
    rows = periodic_runs.find_runs(docs).collect()
    assert len(rows) == len(texts) + 1
    got = sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["kept_text"]) for r in rows)
    want = []
    for i, text in [*enumerate(texts), (3, "again " * 20)]:
        words = [w.decode() for w in (text or "").encode().split()]
        runs, gone = every_run(words), set()
        for a, n, q in runs:
            gone.update(range(a + q, a + n))
        want.append((i, runs, " ".join(w for j, w in enumerate(words) if j not in gone)))
    assert got == sorted(want)
    assert (len(ODD), [(0, 18, 3)], "a b c end") in got
    assert periodic_runs.find_runs(documents(spark, [])).collect() == []


def test_summary_names_the_longest_run_first_on_ties(spark):
    found = spark.createDataFrame(
        [(1, [(9, 12, 6), (3, 12, 4), (3, 12, 5)], "k"), (2, [], ""), (None, [(0, 13, 2)], "é")],
        "doc_id long, runs array<struct<start:long,length:long,period:long>>, kept_text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [tuple(r) for r in periodic_runs.summed_up(found).collect()] == [
        (1, 3, 3, 12, 4, 3000, digest("9,12,6\n3,12,4\n3,12,5\n"), digest("k")),
        (2, 0, None, None, None, None, digest(""), digest("")),
        (None, 1, 0, 13, 2, 6500, digest("0,13,2\n"), digest("é"))]


def test_joined_words_drop_all_other_white_space():
    words = Words.of(pa.array([" a  b\nc ", None, "d", "  ", "e f"]))
    keep = np.array([True, False, True, False, True, True])
    assert words.joined(keep).to_pylist() == ["a c", "", "", "", "e f"]
