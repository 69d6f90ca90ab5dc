"""Phrase mining against counting every phrase in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tests.llm.rows import ODD
from vidpulse.llm import phrases

ROWS = "text string, lang string, n long, phrase string, id long"


def counted(rows: list, longest: int, least: int, most: int) -> list[tuple]:
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                count[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, of in count.items():
        frequent = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        covered = {q[i:i + k] for q, b in frequent.items() for k in range(2, len(q))
                   for i in range(len(q) - k + 1) if b >= frequent[q[i:i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((1000 * a * total[lang] // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def test_collocations_match_counting(spark):
    rng = random.Random(1)
    vocabulary = ["a", "A", "bb", "c\x0bc", "dé", "é", "e.f", "g", "h"]
    texts = [(" ".join(rng.choices(vocabulary, range(9, 0, -1), k=rng.randint(0, 60))), rng.choice(["en", "de", None]))
             for _ in range(150)]
    rows = [*texts, *texts[:20], *((t, "en") for t in ODD), ("one two three four five six. " * 12, "und")]
    docs = spark.createDataFrame([(*r, 7, "x", None) for r in rows], ROWS)
    got = phrases.collocations(docs, longest=5, least=8, most=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = counted(rows, 5, 8, 40)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert len(want) > 100 and any(r[2] == "two three four five six" for r in want)


def test_a_corpus_without_frequent_phrases(spark):
    for texts in ([], ODD):
        docs = spark.createDataFrame([(t, "en", 1, "x", 1) for t in texts], ROWS)
        assert phrases.collocations(docs, least=50).collect() == []


def test_pairs_are_counted_alike_in_tiles_and_by_sorting():
    rng = np.random.default_rng(1)
    first, second = (np.minimum(rng.geometric(0.05, 5000) - 1, 300) for _ in range(2))
    want = Counter(zip(first.tolist(), second.tolist()))
    for side in (4, 16, 1024):
        codes, counts = phrases.count_pairs(first, second, side)
        assert (np.diff(codes) > 0).all()
        assert dict(zip(zip((codes >> 32).tolist(), (codes & 0xFFFFFFFF).tolist()), counts.tolist())) == want


def test_packed_blocks_give_back_their_entries():
    for line, repeated in (([0, 1, -1, 0, 2, 1, 3, -1, 4], 2), ([0, -1, 1, 2], 0), ([0, 0, -1, 0], 1)):
        assert phrases.unpack_words(phrases.pack_words(np.array(line), repeated)).tolist() == line
    for ids in ([5, 7, -1, 3, -1, -1, 5, 7, 5], [1, -1, 2], [4, 4], [-1, 9, 2, -1]):
        ids = np.array(ids)
        assert phrases.unpack_pairs(phrases.pack_ids(ids)).tolist() == phrases.pairs_in(ids)[2].tolist()
