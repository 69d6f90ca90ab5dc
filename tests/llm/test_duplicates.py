"""Exact and near duplicates against brute force on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tests.conftest import physical_plan
from tests.llm.rows import ODD, documents, words
from vidpulse.llm import exact_dedup, fuse_filter, simhash
from vidpulse.llm.components import components


def reference_fingerprint(text: str | None, size: int) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i:i + size]) for i in range(max(1, len(found) - size + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_copies(rng: random.Random) -> list:
    texts = list(ODD)
    for _ in range(12):
        base = words(rng, 300).split()
        texts.append(" ".join(base))
        for _ in range(6):
            changed = list(base)
            changed[rng.randrange(len(base))] = "new"
            texts.append(" ".join(changed))
    return texts


def test_near_duplicates_match_all_pairs(spark):
    texts = near_copies(random.Random(1))
    marks = [reference_fingerprint(t, 4) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (marks[a] ^ marks[b]).bit_count() <= 4:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"])
           for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (m, g) for i, (m, g) in enumerate(zip(marks, group))}
    assert len(set(group)) < len(texts) - 20


def test_close_pairs_find_every_pair_once(spark):
    rng = random.Random(2)
    marks = {0, 1, (1 << 64) - 1}
    for _ in range(15):
        base = rng.getrandbits(64)
        for _ in range(12):
            marks.add(base ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 4))}))
    marks = sorted(marks)
    nodes = spark.createDataFrame([(i, m - (1 << 64) if m >> 63 else m) for i, m in enumerate(marks)],
                                  "node long, fingerprint long")
    for most in (1, 3, 4):
        got = sorted(tuple(sorted(r)) for r in simhash.close_pairs(nodes, most).collect())
        assert got == [(a, b) for a in range(len(marks)) for b in range(a + 1, len(marks))
                       if (marks[a] ^ marks[b]).bit_count() <= most]


def test_the_index_of_fingerprints_is_never_broadcast(spark):
    nodes = spark.range(9).select(F.col("id").alias("node"), F.col("id").alias("fingerprint"))
    assert "Broadcast" not in physical_plan(simhash.close_pairs(nodes, 4))


def test_near_duplicates_of_an_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, ["a"]).limit(0)).collect() == []


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 3)]
    got = dict(components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 60)}}


def test_exact_duplicates_match_a_dictionary(spark):
    rng = random.Random(3)
    texts = ODD + [words(rng, 30) for _ in range(60)]
    texts = texts + [re.sub(" ", "\n ", t or "") for t in texts] + ["hot"] * 90
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    want = {i: (normal.index(t), normal.count(t), normal.index(t) == i, hashlib.sha256(t.encode()).hexdigest())
            for i, t in enumerate(normal)}
    docs = documents(spark, texts)
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.find_duplicates_within(docs).collect()} == want
    empty = docs.limit(0)
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.find_duplicates(empty, docs).collect()} == want
    assert exact_dedup.find_duplicates(empty, empty).collect() == []


def test_a_batch_id_below_the_snapshots_is_kept(spark):
    found = exact_dedup.find_duplicates(documents(spark, ["a", "b"], 10), documents(spark, ["b"], 1))
    assert {r["doc_id"]: r["keep_id"] for r in found.collect()} == {10: 10, 11: 1, 1: 1}


def test_fuse_filter_has_no_false_negatives():
    rng = np.random.default_rng(4)
    for n in (1, 2, 50, 20_000):
        keys = rng.integers(0, 1 << 60, n).astype(np.uint64)
        made = fuse_filter.build(np.append(keys, keys[:1]))
        assert fuse_filter.contains(keys, *made).all()
        others = rng.integers(0, 1 << 60, 20_000).astype(np.uint64)
        assert fuse_filter.contains(others, *made).mean() < 0.01
        assert len(made[2]) < 1.6 * n + 3000


def test_repeated_and_null_ids(spark):
    docs = documents(spark, ["a b", "a  b"])
    docs = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert {(r["doc_id"], r["keep_id"], r["group_size"])
            for r in exact_dedup.find_duplicates_within(docs).collect()} == {(0, 0, 4), (1, 0, 4)}
    assert simhash.near_duplicates(docs).count() == 4


def test_one_id_with_two_texts_gives_one_row_each(spark):
    snapshot = documents(spark, ["A a"], first=1).unionByName(documents(spark, ["B b"], first=1))
    incoming = documents(spark, ["A  a"], first=9)
    rows = exact_dedup.find_duplicates(snapshot, incoming).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(tuple(r) for r in rows) == [(1, 1, 1, True), (1, 1, 2, True), (9, 1, 2, False)]
