"""Vector search, mixing, sharding and the quality classifier on made-up rows."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, words
from vidpulse.llm import mixing, quality, sharding, vector_search


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(0, 0.2, 16).tolist()) for i in range(700)]
    rows += [(700 + i, rows[5][1]) for i in range(30)]
    odd = [(900, None), (901, [None] * 16), (902, [float("nan")] * 16), (903, [float("inf")] * 16), (905, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = vector_search.whole_vectors(table)
    queries = vectors.where("vec_id % 20 = 0")
    got = defaultdict(list)
    for r in vector_search.top_k(vectors, queries, 20, query_block=20, vector_block=200).orderBy(
            "query_id", "rank").collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows} | {
        905: np.zeros(16, int)}
    assert set(got) == {i for i in whole if i % 20 == 0}
    for q, found in got.items():
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        assert found == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert vector_search.top_k(vectors.limit(0), queries, 5).collect() == []


def test_segment_statistics_bound_the_product():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-60, 60, (50, 19)), rng.integers(-60, 60, (80, 19))
    for n in (1, 4, 16):
        bound = vector_search.segment_statistics(a, n) @ vector_search.segment_statistics(b, n).T
        assert (bound + 1e-6 >= a @ b.T).all()


def test_mix_reaches_its_targets(spark):
    rng = random.Random(3)
    texts = ODD + [words(rng, 40) + rng.choice(["", " | x", " see www.x"]) for _ in range(6000)]
    docs = documents(spark, texts)
    goal = {"en": 0.2, "de": 0.5, "unknown": 0.3}
    got = mixing.mix(docs, languages=goal).collect()
    assert len(got) == len(texts) and {r["doc_id"] for r in got} == set(range(len(texts)))
    assert max(r["probability"] for r in got) == 1
    expected, drawn, sources = Counter(), Counter(), Counter()
    for r in got:
        expected[r["lang"]] += r["tokens"] * r["probability"]
        sources[r["source"]] += r["tokens"] * r["probability"]
        drawn[r["lang"]] += r["tokens"] * r["kept"]
    whole, kept = sum(expected.values()), sum(drawn.values())
    present = Counter()
    for r in got:
        present[r["source"]] += r["tokens"]
    wanted = mixing.flattened(present, 0.8)
    for lang, share in goal.items():
        assert abs(expected[lang] / whole - share) < 0.005
        assert abs(drawn[lang] / kept - share) < 0.04
    assert all(abs(sources[s] / whole - share) < 0.005 for s, share in wanted.items())
    assert {r["doc_id"] for r in mixing.mix(docs, languages=goal).where("kept").collect()} == {
        r["doc_id"] for r in got if r["kept"]}
    assert mixing.mix(docs.limit(0)).collect() == []


def test_a_rare_kind_does_not_shrink_the_mix(spark):
    rng = random.Random(8)
    docs = documents(spark, [words(rng, 40) for _ in range(6000)]).withColumn(
        "source", F.when(F.col("doc_id") == 0, "tiny").otherwise(F.col("source")))
    mixed = mixing.mix(docs, power=0.5)
    got = mixed.collect()
    whole = sum(r["tokens"] for r in got)
    assert abs(sum(r["tokens"] * r["probability"] for r in got) / whole - 0.5) < 1e-3
    assert abs(sum(r["tokens"] * r["kept"] for r in got) / whole - 0.5) < 0.03
    assert [r["probability"] for r in got if r["source"] == "tiny"] == [1]
    found = {(r["kind"], r["name"]): r for r in mixing.shares(mixed, power=0.5).collect()}
    for column in ("present", "wanted", "reached"):
        assert all(abs(sum(r[column] for (k, _), r in found.items() if k == kind) - 1) < 1e-9
                   for kind in ("source", "lang", "topic"))
    tiny = found["source", "tiny"]
    assert tiny["present"] < tiny["reached"] < tiny["wanted"]
    assert all(abs(r["reached"] - r["wanted"]) < 0.04 for r in found.values())
    everything = mixing.mix(docs, power=0.5, least=1).collect()
    assert all(r["kept"] for r in everything)


def test_mix_counts_real_tokens_where_given(spark):
    docs = documents(spark, ["four letters"] * 900).withColumn(
        "tokens", F.when(F.col("doc_id") == 0, None).when(F.col("lang") == "de", 9).otherwise(3))
    got = mixing.mix(docs, languages={"en": 0.5, "de": 0.5}).collect()
    assert {r["doc_id"]: r["tokens"] for r in got} == {
        i: 4 if i == 0 else 9 if i % 3 == 1 else 3 for i in range(900)}
    sums = Counter()
    for r in mixing.mix(docs, languages={"en": 0.2, "de": 0.6, "unknown": 0.2}).collect():
        sums[r["lang"]] += r["tokens"] * r["probability"]
    assert abs(sums["de"] / sum(sums.values()) - 0.6) < 0.005


def test_documents_without_a_target_stay_in_the_result(spark):
    docs = documents(spark, [f"text {i}" for i in range(600)]).withColumn(
        "source", F.when(F.col("lang") == "de", "german").otherwise(F.col("source")))
    got = mixing.mix(docs, languages={"en": 0.5, "unknown": 0.5}).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(600))
    assert all((r["probability"], r["kept"]) == (0, False) for r in got if r["lang"] == "de")
    assert all(r["probability"] > 0 for r in got if r["lang"] != "de")


def test_shards_are_even_and_keep_groups_together(spark):
    rng = random.Random(4)
    texts = ODD + [words(rng, rng.randint(1, 300)) for _ in range(900)] + ["copy of one text"] * 300
    rows = sharding.shard_documents(documents(spark, texts), 16).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes, slots, shard_of = Counter(), defaultdict(list), {}
    for r in rows:
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
        assert shard_of.setdefault(raw, r["shard"]) == r["shard"]
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(documents(spark, ["a"]).limit(0)).collect() == []


def test_a_group_above_an_even_share_gets_a_shard_of_its_own():
    sizes = [1000] + [10] * 300
    found = sharding.even_best_fit(sizes, 4)
    filled = Counter()
    for size, shard in zip(sizes, found):
        filled[shard] += size
    assert sorted(filled.values()) == [1000, 1000, 1000, 1000]
    assert sharding.even_best_fit([], 4) == []


def test_classifier_finds_documents_with_a_bad_passage(spark):
    # Made-up junk: words with symbols attached, in one stretch of an otherwise clean text.
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(700):
        text = [words(rng, rng.randint(60, 250)) for _ in range(rng.randint(1, 5))]
        bad = i % 3 == 0
        if bad:
            at = rng.randrange(len(text))
            text[at] = " ".join(w + rng.choice(("***", "$$$", "!!")) for w in text[at].split())
        texts.append("\n".join(text))
        labels.append((i, int(not bad)))
    docs = documents(spark, texts + ODD)
    table = spark.createDataFrame(labels + [(None, 1), (9999, 1), (3, None)], "doc_id long, quality int")
    model = quality.fit(docs, table.where("doc_id % 4 != 2"))
    scores = {r["doc_id"]: r["score"] for r in quality.with_score(docs, model).collect()}
    assert len(scores) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    held = [(i, y) for i, y in labels if i % 4 == 2]
    assert sum((scores[i] >= 0.5) == y for i, y in held) / len(held) > 0.95
    assert quality.fit(docs, table.limit(0)) is None
    assert quality.with_score(docs.where(F.lit(False)), model).collect() == []


def test_classifier_sees_words_and_their_repetition(spark):
    # Made-up junk: one word over and over.  All words have five small letters.
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    texts = []
    for i in range(600):
        n = rng.randint(60, 400)
        texts.append(" ".join([word()] * n if i % 2 else [word() for _ in range(n)]))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(450)], "doc_id long, quality int")
    scored = quality.with_score(docs, quality.fit(docs, labels)).where("doc_id >= 450").collect()
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in scored) / len(scored) > 0.95


def test_training_sample_is_bounded_by_passages(spark, monkeypatch):
    rng = random.Random(10)
    docs = documents(spark, [None] + [words(rng, 1000) for _ in range(60)] + [words(rng, 40_000)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(62)], "doc_id long, quality int")
    seen = []
    monkeypatch.setattr(quality, "train", lambda found: seen.append([len(x) for x, _ in found]))
    quality.fit(docs, labels)
    quality.fit(docs, labels, max_passages=100)
    assert len(seen[0]) == 62 and max(seen[0]) > 100 and min(seen[0]) == 1
    assert 90 < sum(seen[1]) <= 100


def test_word_features_count_words_and_repetition():
    rows = ["one two One, two three", "", "...", "\u6f22\u5b57\u6f22", "two"]
    data = np.frombuffer("".join(rows).encode(), np.uint8)
    row = np.repeat(np.arange(5), [len(r.encode()) for r in rows])
    found = quality.word_features(data, row, 5)
    assert np.allclose(found[:, -2], [2 / 5, 0, 0, 1 / 3, 0]) and np.allclose(found[:, -1], [1 / 4, 0, 0, 0, 0])
    assert np.allclose((found[:, :-2] ** 2).sum(axis=1), [1, 0, 0, 1, 1])
    two = found[4, :-2].argmax()
    assert found[0, two] ** 2 >= 2 / 5 - 1e-9


def test_gradients_match_differences():
    rng = np.random.default_rng(6)
    x, count, y = rng.normal(size=(9, 7)), np.array([2, 4, 3]), np.array([1.0, 0.0, 1.0])
    model = quality.AttentionModel.new(7, 5, 3)

    def loss() -> float:
        p = model.forward(x, count)["p"]
        return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))

    for name, gradient in model.gradients(x, count, y).items():
        weight = model.weights[name]
        at = tuple(rng.integers(0, n) for n in weight.shape)
        old = weight[at]
        weight[at] = old + 1e-6
        up = loss()
        weight[at] = old - 1e-6
        down = loss()
        weight[at] = old
        assert abs((up - down) / 2e-6 - gradient[at]) < 1e-5
