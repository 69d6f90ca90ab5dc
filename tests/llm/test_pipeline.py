"""The whole corpus pipeline over a small made-up folder."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.rows import ODD, documents, words


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    good = [words(rng, 200) for _ in range(150)]
    # Made-up junk, exact copies and near copies.
    junk = [" ".join(w + "***" for w in words(rng, 150).split()) for _ in range(80)]
    near = [t + " more" for t in good[:10]]
    texts = good + junk + good[:20] + near + ODD
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 150)) for i in range(230)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), docs.schema)
        assert after.columns == docs.columns
        docs = after
        kept.append({r["doc_id"] for r in docs.collect()})
    quality, exact, near_copies, mixed = kept
    assert len(quality & set(range(150))) > 140 and len(quality & set(range(150, 230))) < 5
    assert not exact & set(range(230, 250)) and exact >= quality & set(range(150))
    assert len(near_copies & set(range(250, 260))) < 10
    assert mixed < near_copies
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == mixed


def test_documents_without_labels_are_not_dropped_silently(spark, tmp_path):
    docs = documents(spark, ["some text", "another text"])
    spark.createDataFrame([(0, None), (None, 1), (99, 1)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    with pytest.raises(ValueError, match="quality label"):
        corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))
    assert corpus_pipeline.keep_good_quality(spark, docs.limit(0), str(tmp_path)).collect() == []
