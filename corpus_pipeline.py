"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept; all but the last return the
same columns as they got.  `run` stores what each stage returns before the next one starts,
so a stage that fails can be repeated without the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm import exact_dedup, mixing, packing, quality, simhash
from vidpulse.llm.common import read_table, stored, without
from vidpulse.llm.jobs import ACCEPTED, held_out, tokenizer_file


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the classifier scores below 0.7.

    Without a usable label there is no classifier, so documents can't be judged: an error.
    """
    model = quality.fit(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    if model is None and not docs.isEmpty():
        raise ValueError("no document has a quality label (0 or 1) outside the held-out quarter, "
                         "so the quality classifier can't be trained")
    return docs.where(quality.score_of(F.col("text"), model) >= ACCEPTED)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return without(docs, exact_dedup.find_duplicates_within(docs).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: 4-word shingles, 4 bits."""
    found = simhash.near_duplicates(docs, shingle_words=4, max_distance=4)
    return without(docs, found.where(F.col("component_id") != F.col("doc_id")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents such that sources, languages and topics have their target shares."""
    return without(docs, mixing.mix(docs).where(~F.col("kept")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 1024 tokens, one row per piece."""
    return packing.packed_digests(docs, tokenizer_file("byte_bpe_50k.json"), 1024)


STAGES = [
    ("keep_good_quality", keep_good_quality),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_to_targets", mix_to_targets),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
