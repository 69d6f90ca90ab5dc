"""Ready-to-run corpus jobs of (spark, data_folder) -> DataFrame.

Tokenizer files are looked up in the folder named by the environment variable
TOKENIZER_DIR unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm import (exact_dedup, mixing, packing, passages, phrases, quality, secret_scan, sharding,
                          simhash, token_files, vector_search)
from vidpulse.llm.common import read_table
from vidpulse.session import new_work_dir

ACCEPTED = 0.7


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth embedding."""
    vectors = vector_search.whole_vectors(read_table(spark, sf_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near copies: 4-word shingles, 4 bits."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"), 4, 4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere."""
    return passages.remove_repeats(read_table(spark, sf_dir, "documents"), 35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability in the target mix and whether it is drawn."""
    return mixing.mix(read_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.packed_digests(read_table(spark, sf_dir, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"), 1024)


def held_out() -> Column:
    """A quarter of the documents, whose labels the classifier never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, learned on labels outside the held-out quarter."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    scored = quality.with_score(docs, quality.fit(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the document that is kept of its group of equal texts."""
    return exact_dedup.find_duplicates_within(read_table(spark, sf_dir, "documents"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    return sharding.shard_documents(read_table(spark, sf_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents' token ids as ORC files and sums up what the files hold."""
    path = new_work_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), path,
                                  tokenizer_file("word_bpe_49k.json"))
    return token_files.token_digests(token_files.read_token_files(spark, path))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts by rule, and where all findings are."""
    docs = read_table(spark, sf_dir, "documents")
    return secret_scan.summed_up(secret_scan.find_secrets(docs, secret_scan.fit(docs)))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language."""
    return phrases.collocations(read_table(spark, sf_dir, "documents"))
