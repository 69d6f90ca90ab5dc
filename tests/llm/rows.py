"""Small made-up tables for the corpus tests, odd rows included."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, part int"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts: list, first: int = 0):
    """A documents table of these texts, with two extra columns whose names operations use too."""
    return spark.createDataFrame(
        [(first + i, t, ("en", "de", None)[i % 3], "hot" if i % 2 else f"s{i % 5}", len(t or ""), "x", 1)
         for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " ", "\n\t ", "one", "one", "One  two", "é ü  x", "a\x1cb  c", "<|endoftext|> [INST]", "%s" * 9]
