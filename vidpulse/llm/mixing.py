"""Mixing a corpus to target shares of its sources, languages and topics.

Iterative proportional fitting finds one factor per source, language and topic such that
the corpus weighted by them has the wanted token shares on all three.  Each document is
then kept with a probability in proportion to its factors' product, cut at 1 where the
corpus would otherwise shrink too much.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.common import stored, unit_hash

#: Text that marks a document's topic, first match first; what has none is prose.
TOPIC_MARKS = {"licence": ("License", "Copyright"), "web": ("http://", "https://", "www."),
               "contact": ("@",), "table": (" | ",)}
OTHER = "unknown"


def topic_of(text: Column) -> Column:
    """A coarse topic read off the whole text, for corpora without a topic column."""
    out = F.lit("prose")
    for name, marks in reversed(list(TOPIC_MARKS.items())):
        hit = F.contains(text, F.lit(marks[0]))
        for mark in marks[1:]:
            hit = hit | F.contains(text, F.lit(mark))
        out = F.when(hit, F.lit(name)).otherwise(out)
    return out


def token_estimate(text: Column) -> Column:
    """One token per four bytes, and one for the document's end."""
    return F.floor(F.octet_length(F.coalesce(text, F.lit(""))) / 4) + 1


def flattened(sizes: Mapping[str, float], power: float) -> dict[str, float]:
    """Shares in proportion to a power of the present sizes: below 1, small groups gain."""
    raised = {k: v ** power for k, v in sizes.items()}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def _scale(targets: Mapping[str, float], sizes: Mapping[str, float]) -> dict[str, float]:
    """The factor that brings each size to its share of the whole.  Targets of absent groups
    are spread over the rest; groups without a target get none."""
    present = {k: targets.get(k, 0.0) for k in sizes}
    whole = sum(present.values())
    if not whole:
        raise ValueError("no target names a group that the corpus has")
    return {k: v / whole / sizes[k] for k, v in present.items()}


def _factor(column: str, factors: Mapping[str, float]) -> Column:
    pairs = [F.lit(x) for item in factors.items() for x in item]
    return F.element_at(F.create_map(*pairs), F.col(column))


def fit(cells: DataFrame, power: float, languages: Mapping[str, float] | None,
        topics: Mapping[str, float] | None, tolerance: float, max_rounds: int) -> DataFrame:
    """Adds ``factor`` to ``cells`` (source, lang, topic, tokens).  It is 0 where the language or
    topic has no target.

    There may be any number of sources, so their factors stay in Spark: a round rakes the
    sources there and returns only the language by topic table, on which the other two
    margins are raked.
    """
    present = cells.groupBy("lang", "topic").agg(F.sum("tokens")).collect()
    langs: dict[str, float] = {}
    tops: dict[str, float] = {}
    for lang, topic, tokens in present:
        langs[lang] = langs.get(lang, 0) + float(tokens)
        tops[topic] = tops.get(topic, 0) + float(tokens)
    goal_l, goal_t = languages or flattened(langs, power), topics or flattened(tops, power)
    by_lang, by_topic = dict.fromkeys(langs, 1.0), dict.fromkeys(tops, 1.0)

    sources = stored(cells.groupBy("source").agg(
        F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("goal")), "sources")
    whole = sources.agg(F.sum("goal")).first()[0]

    def raked() -> DataFrame:
        """Cells with the factors so far, each source brought to its goal."""
        given = cells.withColumn("other", _factor("lang", by_lang) * _factor("topic", by_topic))
        sums = given.groupBy("source").agg(F.sum(F.col("tokens") * F.col("other")).alias("has"))
        own = sums.where("has > 0").join(sources, "source").select(
            "source", (F.col("goal") / F.lit(whole) / F.col("has")).alias("own"))
        return given.join(own, "source", "left").select(
            *cells.columns, (F.coalesce("own", F.lit(0.0)) * F.col("other")).alias("factor"))

    for _ in range(max_rounds):
        table = {(r[0], r[1]): r[2] for r in raked().groupBy("lang", "topic").agg(
            F.sum(F.col("tokens") * F.col("factor"))).collect()}
        reached = sum(table.values())  # below 1 if a source has only documents without a target
        table = {k: v / reached for k, v in table.items()}
        off = 0.0
        for goal, factors, axis in ((goal_l, by_lang, 0), (goal_t, by_topic, 1)):
            sizes: dict[str, float] = {}
            for key, value in table.items():
                sizes[key[axis]] = sizes.get(key[axis], 0.0) + value
            sizes = {k: v for k, v in sizes.items() if v > 0}
            scale = _scale(goal, sizes)
            off = max([off, *(abs(s - 1) for s in scale.values() if s)])
            for k, s in scale.items():
                factors[k] *= s
            table = {k: v * scale.get(k[axis], 0.0) for k, v in table.items()}
        if off < tolerance:
            break
    return raked()


def _kept_whole_from(fitted: DataFrame, least: float) -> float:
    """The factor from which on documents are kept whole, all others in proportion to it.

    It is the largest factor, unless less than the share ``least`` of the tokens would stay.
    Then it is lowered until that share stays (Newton's steps, which never pass the goal).
    """
    tokens, factor = F.col("tokens"), F.col("factor")
    present, wanted, bar, lowest = fitted.agg(
        F.sum(tokens), F.sum(F.when(factor > 0, tokens)), F.max(factor),
        F.min(F.when(factor > 0, factor))).first()
    goal = least * present
    if goal >= wanted:
        return lowest
    while True:
        full = factor >= F.lit(bar)
        whole, rest = fitted.agg(F.sum(F.when(full, tokens).otherwise(0)),
                                 F.sum(F.when(full, 0.0).otherwise(tokens * factor))).first()
        if whole + rest / bar >= goal * (1 - 1e-6):
            return bar
        bar = rest / (goal - whole)


def mix(docs: DataFrame, power: float = 0.8, languages: Mapping[str, float] | None = None,
        topics: Mapping[str, float] | None = None, seed: int = 7,
        tolerance: float = 1e-3, max_rounds: int = 25, least: float = 0.5) -> DataFrame:
    """One row per document with its probability of being kept and the decision.

    Columns doc_id, source, lang, topic, tokens, probability, kept.  Targets are shares of
    tokens.  A source's target is its present size to ``power``, and so is a language's and a
    topic's unless shares are given.  The most wanted kind of document is kept whole and all
    others in proportion, so the kept tokens have the target shares, up to chance.

    If that would keep less than the share ``least`` of all tokens, that share is kept instead:
    kinds too rare for their targets are kept whole, and what they fall short of is spread over
    the others.  So a rare kind never decides how much of a large corpus stays.  `shares` tells
    how close the result comes to the targets.  Less than ``least`` stays only where the kinds
    with a target above 0 hold less; they are then kept whole.

    The decision depends on doc_id and ``seed``, given the probability: a rerun keeps the same
    documents.

    Documents whose language or topic has no target among those given have probability 0.
    A null source or language counts as its own group, a null text as an empty one.  Rows
    without doc_id are left out.  An empty table gives an empty result.  ``docs`` may have a
    ``topic`` column; without one, `topic_of` reads it off the text.  It may also have a ``tokens``
    column with the documents' real token counts; where there is none, `token_estimate` takes
    its place, which under-counts languages that need more tokens for the same bytes.
    """
    topic = F.col("topic").cast("string") if "topic" in docs.columns else topic_of(F.col("text"))
    tokens = token_estimate(F.col("text"))
    if "tokens" in docs.columns:
        tokens = F.greatest(F.coalesce(F.col("tokens").cast("long"), tokens), F.lit(1))
    slim = stored(docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("source").cast("string"), F.lit(OTHER)).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit(OTHER)).alias("lang"),
        F.coalesce(topic, F.lit(OTHER)).alias("topic"),
        tokens.alias("tokens")), "mix")
    cells = stored(slim.groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens")), "cells")
    if cells.isEmpty():
        return slim.select("*", F.lit(0.0).alias("probability"), F.lit(False).alias("kept"))
    fitted = stored(fit(cells, power, languages, topics, tolerance, max_rounds), "factors")
    bar = _kept_whole_from(fitted, least)
    return slim.join(fitted.select("source", "lang", "topic",
                                   F.least(F.col("factor") / F.lit(bar), F.lit(1.0)).alias("probability")),
                     ["source", "lang", "topic"]).select(
        "doc_id", "source", "lang", "topic", "tokens", "probability",
        (unit_hash(seed, "doc_id") < F.col("probability")).alias("kept"))


def shares(mixed: DataFrame, power: float = 0.8, languages: Mapping[str, float] | None = None,
           topics: Mapping[str, float] | None = None) -> DataFrame:
    """How close the result of `mix` comes to the targets, which are given as to `mix`.

    One row per source, language and topic: kind, name and its shares of tokens as ``present``
    in the corpus, as ``wanted`` and as ``reached`` by the kept documents.
    """
    cells = mixed.groupBy("source", "lang", "topic").agg(
        F.sum("tokens").alias("tokens"), F.sum(F.when(F.col("kept"), F.col("tokens")).otherwise(0)).alias("stay"))
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("name")) for k in ("source", "lang", "topic")])
    sizes = cells.select(F.inline(kinds), "tokens", "stay").groupBy("kind", "name").agg(
        F.sum("tokens").alias("tokens"), F.sum("stay").alias("stay"))
    goal = F.pow(F.col("tokens").cast("double"), F.lit(power))
    for kind, given in (("lang", languages), ("topic", topics)):
        if given:
            goal = F.when(F.col("kind") == kind, F.coalesce(_factor("name", given), F.lit(0.0))).otherwise(goal)
    sizes = stored(sizes.withColumn("goal", goal), "shares")
    whole = sizes.groupBy("kind").agg(*[F.sum(c).alias(f"all_{c}") for c in ("tokens", "goal", "stay")])
    return sizes.join(whole, "kind").select(
        "kind", "name", (F.col("tokens") / F.col("all_tokens")).alias("present"),
        (F.col("goal") / F.col("all_goal")).alias("wanted"),
        F.try_divide("stay", "all_stay").alias("reached"))
