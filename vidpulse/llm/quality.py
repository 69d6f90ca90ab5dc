"""A document quality classifier by attention over passages.

A document's label says nothing about which passage earned it.  The model encodes every
passage, learns from document labels alone how much attention each passage deserves, and
scores the weighted sum of the passages (gated attention, multiple-instance learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.common import in_small_batches, stored
from vidpulse.llm.tokens import text_bytes

PASSAGE_BYTES = 1024
#: Passages described at once; the arrays for them take some 80 bytes for each byte of text.
AT_ONCE = 512
#: Kinds of bytes; a passage is described by which kinds follow each other, by its words and
#: by how often they repeat.
KINDS = (b" ", b"\n\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
         b".", b",", b"|", b"!?", b"#$%&*+=~^", b"()[]{}<>", b"-_/\\@:;", b"\"'`", bytes(range(0xC0, 0x100)),
         bytes(range(0x80, 0xC0)))
WIDTH = 16
_KIND = np.full(256, WIDTH - 1, np.int64)
for _i, _members in enumerate(KINDS):
    _KIND[list(_members)] = _i
#: Words are counted by a hash in so many groups.
WORD_GROUPS = 256
FEATURES = WIDTH * WIDTH + WORD_GROUPS + 3
_draw = np.random.default_rng(0)
#: A letter's and a place's part in a word's hash.  Capitals count as small letters; bytes that
#: belong to no word count nothing.
_LETTER = _draw.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_LETTER[65:91] = _LETTER[97:123]
_LETTER[[i for i in range(128) if not chr(i).isalnum()]] = 0
_PLACE = _draw.integers(1, 1 << 63, PASSAGE_BYTES, np.uint64) | np.uint64(1)


def _repeated(row: np.ndarray, keys: np.ndarray, rows: int) -> np.ndarray:
    """The share of each row's keys that the row has had before."""
    mixed = np.sort((row.astype(np.uint64) << np.uint64(48)) | (keys >> np.uint64(16)))
    again = mixed[1:][mixed[1:] == mixed[:-1]] >> np.uint64(48)
    return np.bincount(again.astype(np.int64), minlength=rows) / np.maximum(np.bincount(row, minlength=rows), 1)


def word_features(data: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Of each row's words: roots of the shares of each hash group, then the shares of words and
    of pairs of words that are repetitions.

    ``row`` is the row of each byte, at most 65,535.  A letter of three or more bytes starts a
    word, as many scripts with such letters have no spaces.
    """
    out = np.zeros((rows, WORD_GROUPS + 2))
    part = _LETTER[data]
    first = part > 0
    first[1:] &= (part[:-1] == 0) | (row[1:] != row[:-1]) | (data[1:] >= 0xE0)
    at = np.flatnonzero(first)
    if not len(at):
        return out
    place = np.arange(len(data)) - at[np.cumsum(first) - 1]
    words = np.add.reduceat(part * _PLACE[place % PASSAGE_BYTES], at)
    of = row[at]
    groups = np.bincount(of * WORD_GROUPS + (words >> np.uint64(56)).astype(np.int64), minlength=rows * WORD_GROUPS)
    out[:, :-2] = np.sqrt(groups.reshape(rows, -1) / np.maximum(np.bincount(of, minlength=rows), 1)[:, None])
    out[:, -2] = _repeated(of, words, rows)
    pair = of[1:] == of[:-1]
    out[:, -1] = _repeated(of[1:][pair], (words[:-1] * _PLACE[0] + words[1:])[pair], rows)
    return out


def passages(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Passage descriptions, some documents at a time: (first document, features, number of
    passages of each document).  Every text is covered to its end; an empty one has one
    blank passage."""
    data, offsets = text_bytes(texts)
    number = np.maximum(1, -(-np.diff(offsets) // PASSAGE_BYTES))
    ends = np.cumsum(number)
    doc = 0
    while doc < len(number):
        last = max(doc + 1, int(np.searchsorted(ends, (ends[doc - 1] if doc else 0) + 4096)))
        count = number[doc:last]
        features = np.zeros((int(count.sum()), FEATURES), np.float32)
        of = np.repeat(np.arange(doc, last), count)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
        starts = offsets[of] + nth * PASSAGE_BYTES
        stops = np.minimum(starts + PASSAGE_BYTES, offsets[of + 1])
        for a in range(0, len(of), AT_ONCE):
            lengths = stops[a:a + AT_ONCE] - starts[a:a + AT_ONCE]
            part = data[starts[a]:starts[a] + lengths.sum()]
            kinds = _KIND[part]
            row = np.repeat(np.arange(len(lengths)), lengths)
            same = row[1:] == row[:-1]
            pairs = np.bincount((row[1:] * WIDTH * WIDTH + kinds[:-1] * WIDTH + kinds[1:])[same],
                                minlength=len(lengths) * WIDTH * WIDTH)
            shares = pairs.reshape(len(lengths), -1) / np.maximum(lengths - 1, 1)[:, None]
            features[a:a + AT_ONCE, :WIDTH * WIDTH] = np.sqrt(shares)
            features[a:a + AT_ONCE, WIDTH * WIDTH:-1] = word_features(part, row, len(lengths))
            features[a:a + AT_ONCE, -1] = np.log1p(lengths) / 7
        yield doc, features, count
        doc = last


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """encode: features to passage vectors; tanh_gate, sigmoid_gate and attend: a passage's
    attention; score: the document's logit."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, inputs: int, hidden: int = 24, gate: int = 12, seed: int = 0) -> AttentionModel:
        rng = np.random.default_rng(seed)
        draw = lambda *s: rng.normal(0, s[0] ** -0.5, s)
        return cls({"encode": draw(inputs, hidden) * 3, "encode_bias": np.zeros(hidden),
                    "tanh_gate": draw(hidden, gate), "sigmoid_gate": draw(hidden, gate),
                    "attend": draw(gate, 1), "score": draw(hidden, 1), "score_bias": np.zeros(1)})

    def forward(self, x: np.ndarray, count: np.ndarray) -> dict[str, np.ndarray]:
        w, first = self.weights, np.cumsum(count) - count
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, s = np.tanh(h @ w["tanh_gate"]), _sigmoid(h @ w["sigmoid_gate"])
        e = ((t * s) @ w["attend"])[:, 0]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, first), count))
        a = e / np.repeat(np.add.reduceat(e, first), count)
        z = np.add.reduceat(a[:, None] * h, first)
        return {"h": h, "t": t, "s": s, "a": a, "z": z,
                "p": _sigmoid((z @ w["score"] + w["score_bias"])[:, 0])}

    def gradients(self, x: np.ndarray, count: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f, first = self.weights, self.forward(x, count), np.cumsum(count) - count
        d = (f["p"] - labels)[:, None] / len(labels)
        dz = np.repeat(d @ w["score"].T, count, axis=0)
        da = (dz * f["h"]).sum(axis=1)
        de = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, first), count))
        dgate = de[:, None] @ w["attend"].T
        dt, ds = dgate * f["s"] * (1 - f["t"] ** 2), dgate * f["t"] * f["s"] * (1 - f["s"])
        dh = f["a"][:, None] * dz + dt @ w["tanh_gate"].T + ds @ w["sigmoid_gate"].T
        dx = dh * (1 - f["h"] ** 2)
        return {"encode": x.T @ dx, "encode_bias": dx.sum(axis=0), "tanh_gate": f["h"].T @ dt,
                "sigmoid_gate": f["h"].T @ ds, "attend": (f["t"] * f["s"]).T @ de[:, None],
                "score": f["z"].T @ d, "score_bias": d.sum(axis=0)}


def train(documents: list[tuple[np.ndarray, int]], rounds: int = 40, batch: int = 128,
          rate: float = 0.01, decay: float = 1e-4, seed: int = 0) -> AttentionModel:
    """Fits the model to (passage features, label) of each document by Adam."""
    model = AttentionModel.new(documents[0][0].shape[1], seed=seed)
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    rng, step = np.random.default_rng(seed), 0
    for done in range(rounds):
        order = rng.permutation(len(documents))
        for at in range(0, len(order), batch):
            part = [documents[i] for i in order[at:at + batch]]
            step += 1
            grads = model.gradients(np.concatenate([x for x, _ in part]).astype(float),
                                    np.array([len(x) for x, _ in part]),
                                    np.array([y for _, y in part], float))
            for k, g in grads.items():
                g = g + decay * model.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                model.weights[k] -= (rate * (1 - done / rounds) * mean[k] / (1 - 0.9 ** step)
                                     / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8))
    return model


def _within(sample: DataFrame, max_passages: int) -> DataFrame:
    """Rows of ``sample`` (place, text) in the order of place, as many as have ``max_passages``
    together.  A text that has more by itself is passed over."""
    number = F.greatest(F.lit(1), F.ceil(F.octet_length("text") / PASSAGE_BYTES))
    fitting = sample.where(number <= max_passages)
    room = max_passages
    for place, n in sorted(tuple(r) for r in fitting.select("place", number).collect()):
        room -= n
        if room < 0:
            return fitting.where(F.col("place") < place)
    return fitting


def fit(docs: DataFrame, labels: DataFrame, max_documents: int = 6000,
        max_passages: int = 200_000) -> AttentionModel | None:
    """Trains on at most ``max_documents`` labelled documents, drawn evenly by a hash of doc_id.

    They are whole documents of at most ``max_passages`` passages together, as the features of a
    passage take 1 KB on the driver.  This bounds only what the model learns from: every text is
    scored whole.

    ``labels`` has doc_id and quality (0 or 1); rows with null in either are ignored.  Without
    any labelled document there is no model.
    """
    def describe(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            quality = batch.column(1).to_pylist()
            for doc, features, count in passages(batch.column(0)):
                rows = np.split(features.astype(np.float16), np.cumsum(count)[:-1])
                yield pa.record_batch([pa.array([r.tobytes() for r in rows], pa.binary()),
                                       pa.array(quality[doc:doc + len(rows)], pa.int32())],
                                      ["features", "quality"])

    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
              .select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_documents))
    sample = in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        F.broadcast(chosen), "doc_id").withColumn("place", F.xxhash64("doc_id"))
    rows = _within(stored(sample, "labelled"), max_passages).select("text", "quality").mapInArrow(
        describe, "features binary, quality int").collect()
    rows.sort(key=lambda r: (r["quality"], bytes(r["features"])))
    if not rows:
        return None
    return train([(np.frombuffer(r["features"], np.float16).reshape(-1, FEATURES), r["quality"])
                  for r in rows])


def score_of(text: Column, model: AttentionModel | None) -> Column:
    """The score (0 to 1, higher is better) of each whole text.

    Nothing but the text enters the score, and only the text leaves the JVM.  Empty and null
    texts are scored as one blank passage.  Without a model every score is 0.5.
    """
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(
            model.forward(features, count)["p"] for _, features, count in passages(texts))]))

    return score(text.cast("string"))


def with_score(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """All rows and columns of ``docs`` and the score of its text, in place of any column score."""
    return in_small_batches(docs).withColumn("score", score_of(F.col("text"), model))
