"""Credentials in texts: fixed rules, and a character network for what the rules miss.

The rules name three kinds of finding.  Any other string that could be a key is a candidate.
A small convolutional network reads the candidate's characters and those around it and says
how likely it is a credential.  It is trained on findings labelled by the rules, in their own
surroundings, and on made-up keys of other shapes put into the same surroundings.  Its
threshold is set on findings kept out of training, as high as still finds a given share of them.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pattern of each kind, and which group must have how many characters.
RULES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
KINDS = [*RULES, "model"]
_KEY = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_DIGIT, _LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")
#: Characters that the network sees: so many before a candidate, of it, and after it.
BEFORE, VALUE, AFTER = 24, 48, 12
WIDTH = BEFORE + VALUE + AFTER
FOUND = "array<struct<kind:string,start:long,end:long,score:double>>"


def by_rules(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every finding of the rules, in that order."""
    found = []
    for kind, (pattern, group, least) in enumerate(RULES.values()):
        if kind == 2 and not _LONG_HEX.search(text):
            continue
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text)
                  if m.end(group) - m.start(group) >= least]
    return sorted(found)


_LONG_HEX = re.compile(r"[0-9a-f]{24}")


def candidates(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Where else a key could stand: 16 or more key characters with letters and digits, apart from
    what the rules have ``found``."""
    out, taken = [], [(a, b) for a, _, b in found]
    for m in _KEY.finditer(text):
        if _DIGIT.search(m[0]) and _LETTER.search(m[0]):
            while taken and taken[0][1] <= m.start():
                taken.pop(0)
            if not taken or taken[0][0] >= m.end():
                out.append(m.span())
    return out


def window(text: str, start: int, end: int) -> bytes:
    """What the network sees of a candidate: one byte for each character, 0 where there is none."""
    def seen(part: str, size: int) -> bytes:
        return part.encode("ascii", "replace")[:size].ljust(size, b"\0")

    before = text[max(0, start - BEFORE):start].encode("ascii", "replace").rjust(BEFORE, b"\0")
    return before + seen(text[start:min(end, start + VALUE)], VALUE) + seen(text[end:end + AFTER], AFTER)


class CharacterNetwork:
    """Embeds characters, slides filters over them, and keeps each filter's strongest answer
    before, in and after the candidate."""

    REACH = 5
    PARTS = (slice(0, BEFORE), slice(BEFORE, BEFORE + VALUE), slice(BEFORE + VALUE, WIDTH))

    def __init__(self, embedding: int = 8, filters: int = 24, seed: int = 0) -> None:
        draw = np.random.default_rng(seed).normal
        self.weights = {"embed": draw(0, 0.5, (128, embedding)),
                        "filter": draw(0, (self.REACH * embedding) ** -0.5, (self.REACH * embedding, filters)),
                        "bias": np.zeros(filters), "out": draw(0, 0.1, 3 * filters), "base": np.zeros(1)}

    def _slid(self, rows: np.ndarray) -> np.ndarray:
        seen = np.pad(self.weights["embed"][rows], ((0, 0), (self.REACH // 2,) * 2, (0, 0)))
        return np.concatenate([seen[:, i:i + WIDTH] for i in range(self.REACH)], axis=2)

    def _answers(self, slid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = np.maximum(slid @ self.weights["filter"] + self.weights["bias"], 0)
        best = np.stack([h[:, p].argmax(axis=1) + p.start for p in self.PARTS], axis=1)
        return np.take_along_axis(h, best.reshape(len(h), 3, -1), axis=1), best

    def logits(self, rows: np.ndarray) -> np.ndarray:
        out = [self._answers(self._slid(rows[a:a + 256]))[0].reshape(-1, len(self.weights["out"]))
               @ self.weights["out"] for a in range(0, len(rows), 256)]
        return np.concatenate([*out, np.zeros(0)]) + self.weights["base"]

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, n = self.weights, len(rows)
        slid = self._slid(rows)
        top, best = self._answers(slid)
        flat = top.reshape(n, -1)
        d = (_chance(flat @ w["out"] + w["base"]) - labels) / n
        dtop = (d[:, None] * w["out"]).reshape(top.shape) * (top > 0)
        # Only the strongest places pass the error back.
        at = slid[np.arange(n)[:, None, None], best]
        dslid = np.zeros((n, WIDTH + self.REACH - 1, w["embed"].shape[1]))
        back = (dtop[..., None] * w["filter"].T).reshape(n, -1, self.REACH, w["embed"].shape[1])
        for i in range(self.REACH):
            np.add.at(dslid, (np.arange(n)[:, None], best.reshape(n, -1) + i), back[:, :, i])
        embed = np.zeros_like(w["embed"])
        np.add.at(embed, rows, dslid[:, self.REACH // 2:self.REACH // 2 + WIDTH])
        return {"embed": embed, "filter": np.einsum("npfk,npf->kf", at, dtop), "bias": dtop.sum(axis=(0, 1)),
                "out": flat.T @ d, "base": d.sum(keepdims=True)}


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class SecretModel:
    """A trained network, what turns its answers into probabilities, and the threshold."""

    network: CharacterNetwork
    slope: float
    shift: float
    threshold: float

    def scores(self, windows: list[bytes]) -> np.ndarray:
        rows = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WIDTH)
        return _chance(self.slope * self.network.logits(rows) + self.shift)


def made_up_key(rng: random.Random) -> str:
    """A made-up credential in one of the shapes that key issuers use."""
    letters, mixed = string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/"
    draw = lambda alphabet, n: "".join(rng.choices(alphabet, k=n))
    return rng.choice([
        lambda: "ghp_" + draw(letters, 36), lambda: "sk_live_" + draw(letters, 24),
        lambda: "xoxb-" + draw(string.digits, 12) + "-" + draw(letters, 24), lambda: "AIza" + draw(letters + "-_", 35),
        lambda: "eyJ" + draw(letters, rng.randint(30, 60)), lambda: draw(mixed, rng.choice([22, 43])) + "==",
        lambda: draw(letters, rng.randint(20, 64)), lambda: draw("0123456789ABCDEF", rng.choice([32, 40, 64])),
    ])()


def made_up_name(rng: random.Random) -> str:
    """A made-up string with letters and digits that is no credential: names, paths, dates."""
    word = lambda: "".join(rng.choices("aeioulnrst", k=rng.randint(3, 9)))
    n = lambda: str(rng.randint(1, 2030))
    return rng.choice([
        lambda: "_".join([word(), word(), word(), n()]), lambda: "-".join([word(), word(), n(), word()]),
        lambda: "/".join([word(), word(), n(), word()]), lambda: word() + word().title() + word().title() + n(),
        lambda: f"20{rng.randint(10, 29)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}T{rng.randint(10, 23)}",
        lambda: word().upper() + "-" + "".join(rng.choices(string.digits, k=12)), lambda: "x" * 18 + n(),
    ])()


def train(windows: list[bytes], labels: np.ndarray, recall: float = 0.98, rounds: int = 12,
          batch: int = 64, rate: float = 0.01, seed: int = 0) -> SecretModel:
    """Fits the network to three quarters of the labelled windows by Adam.  On the others, its
    answers are turned into probabilities by logistic regression, and the threshold is the
    highest that finds at least ``recall`` of the credentials."""
    rows = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WIDTH)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    held, used = order[::4], np.delete(order, np.s_[::4])
    network = CharacterNetwork(seed=seed)
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    step = 0
    for done in range(rounds):
        used = rng.permutation(used)
        for a in range(0, len(used), batch):
            step += 1
            part = used[a:a + batch]
            for k, g in network.gradients(rows[part], labels[part]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                network.weights[k] -= (rate * (1 - done / rounds) * mean[k] / (1 - 0.9 ** step)
                                       / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8))
    found, truth = network.logits(rows[held]), labels[held]
    slope, shift = 1.0, 0.0
    for _ in range(500):
        error = _chance(slope * found + shift) - truth
        slope, shift = slope - 0.05 * (error * found).mean(), shift - 0.05 * error.mean()
    ranked = np.sort(_chance(slope * found + shift)[truth == 1])
    return SecretModel(network, slope, shift, float(ranked[int((1 - recall) * len(ranked))]) if len(ranked) else 1.0)


def labelled(docs: DataFrame, max_documents: int, max_text: int) -> DataFrame:
    """seen (what the network sees) and label of candidates in at most ``max_documents`` documents
    of at most ``max_text`` bytes, drawn evenly by a hash of doc_id: 1 if the rules find it."""
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            seen, label = [], []
            for text in batch.column(0).to_pylist():
                found = by_rules(text)
                # Of an assignment only the value is the candidate.
                spans = [(RULES["assign"][0].match(text, a).start(2) if kind == 0 else a, b, 1)
                         for a, kind, b in found] + [(a, b, 0) for a, b in candidates(text, found)]
                seen += [window(text, a, b) for a, b, _ in spans]
                label += [y for _, _, y in spans]
            yield pa.record_batch([pa.array(seen, pa.binary()), pa.array(label, pa.int32())], ["seen", "label"])

    small = docs.where(F.octet_length("text") <= max_text)
    chosen = small.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    return small.join(F.broadcast(chosen.distinct()), "doc_id").select("text").mapInArrow(
        batches, "seen binary, label int")


def fit(docs: DataFrame, recall: float = 0.98, max_documents: int = 4000, max_text: int = 20_000,
        max_findings: int = 1500, seed: int = 0) -> SecretModel:
    """Trains on the surroundings of at most ``max_findings`` candidates in a bounded sample.

    The bounds limit what the model learns from, not what it is applied to.  To them come 600
    surroundings each with a made-up key and with a made-up name, so that the candidate's own
    characters decide.  A corpus without candidates still gives a model, from blank surroundings.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = labelled(docs, max_documents, max_text).orderBy(F.xxhash64("seen"), "seen").limit(max_findings).collect()
    rows = sorted((bytes(r["seen"]), r["label"]) for r in rows)
    rng = random.Random(seed)
    windows, labels = [w for w, _ in rows], [y for _, y in rows]
    around = windows or [bytes(WIDTH)]
    for _ in range(600):
        seen = rng.choice(around)
        for value, label in ((made_up_key(rng), 1), (made_up_name(rng), 0)):
            windows.append(seen[:BEFORE] + value.encode()[:VALUE].ljust(VALUE, b"\0") + seen[BEFORE + VALUE:])
            labels.append(label)
    return train(windows, np.array(labels, float), recall, seed=seed)


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """doc_id and findings (kind, start, end, score) of every document's whole text.

    Places count code points, end exclusive; findings come by start, then kind.  What the rules
    find is kept whatever the score; the model adds candidates at or above its threshold, as
    kind 'model'.  A null or empty text has none.  Rows come back as often as they came,
    whatever their doc_id; other columns are ignored.
    """
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rows, seen = [], []
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                found = by_rules(text)
                found += [(a, len(RULES), b) for a, b in candidates(text, found)]
                rows += [(i, *f) for f in found]
                seen += [window(text, a, b) for a, _, b in found]
            score = model.scores(seen)
            kept = sorted((*row, s) for row, s in zip(rows, score.tolist())
                          if row[2] < len(RULES) or s >= model.threshold)
            sizes = np.bincount([r[0] for r in kept], minlength=len(batch)) if kept else np.zeros(len(batch), int)
            column = lambda i, kind: pa.array([r[i] for r in kept], kind)
            findings = pa.StructArray.from_arrays(
                [pa.array([KINDS[r[2]] for r in kept], pa.string()), column(1, pa.int64()), column(3, pa.int64()),
                 column(4, pa.float64())], ["kind", "start", "end", "score"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), findings)],
                names=["doc_id", "findings"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, f"doc_id long, findings {FOUND}")


def spans_text(findings: Column) -> Column:
    """kind:start:end of each finding, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def summed_up(found: DataFrame) -> DataFrame:
    """Per document the number of findings of each rule, a digest of where they are, and all
    findings as text."""
    ruled = F.filter("findings", lambda f: f["kind"] != "model")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in RULES],
                        F.sha2(spans_text(ruled), 256).alias("base_sha256"), spans_text(F.col("findings")).alias("spans"))
