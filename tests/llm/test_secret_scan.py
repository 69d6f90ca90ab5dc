"""Credential search on made-up texts: rules by value, the network on keys it never saw.
All passwords, tokens and keys here are invented for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tests.llm.rows import ODD, documents, words
from vidpulse.llm import secret_scan as scan


@pytest.mark.parametrize(("text", "found"), [
    ("password: hunter22", ["assign:0:18"]),
    ("PassWD='abcdef'", ["assign:0:14"]),
    ("api_key=short", []),
    ("é token = abcdef\U0001f600", ["assign:2:16"]),
    # The first assignment takes in the second keyword, is too short, and is dropped.
    ("token=token:abcdefg", []),
    ("AKIA" + "A1" * 8, ["access:0:20"]),
    ("AKIA" + "A" * 15, []),
    ("x" + "0a" * 12 + "g", ["hex:1:25"]),
    ("0a" * 11 + "0", []),
    ("secret=" + "0a" * 12, ["assign:0:31", "hex:7:31"]),
    ("ſecret=abcdefgh", []),
])
def test_rules(text, found):
    assert [f"{scan.KINDS[k]}:{a}:{b}" for a, k, b in scan.by_rules(text)] == found


def test_gradients_match_differences():
    rng = random.Random(0)
    network = scan.CharacterNetwork()
    windows = [scan.window(f"x {scan.made_up_key(rng)}", 2, 30) for _ in range(4)]
    rows, labels = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, scan.WIDTH), np.array([1, 0, 1, 0.])

    def loss() -> float:
        p = 1 / (1 + np.exp(-network.logits(rows)))
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    for name, gradient in network.gradients(rows, labels).items():
        flat = network.weights[name].reshape(-1)
        i = int(np.abs(gradient).argmax())
        old, sides = flat[i], []
        for step in (1e-5, -1e-5):
            flat[i] = old + step
            sides.append(loss())
        flat[i] = old
        assert (sides[0] - sides[1]) / 2e-5 == pytest.approx(gradient.reshape(-1)[i], rel=1e-3)


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(1)
    hexes = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(40)]
    return [*ODD, *(f'{words(rng, 20)} token = "{h}" {words(rng, 20)}' for h in hexes), words(rng, 3000)]


@pytest.fixture(scope="module")
def model(spark, texts) -> scan.SecretModel:
    return scan.fit(documents(spark, texts))


def test_network_tells_unseen_keys_from_names(model):
    rng = random.Random(99)
    for draw, share in ((scan.made_up_key, 0.95), (scan.made_up_name, 0.05)):
        made = [draw(rng) for _ in range(300)]
        hit = model.scores([scan.window(f"see {m} there", 4, 4 + len(m)) for m in made]) >= model.threshold
        assert (hit.mean() >= share) if share > 0.5 else (hit.mean() <= share)


def test_documents_keep_rule_findings_and_gain_others(spark, texts, model):
    key = "ghp_" + "a1B2c3D4e5" * 3 + "Zz9Yy8"
    docs = documents(spark, [*texts, f"use {key} to push", "password=abc123"])
    rows = {r["doc_id"]: r for r in scan.summed_up(scan.find_secrets(docs, model)).collect()}
    assert len(rows) == len(texts) + 2
    for i in range(len(ODD)):
        assert rows[i]["spans"] == "" and rows[i]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert all((rows[i]["n_assign"], rows[i]["n_hex"]) == (1, 1) for i in range(len(ODD), len(texts) - 1))
    assert rows[len(texts) - 1]["spans"] == ""
    assert rows[len(texts)]["spans"] == f"model:4:{4 + len(key)}" and rows[len(texts)]["n_assign"] == 0
    last = rows[len(texts) + 1]
    assert last["spans"] == "assign:0:15" and last["base_sha256"] == hashlib.sha256(b"assign:0:15").hexdigest()


def test_empty_tables(spark, model):
    assert scan.find_secrets(documents(spark, []), model).collect() == []
    assert scan.fit(documents(spark, [None, ""])).threshold <= 1
