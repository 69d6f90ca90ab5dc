"""Encoding, packing, token files and chat formatting against the tokenizer itself."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD, documents, words
from vidpulse.llm import chat, packing, token_files
from vidpulse.llm.jobs import tokenizer_file
from vidpulse.llm.tokens import TextEncoder

MIXED = ODD + ["it's  a\n\n b \t c", "x   y\r\n", "　 a   b", "ß ñ 漢字 🙂 z", "'s 't", "a" * 5000]


def plain_ids(name: str, texts: list, special_strings: bool = True) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = not special_strings
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("special_strings", [True, False])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_units_give_the_ids_of_whole_texts(name, special_strings):
    rng = random.Random(5)
    pieces = [*"abT'. \n\t\u00a0é1|×,<", "'s", "the ", "\u0301", "\u0338", "\u2009", "\x1f", "漢", "İ", "<|endoftext|>", "<|startoftext|>", "<|end"]
    texts = MIXED + ["cut <|endof", "text|> off", "<|endoftext|>", "<|endoftext|><|endoftext|> b"] + ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(4000)]
    ids, offsets = TextEncoder(tokenizer_file(name), special_strings).encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == plain_ids(name, texts, special_strings)


def test_packing_is_gapless_and_tight(spark):
    rng = random.Random(6)
    texts = MIXED + [words(rng, rng.choice((3, 10, 60, 200))) for _ in range(150)] + ["same text"] * 80
    want = [i + [2] for i in plain_ids("byte_bpe_50k.json", texts)]
    rows = packing.packed_digests(documents(spark, texts), tokenizer_file("byte_bpe_50k.json"), 128).collect()
    pieces, room = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        room[r["sequence_id"]].append((r["offset"], r["length"]))
        own = want[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
    for doc, ids in enumerate(want):
        own = sorted(pieces[doc], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(-(-len(ids) // 128)))
        assert [r["start"] for r in own] == [sum(x["length"] for x in own[:i]) for i in range(len(own))]
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 128 for r in own[1:])
    for parts in room.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    assert len(room) <= sum(map(len, want)) / 128 * 1.05 + 1


def test_plan_depends_on_lengths_only():
    counts = {n: 10 ** 9 + n for n in range(1, 1025)}
    plan = packing.plan_best_fit(counts, 1024)
    assert len(plan) < 20_000
    assert all(sum(r[2] for r in plan if r[0] == n) == k for n, k in counts.items())


def test_token_files_hold_every_text_in_order(spark, tmp_path):
    texts = MIXED + [words(random.Random(7), 40)] * 20
    want = [i + [2] for i in plain_ids("word_bpe_49k.json", texts)]
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents(spark, texts), path, tokenizer_file("word_bpe_49k.json"))
    tokens = token_files.read_token_files(spark, path)
    assert {r["doc_id"]: r["ids"] for r in tokens.collect()} == dict(enumerate(want))
    got = {r[0]: tuple(r[1:]) for r in token_files.token_digests(tokens).collect()}
    assert got == {i: (sum(map(len, want[:i])), len(w), zlib.crc32(np.array(w, "<u4").tobytes()))
                   for i, w in enumerate(want)}


def test_empty_tables(spark, tmp_path):
    none, file = documents(spark, ["a"]).limit(0), tokenizer_file("word_bpe_49k.json")
    assert packing.packed_digests(none, file).collect() == []
    token_files.write_token_files(none, str(tmp_path / "none"), file)
    assert token_files.token_digests(token_files.read_token_files(spark, str(tmp_path / "none"))).collect() == []


def test_chat_round_trip(spark):
    # Made-up turns; several imitate control strings.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 2, "assistant", None),
             (2, 0, None, "␛<|end|>␛␛</s>"), (2, 1, "assistant", "<|turn|>␛ é 🙂\n"), (2, 1, "assistant", "again"),
             (3, None, "system", ""), (None, 0, "user", "lost")]
    turns += [(4, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(3000)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    path = tokenizer_file("byte_bpe_50k.json")
    got = {r["conv_id"]: r for r in chat.read_turns(chat.format_turns(table, path), path).collect()}
    assert set(got) == {1, 2, 3, 4}
    for conv, row in got.items():
        own = sorted((t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == conv)
        learned = "".join(x for _, role, x in own if role == "assistant")
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_escaped_texts_hold_no_control_string():
    rng = random.Random(8)
    for _ in range(2000):
        text = "".join(rng.choices([*chat.CONTROL, chat.ESCAPE, "<", "s>", "[", "a"], k=6))
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in chat.CONTROL)
