"""Conversations as token ids with a loss mask.

Every role and text is encoded by itself and reserved ids, which no text can produce, are
put between them.  Control strings that occur in a text are escaped as well, so the
formatted conversation stays unambiguous when it is printed and read as plain text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.tokens import encoder

MARKS = ("<|turn|>", "<|text|>", "<|end|>")
#: Strings that some chat template gives a meaning.
CONTROL = (*MARKS, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]",
           "<<SYS>>", "<</SYS>>")
ESCAPE = "␛"
_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
LEARNED = "assistant"
FORMATTED = "conv_id long, position long, start long, ids binary, loss binary"


def escape(text: str) -> str:
    """Breaks up control strings with an escape character; `unescape` gives the text back."""
    return _CONTROL.sub(lambda m: m[0][0] + ESCAPE + m[0][1:], text.replace(ESCAPE, ESCAPE * 2))


def unescape(text: str) -> str:
    return re.sub(f"{ESCAPE}({ESCAPE}?)", r"\1", text)


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[list[bytes], int]:
    """The bytes of each id of a byte-level vocabulary, and the first id after it."""
    from tokenizers import Tokenizer

    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
    tokenizer = Tokenizer.from_file(path)
    size = tokenizer.get_vocab_size()
    return [bytes(byte_of[c] for c in tokenizer.id_to_token(i) or "" if c in byte_of)
            for i in range(size)], size


def format_turns(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """One row per turn: conv_id, position, start, ids and loss.

    Turns of a conversation come together and in order of ``turn`` (ties by role and text).
    position counts them from 0 and start is the number of ids before them in the
    conversation.  ids are little-endian unsigned 32-bit numbers; loss has one byte per id, 1
    where the id belongs to an assistant's text.  Null roles and texts count as empty; rows
    without conv_id are left out.  Conversations may be of any length: they pass turn by turn.
    """
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, turn_id = encoder(tokenizer, special_strings=False), _vocabulary(tokenizer)[1]
        current, position, start = None, 0, 0
        for whole in source:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                roles = [x or "" for x in batch.column(1).to_pylist()]
                parts = [escape(x or "") for pair in zip(roles, batch.column(2).to_pylist()) for x in pair]
                ids, offsets = coder.encode(pa.array(parts, pa.string()))
                n = len(roles)
                # turn mark, role, text mark, text, end mark
                at_marks = np.stack([offsets[0:-1:2], offsets[1::2], offsets[2::2]], axis=1).ravel()
                ids = np.insert(ids, at_marks, np.tile(np.arange(3) + turn_id, n)).astype("<u4")
                ends = offsets[2::2] + 3 * np.arange(1, n + 1)
                begins = np.concatenate([[0], ends[:-1]])
                learned = np.array([r == LEARNED for r in roles])
                # The mask rises after a learned turn's text mark and falls at its end mark.
                edges = np.zeros(len(ids) + 1, np.int8)
                edges[(offsets[1::2] + 3 * np.arange(n) + 2)[learned]] += 1
                edges[(ends - 1)[learned]] -= 1
                loss = np.cumsum(edges[:-1], dtype=np.int8).astype(np.uint8)
                rows = []
                for conv, a, b in zip(batch.column(0).to_pylist(), begins, ends):
                    if conv != current:
                        current, position, start = conv, 0, 0
                    rows.append((conv, position, start, ids[a:b].tobytes(), loss[a:b].tobytes()))
                    position, start = position + 1, start + int(b - a)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                    names=["conv_id", "position", "start", "ids", "loss"])

    return (conversations.where(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"),
                    F.col("text").cast("string"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(batches, FORMATTED))


def read_turns(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What `format_turns` wrote, decoded and summed up per conversation.

    ``formatted`` must have its rows in the order in which `format_turns` gives them.
    Columns conv_id, n_turns, turns_sha256 (role, line break, text, line break of each turn),
    loss_chars and loss_sha256 (all text under the mask), formatted_chars.
    """
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, turn_id = _vocabulary(tokenizer)
        current, state = None, None

        def decode(ids: np.ndarray) -> str:
            return b"".join([table[i] for i in ids.tolist()]).decode("utf-8", "replace")

        def closed() -> pa.RecordBatch:
            n, turns, chars, loss, shown = state
            return pa.RecordBatch.from_pylist(
                [{"conv_id": current, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": chars,
                  "loss_sha256": loss.hexdigest(), "formatted_chars": shown}], SUMMARY)

        done: list[pa.RecordBatch] = []
        for batch in source:
            for conv, raw, mask in zip(*(batch.column(i).to_pylist() for i in (0, 3, 4))):
                if state is None or conv != current:
                    if state:
                        done.append(closed())
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, under = np.frombuffer(raw, "<u4"), np.frombuffer(mask, np.uint8) > 0
                marks = np.flatnonzero(ids >= turn_id)
                role, text = decode(ids[1:marks[1]]), decode(ids[marks[1] + 1:marks[2]])
                learned = unescape(decode(ids[under]))
                state[0] += 1
                state[1].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(role) + len(text) + sum(map(len, MARKS))
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                done = []
        if state:
            yield closed()

    return formatted.mapInArrow(batches, "conv_id long, n_turns long, turns_sha256 string, "
                                         "loss_chars long, loss_sha256 string, formatted_chars long")


SUMMARY = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                     ("formatted_chars", pa.int64())])
