"""Formats conversations for training, with a loss mask aligned to tokens.

A conversation is rendered as one text. Each turn is

    <|turn|>role<|text|>what was said<|end|>

and the whole is encoded once, with offsets. Tokens and turns are both sorted by position,
so binary searches find the tokens of each turn; tokens inside an assistant's text carry the
loss. The three markers are tokens of their own, so no token reaches over the edge of a turn.

Texts may contain anything, markers too. A backslash is put between ``<`` and ``|`` wherever
a text has them together (or with backslashes between them already), which takes every marker
apart and can be undone exactly.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer
from tokenizers.processors import ByteLevel

TURN, TEXT, END = MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
LEARNT = "assistant"

_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@cache
def chat_tokenizer(path: str) -> Tokenizer:
    """A byte-level tokenizer with the markers added as single tokens; read once in each worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are the unit of parallel work
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(m, special=True, normalized=False) for m in MARKERS])
    # Offsets must cover white space too.
    tokenizer.post_processor = ByteLevel(trim_offsets=False)
    return tokenizer


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and where each assistant text starts and ends in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        if role == LEARNT:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def loss_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """True for tokens that start inside one of the spans; ``offsets`` are sorted."""
    loss = np.zeros(len(offsets), bool)
    for start, end in spans:
        # A one-tuple sorts before all tokens that start there.
        loss[bisect_left(offsets, (start,)) : bisect_left(offsets, (end,))] = True
    return loss


def format_conversations(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """``conv_id``, ``formatted``, ``ids`` and ``loss`` (one flag for each id) of each conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``, one row for each turn. Turns are sorted by
    number, then role and text, and repeated rows are repeated turns. A null role or text
    is an empty one, turns without a number come first, and rows without a ``conv_id`` form one
    conversation. A conversation is one training example, so it has to fit in a task.
    """
    turns = conversations.select(
        "conv_id",
        F.struct(
            F.coalesce(F.col("turn").cast("bigint"), F.lit(-(1 << 63))).alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        ).alias("turn"),
    )
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                rendered = [render([(t["role"], t["text"]) for t in turns]) for turns in part.column("turns").to_pylist()]
                encoded = tokenizer.encode_batch([r[0] for r in rendered], add_special_tokens=False)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("conv_id"),
                        pa.array([r[0] for r in rendered], pa.string()),
                        pa.array([e.ids for e in encoded], pa.list_(pa.int32())),
                        pa.array([loss_mask(e.offsets, r[1]) for e, r in zip(encoded, rendered, strict=True)], pa.list_(pa.bool_())),
                    ],
                    ["conv_id", "formatted", "ids", "loss"],
                )

    return (
        turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .mapInArrow(run, f"conv_id {kind}, formatted string, ids array<int>, loss array<boolean>")
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def read_loss_text(tokenizer: Tokenizer, ids: np.ndarray, loss: np.ndarray) -> str:
    """All text under the loss mask, decoded from its tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], loss, [False])).astype(np.int8)))
    return "".join(unescape(tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False)) for a, b in edges.reshape(-1, 2))


def conversation_digests(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """What the output of ``format_conversations`` holds when it is read back."""
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_path)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for text, ids, loss in zip(*(batch.column(c) for c in ("formatted", "ids", "loss")), strict=True):
                text = text.as_py()
                turns = read_turns(text)
                learnt = read_loss_text(tokenizer, ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False))
                said = "".join(f"{role}\n{what}\n" for role, what in turns)
                rows.append((len(turns), digest(said), len(learnt), digest(learnt), len(text)))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["conv_id", *names])

    return formatted.mapInArrow(
        run, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
