"""Byte-level byte-pair encoding with a vocabulary of ranks, and its exact reversal.

The vocabulary file holds, for each token, its bytes in base 64 and its rank, which is its id.
Encoding joins the neighbours whose union has the lowest rank until no union is a token. The
sentencepiece library does the same with scores, so a model is written straight from the ranks:

* each byte ``b`` is the character ``256 + b``, and each token the text of its bytes;
* a token's score is its rank with a minus sign, and its number in the model is its rank;
* texts are not normalised in any way.

A text is first cut by the split pattern, and each piece is encoded by itself. Pieces recur, so
each worker remembers the ids of those it met lately.

A null text is an empty one and has no ids. Rows with equal ids or texts are encoded each by
itself, and an empty table gives an empty one.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginwatch.llm.remembered import Remembered
from loginwatch.llm.words import blocks

# The public split pattern of this family of vocabularies.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
REMEMBERED = 250_000
_CHARACTERS = {b: 256 + b for b in range(256)}


def _characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_CHARACTERS)


# --- the model file, a protocol buffer -----------------------------------------------------


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _score(field: int, value: float) -> bytes:
    return _varint(field << 3 | 5) + struct.pack("<f", value)


def _block(field: int, content: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(content)) + content


def model_of_ranks(tokens: list[bytes]) -> bytes:
    """A sentencepiece model that encodes by the ranks of ``tokens``, which are their places."""
    pieces = [_block(1, _block(1, _characters(token).encode()) + _score(2, -rank)) for rank, token in enumerate(tokens)]
    unknown = _block(1, _block(1, b"<unk>") + _number(3, 2))  # the library requires one
    trainer = _number(3, 2) + _number(4, len(tokens) + 1) + _number(40, len(tokens))  # kind: byte pairs; size; the unknown piece
    normalizer = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)  # no added, removed or escaped space
    return b"".join([*pieces, unknown, _block(2, trainer), _block(3, normalizer)])


class BytePairs:
    """Encodes texts to ids, and ids to bytes."""

    def __init__(self, ranks_path: str) -> None:
        with open(ranks_path, "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        self.tokens = [ranks[i] for i in range(len(ranks))]
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_of_ranks(self.tokens))
        self.known: Remembered[str, bytes] = Remembered(self._learn, REMEMBERED)

    def _learn(self, pieces: list[str]) -> list[bytes]:
        encoded = self.model.encode([_characters(p.encode()) for p in pieces], num_threads=1)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [PATTERN.findall(text) for text in texts]
        ids = iter(self.known.of(list(chain.from_iterable(split))))
        return [b"".join(islice(ids, len(pieces))) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_pairs(ranks_path: str) -> BytePairs:
    """One encoder for each worker process and vocabulary."""
    return BytePairs(ranks_path)


# --- on tables -----------------------------------------------------------------------------


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit integers) of each row of ``docs``.

    All workers must be able to read ``ranks_path``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                ids = byte_pairs(ranks_path).encode([text or "" for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id bigint, ids binary")


def decode_ids(rows: DataFrame, ranks_path: str) -> DataFrame:
    """``rows`` of ``doc_id`` and ``ids`` with the bytes that the ids stand for, as ``decoded``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "ids"):
                decoded = [byte_pairs(ranks_path).decode(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return rows.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, decoded binary")


def document_byte_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of the ids of each document, and the digest of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
