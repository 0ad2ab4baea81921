"""Predicts the language of texts with unigram models over a public vocabulary of pieces.

Each language has a probability for every piece. A word can be cut into pieces in many
ways; its probability is the sum over all of them, which a forward pass computes without
listing any. The language under which a text is likeliest wins.

Piece probabilities are learnt by expectation maximization: a forward and a backward pass
count how often each piece is used, over all ways to cut the training words. Training takes
at most ``MOST_DOCS`` documents of each language, and their ``MOST_WORDS`` commonest words.

All passes run on many words at once, grouped by length. Runs of more than ``STRETCH`` letters
are scored stretch by stretch, so memory doesn't grow with them, and are not learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loginwatch.llm.labelled import held_out, sample_rows
from loginwatch.llm.words import blocks

MOST_DOCS = 500
MOST_WORDS = 10_000
ROUNDS = 4
LONGEST_PIECE = 16
STRETCH = 1_000
SPACE = "▁"
# The share of all piece probability that every character has by itself, known or not.
FLOOR = 1e-7
CACHE = 200_000
UNKNOWN = "und"

_BASE = np.uint64(0x100000001B3)


def piece_hashes(pieces: list[str]) -> np.ndarray:
    """A hash of each string of at most ``LONGEST_PIECE`` characters."""
    out = np.zeros(len(pieces), np.uint64)
    for i, piece in enumerate(pieces):
        value = 0
        for c in piece:
            value = (value * int(_BASE) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
        out[i] = value
    return out


def read_pieces(path: str) -> list[str]:
    """The pieces of a sentencepiece vocabulary that are text, and short enough."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return sorted(
        piece for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) and len(piece := model.id_to_piece(i)) <= LONGEST_PIECE
    )


class Lattice:
    """All ways to cut words of one length into pieces of a vocabulary."""

    def __init__(self, words: list[str], hashes: np.ndarray) -> None:
        """``hashes``: sorted hashes of the vocabulary."""
        self.size, self.words = len(words[0]), len(words)
        codes = np.array(words, f"<U{self.size}").view(np.uint32).reshape(len(words), self.size).astype(np.uint64) + np.uint64(1)
        # For each end: start, words that have a piece there, and these pieces.
        self.arcs: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[] for _ in range(self.size + 1)]
        value = np.zeros((self.size, len(words)), np.uint64)
        for length in range(1, min(self.size, LONGEST_PIECE) + 1):
            value = value[: self.size - length + 1] * _BASE + codes.T[length - 1 :]
            at = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
            start, word = np.nonzero(hashes[at] == value)
            piece = at[start, word]
            edges = [0, *(np.flatnonzero(np.diff(start)) + 1).tolist(), len(start)]
            for a, b in zip(edges, edges[1:], strict=False):
                if b > a:
                    self.arcs[start[a] + length].append((int(start[a]), word[a:b], piece[a:b]))

    def forward(self, chances: np.ndarray, known: np.ndarray | None = None) -> np.ndarray:
        """For each prefix and word, the logarithm of the sum over all cuts. ``chances``: a row
        for each piece; columns are languages. ``known``: the results of the first prefixes, if
        the words are later stretches of longer ones.

        Sums are taken relative to the prefix before, so words of any length keep their precision.
        """
        total = np.zeros((self.size + 1, self.words, chances.shape[1]))
        first = 1 if known is None else len(known)
        if known is not None:
            total[:first] = known
        for end in range(first, self.size + 1):
            last = total[end - 1]
            step = np.full_like(last, FLOOR)
            for start, word, piece in self.arcs[end]:
                step[word] += chances[piece] if start == end - 1 else np.exp(total[start][word] - last[word]) * chances[piece]
            total[end] = last + np.log(step)
        return total

    def count(self, chances: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``times``; one language."""
        before = self.forward(chances)[:, :, 0]
        cut = np.zeros_like(before)  # how often a piece is expected to end here
        cut[self.size] = times
        pieces, shares = [np.zeros(0, np.int64)], [np.zeros(0)]
        for end in range(self.size, 0, -1):
            cut[end - 1] += cut[end] * np.exp(before[end - 1] - before[end]) * FLOOR
            for start, word, piece in self.arcs[end]:
                share = cut[end][word] * np.exp(before[start][word] - before[end][word]) * chances[piece, 0]
                cut[start][word] += share
                pieces.append(piece)
                shares.append(share)
        return np.bincount(np.concatenate(pieces), np.concatenate(shares), len(chances))


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Positions and words of each length."""
    sizes = np.array([len(w) for w in words], np.int64)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        many = max(1, 400_000 // int(size))
        for i in range(0, len(at), many):
            yield at[i : i + many], [words[j] for j in at[i : i + many]]


def split_words(text: str | None) -> list[str]:
    """Runs of letters in lower case, each with the sign for a word's start."""
    lower = (text or "").lower()
    words = lower.split() if lower.isascii() and lower.isalpha() else "".join(c if c.isalpha() else " " for c in lower).split()
    return [SPACE + w for w in words]


class Model(NamedTuple):
    languages: list[str]
    hashes: np.ndarray
    chances: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.zeros((len(words), len(self.languages)))
        for at, same in by_length(words):
            known = None
            # No piece reaches back over more than the letters that two stretches share.
            for start in range(0, max(1, len(same[0]) - LONGEST_PIECE), STRETCH - LONGEST_PIECE):
                stretches = [word[start : start + STRETCH] for word in same]
                known = Lattice(stretches, self.hashes).forward(self.chances, known)[-LONGEST_PIECE - 1 :]
            out[at] = known[-1]
        return out


def fit(pieces: list[str], words: dict[str, dict[str, int]]) -> Model:
    """Learns from the words of each language and how often they occur."""
    hashes = piece_hashes(pieces)
    hashes.sort()
    languages = sorted(words)
    chances = np.zeros((len(hashes) + 1, len(languages)))
    for column, language in enumerate(languages):
        told = words[language]
        groups = [(Lattice(same, hashes), np.array(list(told.values()), float)[at]) for at, same in by_length(list(told))]
        own = np.full((len(hashes) + 1, 1), 1 / len(hashes))
        own[-1] = 0
        for _ in range(ROUNDS):
            used = sum((g.count(own, times) for g, times in groups), np.zeros(len(own)))
            own[:-1, 0] = (used[:-1] + 0.01) / (used[:-1].sum() + 0.01 * len(hashes))
        chances[:, column] = own[:, 0]
    return Model(languages, hashes, chances)


def train_languages(docs: DataFrame, vocabulary: str) -> Model:
    """Learns from ``text`` and ``lang`` of ``docs``; ``vocabulary`` is a sentencepiece file."""
    chosen = sample_rows(docs.select("doc_id", "lang").distinct(), "lang", MOST_DOCS)
    words = F.udf(lambda text: split_words(text), "array<string>")
    # A few hundred short rows for each language.
    counted = (
        docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"])
        .select("lang", F.explode(words("text")).alias("word")).where(F.length("word") <= STRETCH).groupBy("lang", "word").count()
        .withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(F.desc("count"), "word"))).where(F.col("rank") <= MOST_WORDS)
    )
    told: dict[str, dict[str, int]] = {}
    for row in counted.select("lang", "word", "count").toArrow().to_pylist():
        told.setdefault(row["lang"], {})[row["word"]] = row["count"]
    return fit(read_pieces(vocabulary), told)


def predict_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for each row of ``docs``.

    The score is the probability of the predicted language, given the text. A text that is
    null or has no letter is ``und`` with score 0, and so is every text if no language was
    learnt. Ties go to the first language by name.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)))
        for batch in batches:
            for part in blocks(batch, "text"):
                if len(number) > CACHE:
                    number, scores = {}, scores[:0]
                texts = [split_words(t) for t in part.column("text").to_pylist()]
                new = list({w for words in texts for w in words if w not in number})
                number.update(zip(new, range(len(number), len(number) + len(new)), strict=True))
                scores = np.concatenate((scores, model.word_scores(new)))
                total = np.array([scores[[number[w] for w in words]].sum(axis=0) for words in texts])
                best = total.argmax(axis=1) if model.languages else np.zeros(len(texts), int)
                sure = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1) if model.languages else best
                known = [bool(words) and bool(model.languages) for words in texts]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], pa.string()),
                        pa.array([float(s) if k else 0.0 for s, k in zip(sure, known, strict=True)], pa.float64()),
                    ],
                    ["doc_id", "lang_pred", "score"],
                )

    named = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")
    return named.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of the ``documents`` table."""
    import os

    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return predict_languages(docs, train_languages(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
