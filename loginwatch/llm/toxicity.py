"""Scores texts for toxicity with a factorization machine over hashed words.

A text is the set of its words' hashes. Besides a weight, each word has a short vector; the
dot product of two words' vectors is added when both stand in a text. So the model learns
pairs that are worse together than alone, such as an insult and the name of a group, and
needs no weight for each pair.

The model learns from at most ``MOST`` labelled documents of each class, so it has one size
for any corpus; pairs are looked for in ``PAIR_DOCS`` of them. Words in fewer than ``LEAST_DOCS`` are
left out. Scoring covers every word of every text. Repeated rows are scored alike; a labelled
document that comes several times is learnt from as often.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginwatch.llm.labelled import held_out, sample_rows
from loginwatch.llm.words import ALPHANUMERIC, blocks, find_words

MOST = 6000
LEAST_DOCS = 3
FACTORS = 4
EPOCHS = 100
PAIR_DOCS = 4000
PAIR_BLOCK = 1024


class Model(NamedTuple):
    """Sorted word hashes with their weights and vectors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Probabilities for ``n`` texts; ``owner`` names the text of each of ``terms``."""
        if not len(self.terms):
            return np.full(n, 1 / (1 + np.exp(-self.bias)))
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        pairs = np.unique(owner[known].astype(np.int64) * len(self.terms) + at[known])
        return _predict(self.bias, self.weights, self.factors, pairs % len(self.terms), pairs // len(self.terms), n)[0]


def _predict(bias: float, weights: np.ndarray, factors: np.ndarray, term: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities, and the sum of the vectors in each text."""
    linear = np.bincount(owner, weights[term], n)
    vectors = factors[term]
    total = np.stack([np.bincount(owner, v, n) for v in vectors.T], axis=1)
    squares = np.bincount(owner, (vectors**2).sum(axis=1), n)
    raw = bias + linear + ((total**2).sum(axis=1) - squares) / 2
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30))), total


def _surprise(bad: np.ndarray, every: np.ndarray, share: float | np.ndarray) -> np.ndarray:
    """Likelihood ratio of ``bad`` of ``every`` documents being toxic, against a ``share`` of them."""
    part = lambda seen, expected: seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))
    return 2 * (part(bad, every * share) + part(every - bad, every * (1 - share)))


def _telling(bad: np.ndarray, every: np.ndarray, share: float) -> np.ndarray:
    """Words whose documents are toxic too often, or too seldom, for chance.

    A likelihood-ratio test against the overall share. Its bound grows with the number of
    words tested, so that about one passes by chance.
    """
    tests = np.log(max(len(every), 3))
    return _surprise(bad, every, share) > 2 * tests - np.log(4 * np.pi * tests)


def _in_telling_pairs(term: np.ndarray, owner: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """Words that, together with some other word, tell more than either does alone.

    The documents with both words are held against the share of label 1 among those with one of
    them, for each of the two. Words are compared in blocks, so memory doesn't grow with their
    square. A word in too few documents can't pass and is left out before.
    """
    every, bad = np.bincount(term, minlength=size), np.bincount(term, labels[owner], size)
    tests = 2 * np.log(max(size, 3))
    bound = 2 * tests - np.log(4 * np.pi * tests)
    # Where chance gives label 1 (or 0) to half of the documents, this many must agree.
    common = np.flatnonzero(every >= bound / (2 * np.log(2)))
    place = np.full(size, -1)
    place[common] = np.arange(len(common))
    share, found = bad[common] / every[common], np.zeros(size, bool)
    kept = place[term] >= 0
    column, row = place[term[kept]], owner[kept]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]

    def block(at: int) -> np.ndarray:
        lo, hi = np.searchsorted(column, [at, at + PAIR_BLOCK])
        out = np.zeros((len(labels), min(PAIR_BLOCK, len(common) - at)), np.float32)
        out[row[lo:hi], column[lo:hi] - at] = 1
        return out

    for i in range(0, len(common), PAIR_BLOCK):
        left = block(i)
        left_bad = left[labels == 1]
        for j in range(i, len(common), PAIR_BLOCK):
            right = left if i == j else block(j)
            both, both_bad = left.T @ right, left_bad.T @ right[labels == 1]
            a, b = np.nonzero(both >= bound / (2 * np.log(2)))
            n, n_bad = both[a, b].astype(float), both_bad[a, b].astype(float)
            telling = (i + a != j + b) & (_surprise(n_bad, n, share[i + a]) > bound) & (_surprise(n_bad, n, share[j + b]) > bound)
            found[common[i + a[telling]]] = found[common[j + b[telling]]] = True
    return found


def fit(documents: list[np.ndarray], labels: np.ndarray) -> Model:
    """Learns from the distinct word hashes of each document.

    Words that don't tell the classes apart, alone or in a pair, are left out; gradient steps on
    all documents fit the weights and vectors of the others together.
    Without both classes, the score is the share of label 1.
    """
    n = len(documents)
    if not n or labels.min() == labels.max():
        share = (labels.sum() + 0.5) / (n + 1) if n else 0.5
        return Model(np.zeros(0, np.uint64), float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, FACTORS)))
    owner = np.repeat(np.arange(n), [len(d) for d in documents])
    terms, term, seen = np.unique(np.concatenate(documents), return_inverse=True, return_counts=True)
    number = np.cumsum(seen >= LEAST_DOCS) - 1
    kept = seen[term] >= LEAST_DOCS
    terms, term, owner = terms[seen >= LEAST_DOCS], number[term[kept]], owner[kept]
    size = len(terms)
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / n  # both classes count alike
    bad = np.bincount(term, labels[owner], size)
    every = np.bincount(term, minlength=size)
    step = -(-n // PAIR_DOCS)
    near = owner % step == 0
    used = _telling(bad, every, labels.mean()) | _in_telling_pairs(term[near], owner[near] // step, labels[::step], size)
    factors = np.random.default_rng(0).normal(0, 0.01, (size, FACTORS))
    keep = used[term]
    term, owner = (np.cumsum(used) - 1)[term[keep]], owner[keep]
    terms, weights, factors = terms[used], np.zeros(int(used.sum())), factors[used]
    bias, size = 0.0, int(used.sum())
    speed = [0.0, np.zeros(size), np.zeros((size, FACTORS))]
    for _ in range(EPOCHS if size else 0):
        chance, total = _predict(bias, weights, factors, term, owner, n)
        error = (chance - labels) * weight
        by_term = error[owner]
        steps = [
            error.sum(),
            np.bincount(term, by_term, size) + 1e-5 * weights,
            np.stack([np.bincount(term, by_term * (total[owner, f] - factors[term, f]), size) for f in range(FACTORS)], axis=1) + 1e-4 * factors,
        ]
        speed = [s + g * g for s, g in zip(speed, steps, strict=True)]
        move = [0.1 * g / np.sqrt(s + 1e-12) for g, s in zip(steps, speed, strict=True)]
        bias, weights, factors = bias - move[0], weights - move[1], factors - move[2]
    return Model(terms, float(bias), weights, factors)


def _term_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch, "text"):
            found = find_words(part.column("text").to_pylist(), ALPHANUMERIC)
            sets = [np.unique(found.hashes[a:b]).view(np.int64) for a, b in zip(found.first, found.first[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(sets, pa.list_(pa.int64()))], ["label", "terms"])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Fits a model to the ``toxic`` column of ``labels`` (0 or 1, by ``doc_id``)."""
    marked = labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("int").alias("label"))
    chosen = sample_rows(marked.groupBy("doc_id").agg(F.max("label").alias("label")), "label", MOST)
    # At most two times MOST short rows.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("label", "text")
    rows = texts.mapInArrow(_term_sets, "label int, terms array<bigint>").toArrow()
    terms = [t.values.to_numpy().view(np.uint64) for t in rows.column("terms")]
    return fit(terms, rows.column("label").to_numpy().astype(float))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for each
    row of ``docs``. Null and empty texts get the score of a text without known words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                found = find_words(part.column("text").to_pylist(), ALPHANUMERIC)
                owner = np.repeat(np.arange(part.num_rows), np.diff(found.first))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(found.hashes, owner, part.num_rows))], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learnt from the ``labels`` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return score_toxicity(docs, train_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet")))
