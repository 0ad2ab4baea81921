"""Quality rules as a short-circuit cascade.

A document is kept when no rule rejects it, so the rules may run in any order, and the
first rejection ends the work on a text. Each task tries all rules on its first ``SAMPLE``
texts, measures what a rule costs and how often it rejects, and then runs the rules in
order of rejections per second. The order changes the time and never the verdict.

What rules look at (words, lines, letters) is computed when first asked for and then kept,
so a text rejected by a cheap rule is never split into lines or three-word windows.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE = 256
MIN_WORDS = 50
SPACE = b"\t\n\v\f\r "
SYMBOLS = b"#*$%&|<>"


class Text:
    """A text and what rules ask about it. A missing text is an empty one."""

    def __init__(self, text: str | None) -> None:
        self.text = text or ""
        self.data = self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - (len(self.data) - len(self.data.translate(None, SPACE)))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.data.split(b"\n") if line.strip(SPACE)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any three-word window that the text holds more than once."""
        if len(self.words) < 4:
            return 0
        numbers: dict[bytes, int] = {}
        word = np.fromiter((numbers.setdefault(w, len(numbers)) for w in self.words), np.int64, len(self.words))
        pair = np.unique(word[:-1] * len(numbers) + word[1:], return_inverse=True)[1]
        _, window, times = np.unique(pair[:-1] * len(numbers) + word[2:], return_inverse=True, return_counts=True)
        repeated = times[window] > 1
        covered = np.zeros(len(word), bool)
        for shift in range(3):
            covered[shift : len(word) - 2 + shift] |= repeated
        return int(covered.sum())

    @cached_property
    def letters(self) -> int:
        return sum(map(str.isalpha, self.text))


def too_short(t: Text) -> bool:
    return len(t.words) < MIN_WORDS


def too_repetitive(t: Text) -> bool:
    """More than half of the words stand in repeated three-word windows."""
    return 100 * t.n_repeat_words > 50 * len(t.words)


def too_many_symbols(t: Text) -> bool:
    """Markup and table residue: over one symbol for each four words."""
    return 4 * t.n_symbols > len(t.words)


def repeated_lines(t: Text) -> bool:
    """Over half of the lines are copies of earlier ones."""
    return 2 * t.n_dup_lines > len(t.lines)


def odd_word_length(t: Text) -> bool:
    """Words that average under 2 or over 20 characters are not prose."""
    return not 2 * len(t.words) <= t.word_chars <= 20 * len(t.words)


def shouting(t: Text) -> bool:
    """Over half of the characters in words are capital letters."""
    return 2 * sum(map(str.isupper, t.text)) > t.word_chars


def few_letters(t: Text) -> bool:
    """Under half of the characters in words are letters."""
    return 2 * t.letters < t.word_chars


RULES: tuple[Callable[[Text], bool], ...] = (
    too_short, too_repetitive, too_many_symbols, repeated_lines, odd_word_length, shouting, few_letters,
)


class Cascade:
    """Runs rules until one rejects, in an order learnt from the first texts."""

    def __init__(self, rules: tuple[Callable[[Text], bool], ...] = RULES, sample: int = SAMPLE) -> None:
        self.rules = list(rules)
        self.left = sample
        self.seconds = dict.fromkeys(rules, 1e-9)
        self.rejected = dict.fromkeys(rules, 0)

    def keeps(self, text: Text) -> bool:
        if not self.left:
            return not any(rule(text) for rule in self.rules)
        kept = True
        for rule in self.rules:
            fresh = Text(text.text)  # each rule pays for all that it needs
            began = time.perf_counter()
            rejects = rule(fresh)
            self.seconds[rule] += time.perf_counter() - began
            self.rejected[rule] += rejects
            kept &= not rejects
        self.left -= 1
        if not self.left:
            self.rules.sort(key=lambda r: self.rejected[r] / self.seconds[r], reverse=True)
        return kept


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes all rules, with all their columns.

    Null and empty texts are too short. Repeated rows get the same verdict.
    """

    @F.arrow_udf("boolean")
    def good(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cascade = Cascade()
        for batch in texts:
            yield pa.array([cascade.keeps(Text(t.as_py())) for t in batch], pa.bool_())

    return docs.where(good(F.col("text")))


MEASURES = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict for each row of ``docs`` (``doc_id``, ``text``).

    ``base_failed``: the text is too short or too repetitive; ``kept``: no rule rejects it.
    A null text has no words and fails. Other columns are ignored.
    """
    names = ["doc_id", "n_words", *MEASURES, "base_failed", "kept"]
    base = (too_short, too_repetitive)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(tuple(r for r in RULES if r not in base))
        for batch in batches:
            rows = []
            for t in batch.column("text"):
                text = Text(t.as_py())
                failed = any(rule(text) for rule in base)
                rows.append((len(text.words), *(getattr(text, m) for m in MEASURES), failed, not failed and cascade.keeps(text)))
            columns = zip(*rows, strict=True) if rows else [()] * 7
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names)

    schema = "doc_id bigint, n_words bigint, " + ", ".join(f"{m} bigint" for m in MEASURES) + ", base_failed boolean, kept boolean"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality report of the ``documents`` table."""
    return quality_report(spark.read.parquet(f"{tables}/documents.parquet"))
