"""Groups spelling variants: words that differ by one inserted, deleted or replaced character.

Pairs are found by composing finite-state machines: an acceptor of the vocabulary, a transducer
that makes one edit, and the acceptor again. A pair is a path that both acceptors accept.

The vocabulary is never held whole. An edit in one half of a word leaves the other half alone,
so both words of a pair share that half, and with it a state of the acceptor from which only the
edited half is left to read. Words are dealt by such states:

* a word joins the groups of its own length and, as the longer word of a pair, those of one less;
* each group has its own minimal acceptor of what is left to read, and lists the pairs whose first
  difference lies there, so every pair comes from exactly one group;
* a group of more than ``CROWDED`` words is dealt again by the halves of what is left, until it is
  small or a single place is left, which few words can share.

A variant's form is its most frequent near word if that is at least ``TIMES`` as frequent; forms
are followed to the root. A null or empty text has no words, repeated rows count each time, and
an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginwatch.llm.rows import Scratch, stored

LETTERS = "[A-Za-z\\u00C0-\\u00FF]"
SHORTEST, FEWEST, TIMES = 7, 2, 10
SLIPS = 31
CROWDED = 20_000
PAIRS = 50_000
# Where a group's words differ: they have `size` characters (or one more), and places `low` up to
# `high` are left to read. `fixed` is the rest of the word.
GROUP = ["size", "low", "high", "fixed"]


# --- the vocabulary ------------------------------------------------------------------------


def with_slips(docs: DataFrame) -> DataFrame:
    """The longer words of each document, one in ``SLIPS`` of them with a character left out.

    The checksum of id and word tells which, so a document always misspells a word alike.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    runs = F.regexp_extract_all("text", F.lit(f"({LETTERS}{{{SHORTEST},}})"), 1)
    words = docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", F.translate("run", upper, lower).alias("run"))
    words = words.withColumn("sum", F.crc32(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "run")))
    cut = F.expr("concat(substring(run, 1, int(sum % length(run))), substring(run, int(sum % length(run)) + 2))")
    return words.select(F.when(F.col("sum") % SLIPS == 0, cut).otherwise(F.col("run")).alias("word"))


def vocabulary(words: DataFrame) -> DataFrame:
    """Each word of at least ``SHORTEST`` characters that occurs ``FEWEST`` times or more, and how often (``n``)."""
    counted = words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= FEWEST)


# --- groups of words that share a state -----------------------------------------------------


def _halves(rows: DataFrame) -> DataFrame:
    """Each row once for each half of the places left to read, with what is then fixed."""
    middle = "int((low + high) div 2)"
    halves = F.explode(F.expr(f"array(struct(low, {middle} AS high), struct({middle} AS low, high))"))
    fixed = F.expr("concat(substring(word, 1, low), ':', substring(word, high + 1 + length(word) - size))")
    return rows.select("word", "n", "size", halves.alias("half")).select("word", "n", "size", "half.*").withColumn("fixed", fixed)


def shared_states(words: DataFrame, scratch: Scratch, crowded: int) -> DataFrame:
    """``words`` dealt to groups that hold both words of each pair."""
    roles = F.explode(F.expr(f"filter(array(length(word), length(word) - 1), s -> s >= {SHORTEST})"))
    waiting = _halves(words.withColumn("size", roles).withColumns({"low": F.lit(0), "high": F.col("size")}))
    ready = None
    while True:
        sizes = waiting.where("high - low > 1").groupBy(*GROUP).count()
        large = scratch.store(sizes.where(F.col("count") > crowded).select(*GROUP))
        small = waiting.join(large, GROUP, "left_anti") if not large.isEmpty() else waiting
        ready = small if ready is None else ready.unionByName(small)
        if large.isEmpty():
            return ready
        waiting = _halves(waiting.join(large, GROUP, "left_semi"))


class Acceptor:
    """The minimal acceptor of some words, given in order: equal states are one."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        self.final: list[bool] = []
        self.steps: list[dict[str, int]] = []
        self.paths: list[int] = []
        self._states: dict[tuple, int] = {}
        self._shared: dict[tuple[int, int, int], list[str]] = {}
        self.start = self._state(0, len(words), 0)

    def _state(self, first: int, last: int, read: int) -> int:
        """The state after ``read`` characters, from which the rest of ``words[first:last]`` is accepted."""
        final = len(self.words[first]) == read
        steps, at = {}, first + final
        while at < last:
            character, begin = self.words[at][read], at
            while at < last and self.words[at][read] == character:
                at += 1
            steps[character] = self._state(begin, at, read + 1)
        key = (final, *steps.items())
        if key not in self._states:
            self._states[key] = len(self.steps)
            self.final.append(final)
            self.steps.append(steps)
            self.paths.append(last - first)
        return self._states[key]

    def shared(self, a: int, b: int, length: int) -> list[str]:
        """What both states accept, of the given length."""
        if not length:
            return [""] if self.final[a] and self.final[b] else []
        key = (a, b, length)
        if key not in self._shared:
            other = self.steps[b]
            self._shared[key] = [c + rest for c, to in self.steps[a].items() if c in other for rest in self.shared(to, other[c], length - 1)]
        return self._shared[key]

    def one_edit(self, length: int, at_end: bool) -> Iterator[tuple[str, str]]:
        """Accepted pairs of a word of ``length`` and one that has a character replaced or inserted.

        The pair's first difference counts, so each comes once. With ``at_end``, a character may
        also be added at the end.
        """
        todo = [(self.start, "", length)]
        while todo:
            state, read, left = todo.pop()
            steps = list(self.steps[state].items())
            if left:
                for i, (c, to) in enumerate(steps):
                    for d, other in steps[i + 1 :]:
                        for rest in self.shared(to, other, left - 1):
                            yield read + c + rest, read + d + rest
                    if self.paths[to] > 1:
                        todo.append((to, read + c, left - 1))
            if left or at_end:
                for c, to in steps:
                    for rest in self.shared(state, to, left):
                        if rest[:1] != c:
                            yield read + rest, read + c + rest


def near_words(grouped: DataFrame) -> DataFrame:
    """Pairs of near words (``a``, ``b``) and how often each occurs, from groups of :func:`shared_states`."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in (*GROUP, "word", "n")), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for (size, low, high, fixed), members in groupby(rows(batches), key=lambda row: row[:4]):
            counts = {word[low : high + len(word) - size]: n for *_, word, n in members}
            if len(counts) < 2:
                continue
            before, after = fixed.split(":")
            for a, b in Acceptor(sorted(counts)).one_edit(high - low, at_end=high == size):
                found.append((before + a + after, counts[a], before + b + after, counts[b]))
                if len(found) == PAIRS:
                    yield _table(found)
                    found = []
        yield _table(found)

    dealt = grouped.repartition(*GROUP).sortWithinPartitions(*GROUP)
    return dealt.select(*GROUP, "word", "n").mapInArrow(run, "a string, n_a bigint, b string, n_b bigint")


def _table(found: list[tuple]) -> pa.RecordBatch:
    kinds = {"a": pa.string(), "n_a": pa.int64(), "b": pa.string(), "n_b": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds.values())], list(kinds))


# --- forms and roots ------------------------------------------------------------------------


def _near(word: str, n: str, near: str, near_n: str) -> Column:
    return F.struct(F.col(word).alias("word"), F.col(n).alias("n"), F.struct((-F.col(near_n)).alias("n"), F.col(near).alias("word")).alias("near"))


def with_forms(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """``words`` with the number of near words and the form of each."""
    both = pairs.select(F.explode(F.array(_near("a", "n_a", "b", "n_b"), _near("b", "n_b", "a", "n_a"))).alias("row")).select("row.*")
    alone = words.select("word", "n", F.lit(None).cast(both.schema["near"].dataType).alias("near"))
    merged = both.union(alone).groupBy("word", "n").agg(F.count("near").alias("n_near"), F.min("near").alias("near"))
    frequent = -F.col("near.n") >= TIMES * F.col("n")
    return merged.select("word", F.when(frequent, F.col("near.word")).alias("form"), "n", "n_near", F.when(frequent, -F.col("near.n")).alias("form_n"))


def with_roots(words: DataFrame, scratch: Scratch) -> DataFrame:
    """``words`` with the last word that each reaches over forms.

    Each round follows as many forms again as all before it. A form is ``TIMES`` as frequent as
    its variant, so a few rounds reach the end.
    """
    roots = scratch.store(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = scratch.store(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("on")))
        roots = followed.select("word", "root")
        if followed.where("on").isEmpty():
            return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Near words, form and root of each row of ``words`` (``word``, ``n``), whose words are distinct."""
    with Scratch(words.sparkSession) as scratch:
        known = scratch.store(words)
        formed = scratch.store(with_forms(known, near_words(shared_states(known, scratch, crowded))))
        return stored(with_roots(formed, scratch).select("word", "form", "root", "n", "n_near", "form_n"))


def document_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Spelling variants among the words of the ``documents`` table, some of which lack a character."""
    return spelling_variants(vocabulary(with_slips(spark.read.parquet(f"{tables}/documents.parquet"))))
