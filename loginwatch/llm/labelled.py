"""Held-out rows and bounded samples for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

FOLDS = 5
RANGES = 1024


def held_out(doc_id: Column) -> Column:
    """True for a fifth of the ids, which no classifier learns from. A null id is not held out."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(FOLDS)) == 0, F.lit(False))


def sample_rows(rows: DataFrame, by: str, most: int) -> DataFrame:
    """At most ``most`` rows for each value of ``by``, the same ones on every run.

    Rows that are held out, or lack an id or a value, are never taken. The rows of a value are
    dealt to ``RANGES`` ranges of their ids' hashes and counted. All of the first ranges are
    taken, and only in the last one needed does the order count, so a value that most rows have
    is spread over many tasks.
    """
    open_rows = rows.where(F.col("doc_id").isNotNull() & F.col(by).isNotNull() & ~held_out(F.col("doc_id")))
    dealt = open_rows.withColumn("range", F.pmod(F.xxhash64("doc_id"), F.lit(RANGES)))
    counts = dealt.groupBy(by, "range").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(W.partitionBy(by).orderBy("range")) - F.col("n")
    needed = counts.withColumn("before", before).where(F.col("before") < most).drop("n")
    rank = F.row_number().over(W.partitionBy(by, "range").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ranked = dealt.join(needed, [by, "range"]).withColumn("rank", rank)
    return ranked.where(F.col("before") + F.col("rank") <= most).select(*rows.columns)
