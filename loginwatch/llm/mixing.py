"""Mixes sources to target weights along a training curriculum.

Each source has a token target, and a schedule that says how its demand changes over
training: the rate starts at ``rate`` times its mean and moves in a straight line to
``2 - rate`` times. The integral of the schedule is the source's cumulative demand. A
document that begins after a share ``q`` of its source's target is due at the training
time at which the demand reaches ``q``; inverting the integral gives that time in closed
form. Sorting all documents by it gives the training order.

Running sums over a source are taken in two levels. Documents are dealt by hash to
``CELLS`` cells of their source; cells are summed first, and then documents within their
cell. So a source with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loginwatch.session import cut_lineage

CELLS = 4096
WEIGHTS = (5, 2, 1)
RATES = (1.5, 1.0, 0.5)
SHARE = 1.5
PASSES = 2


def _cycle(values: tuple[float, ...], number: Column) -> Column:
    return F.element_at(F.array(*(F.lit(float(v)) for v in values)), (number % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Targets of sources from ``source`` and ``source_size``.

    Together they are ``SHARE`` times all sizes, dealt by weight. A target stops at
    ``PASSES`` times its source's size, and what is left over goes to the other sources
    by weight. The result is a common level: each target is the smaller of its limit and
    level times weight. Weights and rates repeat over the sources by name, null last.
    """
    number = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = sizes.select(
        "source", "source_size", _cycle(WEIGHTS, number).alias("weight"), _cycle(RATES, number).alias("rate"),
        (PASSES * F.col("source_size")).alias("most"),
    )
    full = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = full.rowsBetween(W.unboundedPreceding, -1), full.rowsBetween(0, W.unboundedFollowing)
    every = W.partitionBy()
    # Sources reach their limit in this order; the level is set by those that don't.
    level = (SHARE * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after)
    ranked = listed.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < F.col("most"))
    common = F.min_by(F.when(F.col("open"), F.col("level")), F.when(F.col("open"), F.col("most") / F.col("weight"))).over(every)
    return ranked.select(
        "source", "source_size", "rate",
        F.least(F.col("most").cast("double"), F.coalesce(common * F.col("weight"), F.col("most").cast("double"))).alias("target"),
    )


def due(share: Column, rate: Column) -> Column:
    """Training time (0 to 1) at which a source's demand reaches ``share`` of its target.

    Demand up to time t is rate * t + (1 - rate) * t * t.
    """
    curve = 1 - rate
    root = F.sqrt(F.greatest(F.lit(0.0), rate * rate + 4 * curve * share))
    return F.when(curve == 0, share).otherwise(2 * share / F.greatest(rate + root, F.lit(1e-12)))


def shuffled() -> Column:
    """A hash that shuffles the rows of a source. The text counts, so rows without an id spread too."""
    return F.xxhash64("doc_id", "source", F.crc32("text"))


def mixing_plan(docs: DataFrame) -> DataFrame:
    """How often and when each row of ``docs`` is trained on.

    Reads ``doc_id``, ``source`` and ``text``; returns ``doc`` (the whole row), ``doc_id``,
    ``size`` (words of the text), ``source_size``, ``target``, ``taken`` (words, repeats
    counted) and ``due`` (a list with the training time of each pass that takes the
    document). A pass takes a document if its middle lies below the target, so a source
    misses its target by half a document at most. Null texts have no words; rows without a
    source form one. Repeated rows are separate documents. Reruns agree.
    """
    order = shuffled()
    rows = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").cast("bigint").alias("doc_id"), "source",
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size"),
        order.alias("order"), F.pmod(F.crc32(order.cast("string")), F.lit(CELLS)).cast("int").alias("cell"), F.crc32("text").alias("crc"),
    )
    cells = cut_lineage(rows.groupBy("source", "cell").agg(F.sum("size").alias("cell_size")))
    targets = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")))
    starts = F.sum("cell_size").over(W.partitionBy("source").orderBy("cell")) - F.col("cell_size")
    offsets = cut_lineage(
        cells.withColumn("offset", starts).alias("c").join(targets.alias("t"), F.expr("c.source <=> t.source"))
        .select(F.col("c.source").alias("from_source"), F.col("cell").alias("from_cell"), "offset", "source_size", "target", "rate")
    )
    within = F.sum("size").over(W.partitionBy("source", "cell").orderBy("order", "doc_id", "size", "crc").rowsBetween(W.unboundedPreceding, 0))
    placed = (
        rows.join(offsets, F.col("source").eqNullSafe(F.col("from_source")) & (F.col("cell") == F.col("from_cell")))
        .withColumn("start", F.col("offset") + within - F.col("size"))
    )
    starts = F.array(*(F.col("start") + i * F.col("source_size") for i in range(PASSES)))
    taken = F.filter(starts, lambda s: s + F.col("size") / 2 < F.col("target"))
    return placed.select(
        "doc", "doc_id", "size", "source_size", "target", (F.size(taken) * F.col("size")).alias("taken"),
        F.transform(taken, lambda s: due(s / F.col("target"), F.col("rate"))).alias("due"),
    )


def in_order(passes: DataFrame) -> DataFrame:
    """``passes``, sorted by the training time ``at``. The hash parts documents that are due at the same time."""
    keys = ["at", F.xxhash64("doc_id"), "doc_id"]
    return passes.repartitionByRange(*keys).sortWithinPartitions(*keys)


def training_order(docs: DataFrame) -> DataFrame:
    """The rows to train on, repeats included, with the columns of ``docs``, sorted by the
    training time at which they are due."""
    return in_order(mixing_plan(docs).select("doc", F.explode("due").alias("at"), "doc_id")).select("doc.*")


def with_places(passes: DataFrame) -> DataFrame:
    """Numbers ``passes`` from 0 in training order (``place``)."""
    # An id holds the number of its partition above 33 bits for the row.
    ordered = cut_lineage(in_order(passes)).withColumn("id", F.monotonically_increasing_id())
    ordered = ordered.withColumn("part", F.shiftright("id", 33))
    parts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    starts = parts.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("first"))
    place = F.col("first") + F.col("id") - F.shiftleft("part", 33)
    return ordered.join(F.broadcast(starts), "part").withColumn("place", place).drop("id", "part", "first")


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """What the mix takes of each row of the ``documents`` table, when in training it is due, and
    its ``places`` among all that is trained on, in training order."""
    plan = mixing_plan(spark.read.parquet(f"{tables}/documents.parquet"))
    plan = cut_lineage(plan.select("doc_id", "size", "source_size", "target", "due")).withColumn("row", F.monotonically_increasing_id())
    placed = with_places(plan.select("row", "doc_id", "size", F.explode("due").alias("at")))
    mixed = placed.groupBy("row").agg(F.sum("size").alias("taken"), F.sort_array(F.collect_list("place")).alias("places"))
    return plan.join(mixed, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"), "due",
        F.coalesce("places", F.array().cast("array<bigint>")).alias("places"),
    )
