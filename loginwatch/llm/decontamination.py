"""Finds documents that repeat passages of a benchmark, by winnowing.

A benchmark item is cut into windows of ten consecutive words; an item of fewer words is
one window. A document is contaminated when any window occurs in it.

Both sides keep fingerprints: of every ``w`` consecutive ``k``-word grams, the one with
the smallest hash, where ``w + k - 1`` is the window length. The choice depends on nothing
but the window's own words, so a shared window has a shared fingerprint; no shared passage
of a window's length can be missed. A fingerprint also carries the hashes of the windows that
chose it, and only meets one that shares a window: a phrase that is common but shorter than a
window brings no rows together. Matching fingerprints are then extended word by word to both
sides, and only runs as long as a window count. Extension compares the words themselves, so
hash collisions never make a hit.

Items shorter than ten words are winnowed with windows of their own length. There are at
most ten such lengths, and only those that occur cost anything.

Most fingerprints of a corpus match nothing. Before documents leave the Python worker,
they are tested against a bitmap of fixed size (``BITMAP_BITS``, 2 MB) made from the
benchmark's fingerprints and windows. It lets some strangers through and never drops a match, so a
larger benchmark makes the job slower and not wrong.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginwatch.llm.rows import without
from loginwatch.llm.words import ALPHANUMERIC, blocks, find_words, gram_hashes, mix
from loginwatch.session import cut_lineage

WINDOW = 10
BITMAP_BITS = 1 << 24

_PRINT = "struct<length:int,print:bigint,at:bigint,windows:array<bigint>,before:array<string>,after:array<string>>"
_PRINT_TYPE = pa.struct([
    ("length", pa.int32()), ("print", pa.int64()), ("at", pa.int64()), ("windows", pa.list_(pa.int64())),
    ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string())),
])


def winnow(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``length`` words, the position of the gram to keep; and the hashes of all grams."""
    k = (length + 1) // 2
    grams = gram_hashes(words, k)
    width = length - k + 1
    if len(grams) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = mix(grams + np.array([length], np.uint64))
    windows = np.lib.stride_tricks.sliding_window_view(grams, width)
    return np.arange(len(windows)) + windows.argmin(axis=1), grams


def window_hashes(grams: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of whole windows: the first and the last gram of a window cover all its words."""
    return mix(grams[starts] ^ mix(grams[starts + length // 2]))


def _in(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = (hashes % np.uint64(BITMAP_BITS)).astype(np.int64)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _fingerprints(key: str, lengths: list[int], bitmap: bytes | None) -> Callable:
    """Rows of (key, number of words, fingerprints with their windows and the words around them)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if bitmap is None else np.frombuffer(bitmap, np.uint8)
        for batch in batches:
            for part in blocks(batch, "text"):
                found = find_words(part.column("text").to_pylist(), ALPHANUMERIC)
                counts = np.diff(found.first)
                prints: list[list[dict]] = [[] for _ in counts]
                own = np.minimum(counts, WINDOW)
                for length in np.unique(own[own > 0]).tolist() if known is None else lengths:
                    # An item has windows of one length; a document is searched for each.
                    for t in np.flatnonzero(own == length if known is None else own >= length).tolist():
                        a, b = int(found.first[t]), int(found.first[t + 1])
                        at, grams = winnow(found.hashes[a:b], length)
                        starts = np.arange(len(at))
                        if known is not None:
                            starts = starts[_in(known, grams[at])]
                            starts = starts[_in(known, window_hashes(grams, starts, length))]
                        windows: dict[int, list[int]] = {}
                        for p, h in zip(at[starts].tolist(), window_hashes(grams, starts, length).view(np.int64).tolist(), strict=True):
                            windows.setdefault(p, []).append(h)
                        word = lambda i: found.data[found.start[i] : found.end[i]].decode()
                        prints[t] += [
                            {
                                "length": length, "print": int(grams[p].view(np.int64)), "at": p, "windows": around,
                                "before": [word(a + i) for i in range(p - 1, max(-1, p - length), -1)],
                                "after": [word(a + i) for i in range(p, min(b - a, p + length))],
                            }
                            for p, around in windows.items()
                        ]
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), pa.array(counts, pa.int64()), pa.array(prints, pa.list_(_PRINT_TYPE))], [key, "n_words", "prints"]
                )

    return run


def _bitmap(marks: DataFrame) -> bytes:
    """One bit for each fingerprint and each window of the benchmark, in a map of fixed size."""
    codes = marks.select(F.explode(F.array_append("windows", F.col("print"))).alias("code"))
    bit = F.pmod(F.conv(F.hex("code"), 16, 10).cast("decimal(20,0)"), F.lit(BITMAP_BITS).cast("decimal(20,0)")).cast("bigint")
    cells = (
        codes.select(bit.alias("bit")).groupBy(F.shiftright("bit", 3).alias("byte"))
        .agg(F.bit_or(F.expr("shiftleft(1, cast(bit & 7 as int))")).alias("bits"))
    )
    out = np.zeros(BITMAP_BITS // 8, np.uint8)
    for cell in cells.collect():
        out[cell["byte"]] = cell["bits"]
    return out.tobytes()


def benchmark_marks(items: DataFrame) -> DataFrame:
    """The fingerprints of ``items``, with the windows that chose them and the words around them."""
    return cut_lineage(
        items.select(F.col("item_id").cast("string").alias("item_id"), "text")
        .mapInArrow(_fingerprints("item_id", [], None), f"item_id string, n_words bigint, prints array<{_PRINT}>")
        .select("item_id", F.explode("prints").alias("p")).select("item_id", "p.length", "p.print", "p.windows", "p.before", "p.after").distinct()
        .withColumn("mark", F.xxhash64("length", "before", "after", F.lit(1)))
    )


def document_prints(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """Number of words of each text, and those of its fingerprints that have a window in common with ``marks``."""
    lengths = sorted(r["length"] for r in marks.select("length").distinct().collect())
    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text").mapInArrow(
        _fingerprints("key", lengths, _bitmap(marks)), f"key {kind}, n_words bigint, prints array<{_PRINT}>"
    )


def _common(x: Column, y: Column) -> Column:
    """How many leading words two lists share."""
    same = F.zip_with(x, y, lambda a, b: F.coalesce(a == b, F.lit(False)))
    stop = F.array_position(same, False)
    return F.when(stop == 0, F.size(same)).otherwise(stop - 1).cast("bigint")


def _covered(spans: Column) -> Column:
    """Number of positions inside the union of sorted (from, to) spans."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))
    grow = lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["to"] - F.greatest(s["end"], x["from"]))).alias("n"), F.greatest(s["end"], x["to"]).alias("end")
    )
    return F.aggregate(F.array_sort(spans), start, grow, lambda s: s["n"])


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``key``, ``text``), what it shares with ``items``
    (``item_id``, ``text``): ``key``, ``n_words``, ``n_hit`` (words inside any shared
    window), ``items`` (sorted ids, as strings) and ``contaminated``.

    A null or empty text has no words and shares nothing; neither does an item without
    words. Repeated rows, on either side, count as what they are: each document row gets
    its own result, an item id is listed once. Other columns are ignored.
    """
    marks = benchmark_marks(items)
    found = cut_lineage(document_prints(docs, marks).withColumn("row", F.monotonically_increasing_id()))
    # Items that share a passage share its fingerprints: each distinct one is compared once.
    by_window = lambda prints: prints.withColumn("window", F.explode("windows")).drop("windows")
    known = by_window(marks.select("mark", "length", "print", "windows", "before", "after")).distinct()
    left, right = _common(F.col("before"), F.col("b")), _common(F.col("after"), F.col("a"))
    hits = cut_lineage(
        by_window(found.select("row", F.explode("prints").alias("p")).select("row", "p.*"))
        .join(known.withColumnsRenamed({"before": "b", "after": "a"}), ["length", "print", "window"])
        .select("row", "mark", "length", (F.col("at") - left).alias("from"), (F.col("at") + right).alias("to"))
        .where(F.col("to") - F.col("from") >= F.col("length")).distinct()
    )
    words = hits.groupBy("row").agg(_covered(F.collect_set(F.struct("from", "to"))).alias("n_hit"))
    shared = (
        hits.select("row", "mark").distinct().join(marks.select("mark", "item_id"), "mark")
        .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    return (
        found.select("row", "key", "n_words").join(words.join(shared, "row"), "row", "left")
        .select(
            "key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text shares no window with ``items``, with all their columns."""
    key = F.unhex(F.md5("text"))
    shared = benchmark_overlap(docs.select(key.alias("key"), "text"), items).where("contaminated").select("key").distinct()
    return without(docs, shared, [key])


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Overlap of the ``documents`` table with the ``benchmark`` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select(F.col("doc_id").cast("bigint").alias("key"), "text")
    return benchmark_overlap(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).select(
        F.col("key").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )
