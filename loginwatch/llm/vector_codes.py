"""Compresses vectors to short codes: each part of a vector is named by the nearest entry of a codebook.

Components become whole numbers, ``floor(4096 * x)``, so all distances and means are exact and
every run gives the same codes. Codebooks are learnt by ball k-means. The parts of an entry form
a ball around it; its radius is the distance of the part farthest out.

* An entry at more than twice the radius is no neighbour: no part of the ball can be nearer to it.
* Parts nearer to their entry than half the way to its closest neighbour are the ball's stable
  core. They stay without another comparison.
* The other parts lie in rings: each is compared only with the neighbours less than twice its own
  distance away.

These bounds hold for any former entry of a part, so the result is that of comparing all entries.
The vectors are stored with their current code before each round, and one round's sums, a few
numbers for each entry, are all that reaches the driver.

Rows whose vector is null or holds null or non-finite components are dropped. Vectors are encoded
if they have the most frequent length that is a multiple of ``PARTS`` (the greater on ties); the
others keep a null code and error. Components beyond 8,192 in size count as that. With fewer vectors than
entries, the codebooks are smaller. A null id comes after all others. Repeated rows count each
time, and an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginwatch.llm.rows import Scratch, stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
STEPS = 4096
# Squared distances of parts with up to 500 components then fit 64 bits, four times over.
LARGEST = 1 << 25
_CODED = "vec_id bigint, label string, vector binary, code binary, error bigint"


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(np.asarray(vectors, np.float64) * STEPS), -LARGEST, LARGEST).astype(np.int64)


def nearest(points: np.ndarray, entries: np.ndarray, former: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry (the lower on ties) and squared distance, starting from its former entry."""
    apart = ((entries[:, None] - entries[None]) ** 2).sum(2)
    best, least = former.copy(), ((points - entries[former]) ** 2).sum(1)
    for home in np.unique(former):
        ball = np.flatnonzero(former == home)
        ball = ball[np.argsort(-least[ball])]
        reach = -4 * least[ball]
        for other in np.argsort(apart[home], kind="stable"):
            if other == home:
                continue
            ring = ball[: np.searchsorted(reach, -apart[home, other], side="right")]
            if not len(ring):
                break
            distance = ((points[ring] - entries[other]) ** 2).sum(1)
            closer = (distance < least[ring]) | ((distance == least[ring]) & (other < best[ring]))
            best[ring[closer]], least[ring[closer]] = other, distance[closer]
    return best, least


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    """Equally long binary values as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _binary(matrix: np.ndarray, kind: str) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix.astype(kind)], pa.binary())


def assign(coded: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``coded`` with the code and error that ``codebooks`` (part, entry, component) give."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, former = _matrix(batch.column("vector"), "<i4").astype(np.int64), _matrix(batch.column("code"), "u1")
            parts = np.split(vectors, PARTS, axis=1)
            found = [nearest(part, book, former[:, i].astype(np.int64)) for i, (part, book) in enumerate(zip(parts, codebooks, strict=True))]
            code = np.stack([entry for entry, _ in found], axis=1)
            error = np.sum([distance for _, distance in found], axis=0)
            columns = [batch.column("vec_id"), batch.column("label"), batch.column("vector"), _binary(code, "u1"), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "vector", "code", "error"])

    return coded.mapInArrow(run, _CODED)


def moved(coded: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of its parts; unused entries stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors, code = _matrix(batch.column("vector"), "<i4").astype(np.int64), _matrix(batch.column("code"), "u1")
                for i, part in enumerate(np.split(vectors, PARTS, axis=1)):
                    np.add.at(sums[i], code[:, i], part)
                    counts[i] += np.bincount(code[:, i], minlength=counts.shape[1])
        part, entry = np.nonzero(counts)
        rows = [{"part": p, "entry": e, "n": counts[p, e], "sums": sums[p, e]} for p, e in zip(part.tolist(), entry.tolist(), strict=True)]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))

    by_task = coded.select("vector", "code").mapInArrow(run, "part int, entry int, n bigint, sums array<bigint>")
    total = by_task.select("part", "entry", "n", F.posexplode("sums").alias("at", "sum")).groupBy("part", "entry", "at")
    books = codebooks.copy()
    for part, entry, at, n, summed in total.agg(F.sum("n"), F.sum("sum")).collect():
        books[part, entry, at] = summed // n
    return books


def compress_vectors(rows: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``rows`` (``vec_id``, ``embedding``, ``label``) and the codebooks that they refer to.

    The table has ``vec_id``, ``label`` as text, ``code`` (a byte for each part) and ``error``, the squared
    distance between the vector and what its code stands for.
    """
    spark = rows.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")).where(F.col("embedding").isNotNull() & finite)
    lengths = kept.groupBy(F.size("embedding").alias("length")).count().where((F.col("length") > 0) & (F.col("length") % PARTS == 0))
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = usual[0] if usual else PARTS
    usable = kept.where(F.size("embedding") == length)
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(ENTRIES).collect()
    codebooks = np.stack(np.split(whole_numbers([r[0] for r in first]).reshape(len(first), length), PARTS, axis=1))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            vectors = whole_numbers(batch.column("embedding").flatten().to_numpy(zero_copy_only=False)).reshape(n, length)
            columns = [batch.column("vec_id"), batch.column("label"), _binary(vectors, "<i4"), pa.array([bytes(PARTS)] * n, pa.binary()), pa.nulls(n, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "vector", "code", "error"])

    with Scratch(spark) as scratch:
        coded = scratch.store(usable.mapInArrow(pack, _CODED))
        for _ in range(ROUNDS if first else 0):
            coded = scratch.replace(assign(coded, codebooks))
            codebooks = moved(coded, codebooks)
        others = kept.where(F.size("embedding") != length).select("vec_id", "label", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("bigint").alias("error"))
        last = assign(coded, codebooks) if first else coded
        return stored(last.select("vec_id", "label", "code", "error").union(others)), codebooks


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Code and error of each vector of the ``embeddings`` table, with the error summed by label."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
