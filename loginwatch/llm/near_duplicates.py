"""Near-duplicate documents: SuperMinHash signatures, banding, verification, grouping.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity
of at least 0.75; a group is everything reachable over links, and its smallest ``doc_id``
is kept.

1. Every distinct shingle set gets a SuperMinHash signature. In step ``j`` each shingle
   offers the value ``j + random`` to the slot that its own permutation names ``j``-th, and
   a slot keeps its minimum. Slots filled in an earlier step can't improve, so a text
   stops as soon as all slots are filled: after two or three steps for most texts.
   Permutations are affine maps modulo the prime slot count, so none is stored.
2. Signatures are cut into bands; sets that agree on a whole band share a bucket.
3. Within a bucket, signatures are compared, and each set names its nearest neighbours
   among the sets that are not yet in its group. No list of all pairs is ever made.
4. Named pairs are verified on their whole texts, verified links join groups, and 3 and 4
   repeat until no link between two groups is found.
5. At last, members of a bucket that look similar to any member of another group are brought
   together with their texts, and each is compared with all others. Only links leave the task.
   So no link depends on who was named before. A pair at the threshold shares no bucket with
   a chance of under one in 100,000.

Copies with equal shingle sets are one node from the start, so a large group of copies
costs one signature comparison. Buckets larger than ``BUCKET`` are compared in blocks: while
groups still grow, in one set of blocks that is dealt anew each time, and at last in as many
as it takes for any two members of different groups to meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginwatch.llm.rows import Scratch, stored, without
from loginwatch.llm.words import SPACED, blocks, find_words, gram_hashes, mix
from loginwatch.session import cut_lineage

SHINGLE = 5
PERCENT = 75
BANDS, ROWS = 31, 4
SLOTS = 127  # a prime of at least BANDS * ROWS
BUCKET = 2048
NEIGHBOURS = 4
# Four standard deviations of the estimate below the threshold.
LEAST_MATCHES = round(0.595 * BANDS * ROWS)

_SETS = "doc_id bigint, text_key binary, n_shingles bigint, set_key binary, bands array<bigint>, sketch binary"


def super_minhash(elements: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Signatures of ``n`` sets, ``SLOTS`` values each; ``owner`` names each element's set."""
    slots = np.full(n * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    base = owner.astype(np.int64) * SLOTS
    offset = (elements % np.uint64(SLOTS)).astype(np.int64)
    stride = (mix(elements) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    for step in range(SLOTS):
        value = mix(elements + mix(np.array([step], np.uint64))) >> np.uint64(8)
        np.minimum.at(slots, base + (offset + stride * step) % SLOTS, value | np.uint64(step << 56))
        open_sets = (slots.reshape(n, SLOTS) == np.iinfo(np.uint64).max).any(axis=1)
        left = open_sets[base // SLOTS]
        if not left.any():
            break
        elements, base, offset, stride = elements[left], base[left], offset[left], stride[left]
    return slots.reshape(n, SLOTS)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Distinct shingles of a text, sorted; a shorter text is one shingle."""
    return np.unique(gram_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch, "text"):
            found = find_words(part.column("text").to_pylist(), SPACED)
            sets = [shingle_hashes(found.hashes[a:b]) for a, b in zip(found.first, found.first[1:], strict=False)]
            sizes = [len(s) for s in sets]
            signature = super_minhash(np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets))
            used = signature[:, : BANDS * ROWS]
            band = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                band = mix(band * np.uint64(0x9E3779B97F4A7C15) + used[:, i::ROWS])
            sketch = (used & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([b if n else [] for b, n in zip(band.view(np.int64).tolist(), sizes, strict=True)], pa.list_(pa.int64())),
                    pa.array([s.tobytes() for s in sketch], pa.binary()),
                ],
                ["doc_id", "text_key", "n_shingles", "set_key", "bands", "sketch"],
            )


def _nearest(groups: np.ndarray, sketches: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of members of a bucket, and of their ``most`` nearest members of other groups.

    Members of the largest group name none: whoever is near to them is in another group and
    names them.
    """
    names, sizes = np.unique(groups, return_counts=True)
    naming = np.flatnonzero(groups != names[sizes.argmax()])
    for at in range(0, len(naming), 64):
        rows = naming[at : at + 64]
        same = (sketches[rows, None, :] == sketches[None, :, :]).sum(axis=2)
        same[groups[rows, None] == groups[None, :]] = 0
        best = np.argsort(-same, axis=1, kind="stable")[:, :most]
        row, rank = np.nonzero(np.take_along_axis(same, best, axis=1) >= LEAST_MATCHES)
        yield rows[row], best[row, rank]


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[tuple[int, int]]]]:
    """Rows sorted by bucket and block, cut between blocks, and where each block lies in them.

    Blocks of a single group are left out: nothing in them is to be compared.
    """
    rest = None
    for batch in _with_end(batches):
        if batch is not None:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
        if rest is None or not rest.num_rows:
            continue
        bucket, block, groups = (rest.column(c).to_numpy() for c in ("bucket", "block", "group"))
        cuts = (np.flatnonzero((np.diff(bucket) != 0) | (np.diff(block) != 0)) + 1).tolist()
        edges = [0, *cuts, *([rest.num_rows] if batch is None else [])]
        yield rest.slice(0, edges[-1]), [(a, b) for a, b in zip(edges, edges[1:], strict=False) if b - a > 1 and (groups[a:b] != groups[a]).any()]
        rest = rest.slice(edges[-1])


def _sketches(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)


def _pairs(found: list[np.ndarray]) -> pa.RecordBatch:
    """Each pair once, the smaller id first."""
    named = np.unique(np.sort(np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1), axis=0), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(named[0]), pa.array(named[1])], ["a", "b"])


def _propose(most: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs to verify; ``most`` for each member."""
    for table, spans in _whole_blocks(batches):
        ids, groups, sketches = table.column("id").to_numpy(), table.column("group").to_numpy(), _sketches(table)
        yield _pairs([np.stack([ids[a + x], ids[a + y]]) for a, b in spans for x, y in _nearest(groups[a:b], sketches[a:b], most)])


def _lookalikes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members that look similar to any member of another group in their block."""
    for table, spans in _whole_blocks(batches):
        groups, sketches = table.column("group").to_numpy(), _sketches(table)
        alike = np.zeros(table.num_rows, bool)
        for a, b in spans:
            for x, y in _nearest(groups[a:b], sketches[a:b], b - a):
                alike[a + x] = alike[a + y] = True
        yield from table.select(["bucket", "block", "id", "group"]).filter(pa.array(alike)).to_batches()


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the whole sets of a block's members, and returns one link from a member to each
    other group that it is linked with."""
    for table, spans in _whole_blocks(batches):
        ids, groups = table.column("id").to_numpy(), table.column("group").to_numpy()
        links = []
        for a, b in spans:
            found = find_words(table.column("text").slice(a, b - a).to_pylist(), SPACED)
            sets = [shingle_hashes(found.hashes[i:j]) for i, j in zip(found.first, found.first[1:], strict=False)]
            size = np.array([len(s) for s in sets])
            start = np.cumsum(size) - size
            shingles, number = np.unique(np.concatenate(sets), return_inverse=True)
            names, held = np.unique(groups[a:b], return_counts=True)
            for i in np.flatnonzero(groups[a:b] != names[held.argmax()]):
                own = np.zeros(len(shingles), np.int32)
                own[number[start[i] : start[i] + size[i]]] = 1
                both = np.add.reduceat(own[number], start)
                linked = np.flatnonzero((100 * both >= PERCENT * (size[i] + size - both)) & (groups[a:b] != groups[a + i]))
                linked = linked[np.unique(groups[a + linked], return_index=True)[1]]
                links.append(np.stack([np.full(len(linked), ids[a + i]), ids[a + linked]]))
        yield _pairs(links)


def _one_block_each(rows: DataFrame, round_no: int) -> DataFrame:
    """Deals the members of each bucket to blocks of about ``BUCKET``."""
    return rows.withColumn("block", F.pmod(F.xxhash64("id", F.lit(round_no)), F.ceil(F.col("n") / BUCKET)))


def _blocks_for_all_pairs(rows: DataFrame) -> DataFrame:
    """Deals the members of each bucket so that any two of different groups share a block.

    Of two such members, one is outside the bucket's largest group. These others are cut into
    parts, and so is the whole bucket; there is a block for each pair of an others' part and
    a bucket's part. A bucket that has become one group has no others and needs no block.
    """
    large = rows.where(F.col("n") > BUCKET).groupBy("bucket", "group").agg(F.count("*").alias("held"))
    largest = large.groupBy("bucket").agg(F.max_by("group", F.struct("held", "group")).alias("largest"), F.max("held").alias("held"))
    parts = F.ceil(F.col("n") / BUCKET)
    # Small buckets are one block.
    other_parts = F.ceil((F.col("n") - F.coalesce("held", F.col("n") - 1)) / BUCKET)
    part, other_part = F.pmod(F.xxhash64("id"), F.col("parts")), F.pmod(F.xxhash64("id", F.lit(1)), F.col("other_parts"))
    upto = lambda n: F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)
    as_any = F.transform(upto("other_parts"), lambda i: i * F.col("parts") + part)
    as_other = F.transform(upto("parts"), lambda i: other_part * F.col("parts") + i)
    return (
        rows.join(largest, "bucket", "left").withColumns({"parts": parts, "other_parts": other_parts}).where("other_parts > 0")
        .withColumn("block", F.explode(F.when(F.col("group") != F.col("largest"), F.array_union(as_any, as_other)).otherwise(as_any)))
    )


def shingle_set(text: str) -> set[tuple[bytes, ...]]:
    """The exact shingles of a text."""
    words = text.encode().lower().split()
    n = min(SHINGLE, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose whole texts are similar enough."""
    last = (None, set())
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
            x, y = x.as_py(), y.as_py()
            if last[0] != x:
                last = (x, shingle_set(x))
            one, two = last[1], shingle_set(y)
            both = len(one & two)
            keep.append(100 * both >= PERCENT * (len(one) + len(two) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _join_groups(groups: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """Groups after merging those that a link connects; each is named by its smallest id.

    Every group hooks onto its smallest neighbour and then follows the chain of hooks to
    its end, so the number of rounds grows with the logarithm of a group's diameter.
    """
    ends = lambda: groups.select(F.col("id"), F.col("group"))
    edges = (
        links.join(ends().toDF("a", "x"), "a").join(ends().toDF("b", "y"), "b")
        .where("x != y").select(F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))).alias("e"))
        .select("e.x", "e.y").distinct()
    )
    edges = scratch.store(edges)
    moves = None
    while not edges.isEmpty():
        hooks = scratch.store(edges.groupBy("x").agg(F.min("y").alias("y")).select("x", F.least("x", "y").alias("y")))
        while True:
            after = hooks.select(F.col("x").alias("y"), F.col("y").alias("z"))
            jumped = scratch.store(hooks.join(after, "y").select("x", F.col("z").alias("y"), (F.col("z") != F.col("y")).alias("moved")))
            hooks = jumped.select("x", "y")
            if jumped.where("moved").isEmpty():
                break
        to = hooks.toDF("x", "to")
        moves = to if moves is None else (
            moves.join(to.toDF("to", "next"), "to", "left").select("x", F.coalesce("next", "to").alias("to"))
        )
        moves = scratch.store(moves)
        edges = scratch.store(
            edges.join(to, "x").select(F.col("to").alias("p"), "y").join(to.toDF("y", "q"), "y")
            .where("p != q").select(F.col("p").alias("x"), F.col("q").alias("y")).distinct()
        )
    if moves is None:
        return groups
    return scratch.store(
        groups.join(moves.toDF("group", "to"), "group", "left").select("id", F.coalesce("to", "group").alias("group"), "sketch")
    )


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of every document: ``doc_id``, ``text_key``, ``n_shingles``,
    ``component_id``, ``kept``; one row for each row of ``docs``.

    Reads only ``doc_id`` and ``text``; other columns may have any name. A text that is
    null or has no word is linked with nothing. Rows with the same ``doc_id`` are separate
    documents; rows with equal texts are linked like any other. Null ids never name a
    group that has another id. The tables that the rounds store are removed at the end.
    """
    with Scratch(docs.sparkSession) as scratch:
        return stored(_grouped(docs, scratch))


def _grouped(docs: DataFrame, scratch: Scratch) -> DataFrame:
    described = cut_lineage(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.unhex(F.md5("text")).alias("text_key"), "text")
        .mapInArrow(_describe, _SETS)
    )
    nodes = cut_lineage(
        described.where("n_shingles > 0").groupBy("set_key")
        .agg(F.min("doc_id").alias("least"), F.min("text_key").alias("text_key"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    held = nodes.select("id", F.explode("bands").alias("bucket"))
    members = cut_lineage(
        held.join(held.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket")
    )
    groups = cut_lineage(nodes.join(members.select("id").distinct(), "id", "left_semi").select("id", F.col("id").alias("group"), "sketch"))
    wanted = nodes.join(groups, "id", "left_semi").select("id", "text_key")
    texts = cut_lineage(
        docs.select(F.unhex(F.md5("text")).alias("text_key"), "text").join(wanted, "text_key")
        .groupBy("id").agg(F.first("text").alias("text"))
    )
    by_block = lambda rows: rows.repartition("bucket", "block").sortWithinPartitions("bucket", "block", "id")
    with_texts = lambda pairs: (
        pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    )
    tested = None
    round_no = 0
    while True:
        round_no += 1
        # One neighbour each joins most groups; later rounds look at more.
        most = min(NEIGHBOURS, 1 << (round_no - 1))
        dealt = _one_block_each(members.join(groups, "id"), round_no).select("bucket", "block", "id", "group", "sketch")
        named = by_block(dealt).mapInArrow(partial(_propose, most), "a bigint, b bigint").distinct()
        named = cut_lineage(named if tested is None else named.join(tested, ["a", "b"], "left_anti"))
        tested = named if tested is None else tested.unionByName(named)
        links = cut_lineage(with_texts(named).mapInArrow(_verify, "a bigint, b bigint"))
        if links.isEmpty():
            break
        groups = _join_groups(groups, links, scratch)
    dealt = _blocks_for_all_pairs(members.join(groups, "id")).select("bucket", "block", "id", "group", "sketch")
    alike = cut_lineage(by_block(dealt).mapInArrow(_lookalikes, "bucket bigint, block bigint, id bigint, group bigint"))
    left = by_block(alike.join(texts, "id")).select("bucket", "block", "id", "group", "text").mapInArrow(_link, "a bigint, b bigint")
    groups = _join_groups(groups, cut_lineage(with_texts(left.distinct()).mapInArrow(_verify, "a bigint, b bigint")), scratch)
    named_by = (
        nodes.select("id", "set_key", "least").join(groups.select("id", "group"), "id", "left")
        .select("set_key", "least", F.coalesce("group", "id").alias("group"))
    )
    least = named_by.groupBy("group").agg(F.min("least").alias("component_id"))
    found = named_by.join(least, "group").select("set_key", "component_id")
    alone = F.col("n_shingles") == 0
    return (
        described.select("doc_id", "text_key", "n_shingles", "set_key").join(found, "set_key", "left")
        .select("doc_id", "text_key", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with all columns of ``docs``.

    The one with the smallest id stays; of rows that repeat its id and text, one stays.
    """
    doc_id, key = F.col("doc_id").cast("bigint"), F.unhex(F.md5("text"))
    groups = near_duplicate_groups(docs)
    left = without(docs, groups.where("not kept").select("doc_id", "text_key").distinct(), [doc_id, key])
    repeated = groups.where("kept").groupBy("doc_id", "text_key").count().where("count > 1")
    if repeated.isEmpty():
        return left
    rows = left.select(F.struct("*").alias("row"), doc_id.alias("id"), key.alias("key"))
    return rows.dropDuplicates(["id", "key"]).select("row.*")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet")).drop("text_key")
