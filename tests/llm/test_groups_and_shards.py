"""Near-duplicate groups, source mixing and sharding on small rows."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter, defaultdict
from urllib.parse import urlparse

from loginwatch.llm import mixing, near_duplicates, sharding
from loginwatch.session import new_work_dir


def plain_groups(docs):
    sets = [near_duplicates.shingle_set(t or "") for _, t in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(list)
    for g, (doc_id, _) in zip(group, docs, strict=True):
        least[g].append(doc_id)
    return [(doc_id, len(s), min(least[g]), doc_id == min(least[g])) for g, s, (doc_id, _) in zip(group, sets, docs, strict=True)]


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    docs = []
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 30, 120]))]
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "changed"
            docs.append((len(docs) * 7 % 1009, " ".join(copy)))
    # A chain: each is close to the next, and the ends are not close to each other.
    chain = [f"c{i}" for i in range(200)]
    docs += [(2000 + i, " ".join(chain[10 * i : 10 * i + 110])) for i in range(9)]
    docs += [(3000, None), (3001, ""), (3002, " \n"), (3003, "Two WORDS"), (3004, "two\twords"), (3004, "two\twords")]
    rows = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, kept int")
    got = near_duplicates.near_duplicate_groups(rows).drop("text_key")
    assert Counter(map(tuple, got.collect())) == Counter(plain_groups(docs))


def test_large_buckets_lose_no_link(spark, monkeypatch):
    """Blocks of four members, one neighbour named: the last comparison has to find the rest."""
    monkeypatch.setattr(near_duplicates, "BUCKET", 4)
    monkeypatch.setattr(near_duplicates, "NEIGHBOURS", 1)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    docs = []
    for i in range(90):
        copy = list(base)
        for _ in range(rng.randrange(1, 7)):
            copy[rng.randrange(150)] = f"x{i}"
        docs.append((i, " ".join(copy)))
    rows = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = near_duplicates.near_duplicate_groups(rows).drop("text_key")
    assert Counter(map(tuple, got.collect())) == Counter(plain_groups(docs))


def test_tables_of_the_rounds_are_removed(spark):
    folder = os.path.dirname(urlparse(new_work_dir(spark, "scratch")).path)
    before = set(glob.glob(f"{folder}/*"))
    text = " ".join(f"w{i}" for i in range(60))
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame([(1, text), (2, text + " end")], "doc_id bigint, text string"))
    assert set(glob.glob(f"{folder}/*")) == before
    assert {r.doc_id: r.component_id for r in groups.collect()} == {1: 1, 2: 1}


def test_any_two_groups_of_a_bucket_share_a_block(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET", 4)
    members = [(1, i, 0 if i < 20 else i) for i in range(31)] + [(2, i, i) for i in range(3)] + [(3, i, 7) for i in range(9)]
    sizes = Counter(bucket for bucket, _, _ in members)
    rows = spark.createDataFrame([(*m, sizes[m[0]]) for m in members], "bucket bigint, id bigint, group bigint, n bigint")
    blocks = defaultdict(set)
    for r in near_duplicates._blocks_for_all_pairs(rows).collect():
        blocks[r["bucket"], r["block"]].add((r["id"], r["group"]))
    met = {(bucket, a, b) for (bucket, _), held in blocks.items() for a, _ in held for b, _ in held}
    assert all((x[0], x[1], y[1]) in met for x in members for y in members if x[0] == y[0] and x[2] != y[2])
    assert not any(bucket == 3 for bucket, _ in blocks)


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(2, text, "b"), (1, text + " end", "a"), (1, text + " end", "a"), (3, "other", "c"), (4, None, "d"), (5, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string")
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert Counter(map(tuple, left.collect())) == Counter([rows[1], *rows[3:]])
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def plain_targets(sizes):
    """Deals by weight, and deals again what is over the limits, until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > 2 * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: 2 * sizes[s] for s in over}
        free -= over
        left = 1.5 * sum(sizes.values()) - sum(target.values())
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "a", "é", "Z", "b", None]), " w" * rng.randrange(30), 1) for i in range(900)]
    rows += [(None, "b", "x y", 1), (7, "only nulls", None, 1), (8, "b", "x", 2), (8, "b", "x", 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, size int")
    plan = mixing.mixing_plan(docs).select("doc_id", "doc.source", "size", "source_size", "target", "taken", "due").collect()
    sizes, taken = Counter(), Counter()
    for _, source, text, _ in rows:
        sizes[source] += len((text or "").split())
    want = plain_targets(sizes)
    for r in plan:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6
        assert r.taken == r.size * len(r.due) <= 2 * r.size and all(0 <= t <= 1 for t in r.due) and r.due == sorted(r.due)
    assert len(plan) == len(rows)
    assert all(abs(taken[s] - want[s]) <= 30 for s in sizes)


def test_training_order_repeats_whole_rows(spark):
    rows = [(i, "ab"[i % 2], "x " * (1 + i % 5)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    ordered = mixing.training_order(docs)
    assert ordered.columns == docs.columns
    times = {r.doc_id: len(r.due) for r in mixing.mixing_plan(docs).collect()}
    assert Counter(map(tuple, ordered.collect())) == Counter({r: times[r[0]] for r in rows if times[r[0]]})
    assert mixing.training_order(docs.limit(0)).count() == 0


def test_document_mix_tells_when_documents_are_due(spark, workdir):
    rows = [(i, "ab"[i % 2], "x " * (1 + i % 5)) for i in range(60)]
    spark.createDataFrame(rows, "doc_id bigint, source string, text string").write.parquet(f"{workdir}/documents.parquet")
    got = mixing.document_mix(spark, workdir).collect()
    assert len(got) == 60 and all(r.taken == r.size * len(r.due) for r in got) and any(r.due for r in got)


def test_document_mix_places_each_pass_in_training_order(spark, workdir):
    rows = [(i, "ab"[i % 2], "x " * (i % 5)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    docs.write.parquet(f"{workdir}/documents.parquet")
    got = mixing.document_mix(spark, workdir).collect()
    placed = sorted((place, at, r.doc_id) for r in got for place, at in zip(r.places, r.due, strict=True))
    assert [place for place, _, _ in placed] == list(range(len(placed)))
    assert [at for _, at, _ in placed] == sorted(at for _, at, _ in placed)
    assert [doc for _, _, doc in placed] == [r.doc_id for r in mixing.training_order(docs).collect()]


def test_shards_are_even_and_numbered(spark, workdir):
    rng = random.Random(6)
    rows = [(i if i % 3 else None, "é" * rng.randrange(50), "x") for i in range(3000)] + [(1, None, "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, slot string")
    places, bytes_of = defaultdict(list), Counter()
    for r in sharding.deal_to_shards(docs, 7, workdir).collect():
        places[r.shard].append(r.place)
        bytes_of[r.shard] += r["size"]
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sum(bytes_of.values()) == sum(2 * len(t or "") + 16 for _, t, _ in rows)
    assert len(bytes_of) == 7 and max(bytes_of.values()) - min(bytes_of.values()) <= 116


def test_rebalancing_moves_few_slots():
    rng = random.Random(7)
    loads = {s: rng.randrange(50, 150) for s in range(sharding.SLOTS)}
    before = sharding.assign_slots(loads, 10)
    for shards in (10, 11, 9):
        after = sharding.assign_slots(loads, shards, before)
        held = Counter()
        for slot, shard in enumerate(after):
            held[shard] += loads[slot]
        assert set(held) == set(range(shards))
        assert max(held.values()) <= 1.01 * sum(loads.values()) / shards
        moved = sum(a != b for a, b in zip(before, after, strict=True))
        assert moved <= {10: 0, 11: 900, 9: 950}[shards]


def test_a_stored_map_is_edited(spark, workdir):
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(20_000)], "doc_id bigint, text string")
    maps = []
    for version, shards in enumerate((10, 10, 11), 1):
        dealt = sharding.deal_to_shards(docs, shards, f"{workdir}/map")
        assert {r.shard for r in dealt.select("shard").distinct().collect()} == set(range(shards))
        stored = spark.read.parquet(f"{workdir}/map/version={version}").collect()
        maps.append({r.slot: r.shard for r in stored})
    moved = [sum(a[s] != b[s] for s in a) for a, b in zip(maps, maps[1:], strict=False)]
    assert len(maps[0]) == sharding.SLOTS and moved[0] == 0 < moved[1] < sharding.SLOTS / 8


def test_half_written_slot_map_is_replaced(spark, workdir):
    docs = spark.createDataFrame([(i, "x" * i) for i in range(50)], "doc_id bigint, text string")
    os.makedirs(f"{workdir}/map/version=1/_temporary/0")
    assert sharding.deal_to_shards(docs, 3, f"{workdir}/map").count() == 50
    os.makedirs(f"{workdir}/map/version=2/_temporary/0")
    assert sharding.deal_to_shards(docs, 3, f"{workdir}/map").count() == 50


def test_rows_without_an_id_spread_over_cells_and_files(spark):
    docs = spark.createDataFrame([(None, "a", f"word {i}") for i in range(2000)], "doc_id bigint, source string, text string")
    assert docs.select(mixing.shuffled() % mixing.CELLS).distinct().count() > 1000
    assert mixing.mixing_plan(docs).count() == 2000
