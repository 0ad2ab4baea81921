"""Bursts, shared clients, client summaries, templates, rate changes and presence on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loginwatch import schemas
from loginwatch.functions.calendar import date_of_jalali, jalali_date_py
from loginwatch.plans import client_summaries, message_templates, rate_changes, shared_clients, site_presence
from loginwatch.streaming import bursts

NINE = dt.datetime(2026, 3, 10, 9)
SECOND = dt.timedelta(seconds=1)


# --- bursts of failed logins ------------------------------------------------------------------


def plain_bursts(seconds: list[int], passed: int, gap: int, attempts: int) -> set[tuple]:
    runs: list[list[int]] = []
    for s in sorted(seconds):
        if runs and s - runs[-1][-1] <= gap:
            runs[-1].append(s)
        else:
            runs.append([s])
    long = [r for r in runs if len(r) >= attempts]
    starts = {(r[0], "start", r[attempts - 1], attempts) for r in long if r[attempts - 1] <= passed}
    return starts | {(r[0], "end", r[-1], len(r)) for r in long if r[-1] + gap < passed}


@pytest.mark.parametrize("seed", range(20))
def test_advance_in_steps_equals_all_at_once(seed):
    rng = random.Random(seed)
    seconds = [rng.randrange(2000) for _ in range(60)]
    run, waiting, reports, passed = None, Counter(), [], 0
    for part in range(0, 2400, 300):
        waiting.update(s for s in seconds if part <= s < part + 300)
        passed = max(0, part + rng.randrange(250))
        run, found = bursts.advance(run, waiting, passed, 20, 3)
        reports += found
    assert len(reports) == len(set(reports)) and set(reports) == plain_bursts(seconds, passed, 20, 3)


def failure(i: int, at: int, login: str = "sa", machine: str = "M1"):
    text = f"audit\naction_id:LGIF\nserver_principal_name:{login}\nserver_instance_name:DB1\nhost_name:WS\n"
    return (i, machine, NINE + at * SECOND, "Application", "MSSQLSERVER", 33205, text, NINE + at * SECOND)


def test_burst_stream_restarts_in_the_middle_of_a_burst(spark, workdir):
    drops = [
        [failure(1, 0), failure(1, 0), failure(2, 30), failure(3, 200, "OTHER")],  # two attempts, one exported twice
        [failure(2, 30), failure(4, 150), failure(5, 400, "OTHER")],  # the third attempt, and a copy that comes late
        [failure(6, 240), failure(7, 5000, "OTHER")],  # too late to count
        [failure(8, 6000), failure(9, 6001), failure(10, 6001, machine="M2"), failure(11, 9000, "OTHER")],
    ]
    seen = []
    for i, drop in enumerate(drops):
        spark.createDataFrame(drop, schemas.AUDIT_EVENTS).coalesce(1).write.parquet(f"{workdir}/audit/drop={i}")
        bursts.stream_failed_login_bursts(spark, f"{workdir}/audit", f"{workdir}/out", f"{workdir}/state", minutes=5, attempts=3).awaitTermination()
        rows = bursts.read_bursts(spark, f"{workdir}/out").collect()
        seen.append(sorted((r.login, (r.burst_start - NINE).seconds, r.event, (r.event_time - NINE).seconds, r.failures) for r in rows))
    start, end = ("SA", 0, "start", 150, 3), ("SA", 0, "end", 150, 3)
    assert seen[:3] == [[], [start], [end, start]]
    assert seen[3] == sorted([start, end, ("SA", 6000, "start", 6001, 3), ("SA", 6000, "end", 6001, 3)])


# --- accounts that share clients ----------------------------------------------------------------


@pytest.mark.parametrize("share", [0.2, 0.5, 0.75, 1.0])
def test_shared_clients_equal_comparing_all_pairs(spark, share):
    rng = random.Random(share)
    sets = {f"U{i}": {"HUB"} | {f"C{rng.randrange(12)}" for _ in range(rng.randrange(6))} for i in range(60)} | {"ALL": {f"C{i}" for i in range(12)}}
    rows = [(u, c) for u, clients in sets.items() for c in clients for _ in range(rng.choice([1, 3]))]
    got = shared_clients.accounts_sharing_clients(spark.createDataFrame(rows, "login string, client string"), share).collect()
    wanted = {(a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)}
    wanted = {row for row in wanted if row[4] and row[4] >= share * (row[2] + row[3] - row[4])}
    assert {tuple(r) for r in got} == wanted and len(got) == len(wanted)


def test_a_client_that_all_use_brings_no_accounts_together(spark):
    rows = [(f"U{i}", c) for i in range(300) for c in ("HUB", f"OWN{i}", f"TOO{i}")]
    sets = shared_clients.client_sets(spark.createDataFrame(rows, "login string, client string"))
    assert shared_clients.possible_pairs(sets, 0.5).count() == 0


def test_an_account_that_logs_in_from_everywhere_makes_no_long_row(spark):
    logins = spark.range(5000).selectExpr("'SA' AS login", "concat('WS', id) AS client")
    sets = shared_clients.client_sets(logins)
    assert sets.agg(F.max(F.length(F.to_json(F.struct("*"))))).first()[0] < 200


# --- client summaries ---------------------------------------------------------------------------


def test_client_summaries_answer_any_range(spark, workdir):
    path, day = f"{workdir}/summaries", dt.timedelta(days=1)
    rows = [("BIG", f"C{i % 3000}", NINE + (i % 10) * day) for i in range(9000)] + [("SMALL", f"C{i % 7}", NINE + i * day) for i in range(10)]
    logins = spark.createDataFrame(rows, "instance string, client string, login_time timestamp_ntz")
    client_summaries.add_to_summaries(logins, path)

    def ask(first, last):
        return {r.instance: r.clients for r in client_summaries.distinct_clients(spark, path, first, last).collect()}

    whole = ask("2026-03-10", "2026-03-19")
    assert whole["SMALL"] == 7 and abs(whole["BIG"] - 3000) <= 300
    assert ask("2026-03-11", "2026-03-12")["SMALL"] == 2 and ask("2026-04-01", "2026-04-02") == {}
    client_summaries.add_to_summaries(logins.where("instance = 'SMALL'"), path)
    assert ask("2026-03-10", "2026-03-19") == whole
    late = spark.createDataFrame([("SMALL", "NEW", NINE)], logins.schema)
    client_summaries.add_to_summaries(late, path)
    assert ask("2026-03-10", "2026-03-10")["SMALL"] == 2 and ask("2026-03-10", "2026-03-19")["SMALL"] == 8


# --- templates ----------------------------------------------------------------------------------


@pytest.mark.parametrize(
    ("message", "template"),
    [
        ("", ""),
        ("a:1\nB_2:\r\nc:\n\n", "a:*\nB_2:*\nc:\n\n"),
        ("Action_ID:LGIS \nfree\ntext: x\n:y\n\nmore", "Action_ID:LGIS \n*\ntext:*\n*\n\n*"),
        ("two words: x\n*\né:1\nk:*", "*\nk:*"),
        ("x\n" * 30_000 + "k:" + "v" * 50_000, "*\nk:*"),
    ],
)
def test_message_template(spark, message, template):
    assert spark.createDataFrame([(message,)], "m string").select(message_templates.message_template("m")).first()[0] == template


# --- rate changes ---------------------------------------------------------------------------------


def plain_cut(counts, usual, penalty):
    n, best = len(counts), None
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            edges, total = [0, *cuts, n], penalty * k
            for a, b in zip(edges, edges[1:], strict=False):
                s, e = sum(counts[a:b]), sum(usual[a:b])
                total -= s * math.log(s / e) if s else 0
            if best is None or total < best[0] - 1e-6:
                best = (total, list(cuts))
    return best[1]


@pytest.mark.parametrize("seed", range(8))
def test_best_cut_equals_trying_all(seed):
    rng = random.Random(seed)
    counts = np.array([rng.choice([0, 1, 5, 20]) if i < 6 else rng.choice([0, 30]) for i in range(11)], float)
    usual = np.full(11, counts.mean()) if seed % 2 else np.maximum(counts.mean(), 1) * np.array([1, 2] * 5 + [1])
    assert rate_changes.best_cut(counts, usual, 2.0) == plain_cut(counts.tolist(), usual.tolist(), 2.0)


def test_planted_shift_is_found_and_an_even_series_has_none(spark):
    hour = dt.timedelta(hours=1)
    even = [("EVEN", NINE + h * hour) for h in range(1344) for _ in range(3 if (h // 24) % 7 < 5 else 1)]
    shifted = [("SHIFT", NINE + h * hour) for h in range(1344) for _ in range(2 if h < 672 else 9)]
    got = rate_changes.login_rate_changes(spark.createDataFrame(even + shifted, "instance string, login_time timestamp_ntz"), 10).collect()
    changes = [(r.instance, r.changed_at) for r in got]
    assert ("SHIFT", NINE + 672 * hour) in changes and all(r.instance == "SHIFT" for r in got)
    assert all(r.rate_before < r.rate_after for r in got if r.changed_at == NINE + 672 * hour)


# --- presence --------------------------------------------------------------------------------------


def test_people_on_site_over_midnight(spark):
    day = jalali_date_py(NINE.date())
    punches = [(1, day, 1380), (1, day, 1500), (2, day, 1400), (2, day, 1400), (3, day, None), (4, "1404/13/01", 5), (4, "x", 5)]
    logins = spark.createDataFrame([(NINE.replace(hour=23, minute=30),), (NINE + dt.timedelta(hours=15, minutes=30),), (NINE,)], "login_time timestamp_ntz")
    got = site_presence.people_on_site(
        spark.createDataFrame(punches, schemas.ATTENDANCE), spark.createDataFrame([("A", 2, "%"), ("A", 2, "X"), ("B", None, "%")], schemas.ALLOW_LIST), logins
    )
    at = lambda minute: NINE.replace(hour=0) + dt.timedelta(minutes=minute)
    assert sorted(tuple(r) for r in got.collect()) == [(at(1380), at(1400), 1, 0, 0), (at(1400), at(1440), 2, 1, 1), (at(1440), at(1501), 1, 0, 1)]


def test_date_of_jalali_reverses_the_calendar(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(0, 1500)]
    rows = [(jalali_date_py(d), d) for d in days] + [(t, None) for t in ("1404/12/30", "1404/7/01", "1404/07/31", "1404/00/10", "1404/01/00", "", "140a/01/01", "1404/01/01 ", None)]
    for text, date, got in spark.createDataFrame(rows, "text string, date date").withColumn("got", date_of_jalali("text")).collect():
        assert got == date, text
