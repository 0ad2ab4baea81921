"""The history of principals, traces of an intruder and proposed entries, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from loginwatch import schemas
from loginwatch.plans import principal_history, proposals
from loginwatch.plans.intrusion import trace_compromised_client

NINE = dt.datetime(2026, 3, 10, 9)
DAY = [dt.date(2026, 3, d) for d in range(1, 9)]


def history(spark, path):
    return sorted((r.server_name, r.principal_id, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.name, r.is_sysadmin) for r in principal_history.read_history(spark, path).collect())


def test_history_over_snapshots(spark, workdir):
    path = f"{workdir}/history"

    def load(day, *rows):
        principal_history.add_snapshot(spark.createDataFrame([(s, i, n, "U", a) for s, i, n, a in rows], schemas.PRINCIPALS), DAY[day - 1], path)
        return history(spark, path)

    load(1, ("S1", 1, "a", 0), ("S1", 2, "b", None), ("S2", 1, "x", 1))
    second = load(2, ("S1", 1, "a", 1), ("S1", 2, "b", None))
    assert second == [("S1", 1, 1, 2, "a", 0), ("S1", 1, 2, None, "a", 1), ("S1", 2, 1, None, "b", None), ("S2", 1, 1, None, "x", 1)]
    assert load(2, ("S1", 1, "a", 1), ("S1", 2, "b", None)) == second
    # A corrected snapshot of the same day takes back what only the wrong one showed.
    assert load(2, ("S1", 1, "a", 0), ("S1", 2, "b", None))[:2] == [("S1", 1, 1, 2, "a", 0), ("S1", 1, 2, None, "a", 0)]
    assert load(1, ("S1", 1, "old", 0)) == history(spark, path)
    third = load(3, ("S1", 2, "B", None))
    assert ("S1", 1, 2, 3, "a", 0) in third and ("S1", 2, 3, None, "B", None) in third
    fourth = load(4, ("S1", 1, "a", 0), ("S1", 2, "B", None))
    assert ("S1", 1, 4, None, "a", 0) in fourth and ("S2", 1, 1, None, "x", 1) in fourth
    on_third = {(r.server_name, r.principal_id, r.name) for r in principal_history.read_history(spark, path, DAY[2]).collect()}
    assert on_third == {("S1", 2, "B"), ("S2", 1, "x")}


def plain_trace(logins, client, start):
    """Goes through the logins by the second, and over each second until nothing new is reached."""
    reached = {("client", client): start}
    for now in sorted({t for *_, t in logins if t >= start}):
        rows, grows = [row for row in logins if row[3] == now], True
        while grows:
            before = len(reached)
            for login, machine, instance, _ in rows:
                own = ("account", login, None if "\\" in login and not login.startswith("NT ") else instance)
                if ("client", machine) in reached:
                    reached.setdefault(own, now)
                if own in reached:
                    reached.setdefault(("client", machine), now)
                    reached.setdefault(("instance", instance), now)
            grows = len(reached) > before
    out = {}
    for (kind, name, *_), at in reached.items():
        key = ("login" if kind == "account" else kind, name)
        out[key] = min(at, out.get(key, at))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_trace_equals_going_through_all_seconds(spark, seed):
    rng = random.Random(seed)
    names = [f"D\\U{i}" for i in range(12)] + ["sa", "NT SERVICE\\X"]
    logins = [(rng.choice(names), f"C{rng.randrange(14)}", f"I{rng.randrange(6)}", NINE + dt.timedelta(seconds=rng.randrange(25))) for _ in range(60)]
    df = spark.createDataFrame(logins, "login string, client string, instance string, login_time timestamp_ntz")
    for start in (NINE, NINE + dt.timedelta(seconds=12)):
        got = trace_compromised_client(df, "C1", start).collect()
        assert {(r.kind, r.name): r.reached_at for r in got} == plain_trace(logins, "C1", start) and len(got) == len({(r.kind, r.name) for r in got})


def test_proposed_entries(spark):
    at = lambda minute: dt.datetime(2026, 3, 10) + dt.timedelta(minutes=minute)
    logins = [("A", "PC1", 600), ("A", "NEW", 601), ("A", "NEW", 1200), ("B", "NEW", 601), ("A", "NEW", 2041)]
    kept = spark.createDataFrame([(i, "M", "Application", at(m), login, "DB", client) for i, (login, client, m) in enumerate(logins)], schemas.KEPT_LOGINS)
    allow = spark.createDataFrame([("A", 1, "PC%"), ("A", 1, "PC%"), ("A", 2, "X_")], schemas.ALLOW_LIST)
    punches = spark.createDataFrame([(1, "1404/12/19", 480), (1, "1404/12/19", 600), (1, "1404/12/19", 1000)], schemas.ATTENDANCE)
    got = {tuple(r) for r in proposals.propose_allow_list_entries(kept, allow, punches).collect()}
    # Person 1 was seen until 10:00 by the run after 10:01, and had left by 20:00; person 2 has no punches.
    assert got == {("A", "NEW", 1, 2, 3, 2), ("A", "NEW", 2, 2, 3, 0)}
