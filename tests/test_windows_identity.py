"""Run windows and group expansion, each against a brute-force version."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loginwatch import schemas
from loginwatch.operators import identity
from loginwatch.operators.windows import lookback_windows
from loginwatch.plans import reports

BASE = dt.datetime(2026, 3, 1)


def brute_windows(t: dt.datetime, length=5, slide=4):
    out = []
    day = dt.datetime(t.year, t.month, t.day)
    for k in range(-2, 24 * 60 // slide + 3):
        e = day + dt.timedelta(minutes=k * slide)
        if e - dt.timedelta(minutes=length) <= t < e:
            out.append(e)
    return sorted(out)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 3 * 86400 * 1000), min_size=1, max_size=40))
def test_windows_match_schedule(spark, offsets_ms):
    times = [BASE + dt.timedelta(milliseconds=m) for m in offsets_ms]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "record_id long, login_time timestamp_ntz")
    got = {}
    for r in lookback_windows(df).collect():
        got.setdefault(r.record_id, []).append(r.window_end)
        assert r.window_start == r.window_end - dt.timedelta(minutes=5)
    for i, t in enumerate(times):
        assert sorted(got[i]) == brute_windows(t)
        secs = t.hour * 3600 + t.minute * 60 + t.second
        assert len(got[i]) == (2 if secs % 240 >= 180 else 1)


def test_double_reported_counts_match_windows(spark):
    times = [BASE + dt.timedelta(seconds=s) for s in (0, 179, 180, 239, 240, 420, 86399)]
    rows = [(i, "M", "Application", t, "L", "DB", "C") for i, t in enumerate(times)]
    kept = spark.createDataFrame(rows, schemas.KEPT_LOGINS)
    out = {(r.day, r.logins, r.doubled) for r in reports.double_reported_logins(kept).collect()}
    assert out == {(dt.date(2026, 3, 1), 7, 4)}


def brute_closure(links, groups):
    """Level-by-level search from each group; an account's depth is its first level."""
    out = {}
    for s, root in {(s, g) for s, g, _ in links}:
        dist, frontier, level = {}, [root], 0
        while frontier:
            level += 1
            nxt = []
            for node in frontier:
                for ls, lg, lm in sorted(links):
                    if ls == s and lg == node and lm != root and lm not in dist:
                        dist[lm] = level
                        if lm in groups.get(s, set()):
                            nxt.append(lm)
            frontier = nxt
        out.update({(s, root, m): d for m, d in dist.items()})
    return out


def test_transitive_members_with_a_cycle(spark):
    # (server, account, type, privilege, mapped login, permission path)
    rows = [
        ("S1", "dom\\g2", "group   ", "user     ", "dom\\g2", "dom\\G1"),
        ("S1", "dom\\u1", "user    ", "user     ", "dom\\u1", "dom\\G1"),
        ("S1", "dom\\u2", "user    ", None, "dom\\u2", "DOM\\g2"),
        ("S1", "dom\\g3", "group   ", "user     ", "dom\\g3", "dom\\g2"),
        ("S1", "dom\\G1", "group   ", "user     ", "dom\\G1", "dom\\g3"),
        ("S1", "dom\\u3", "user    ", "user     ", "dom\\u3", "dom\\g3"),
        ("S1", "dom\\u2", "user    ", None, "dom\\u2", "DOM\\g2"),
        ("S2", "dom\\u1", "user    ", "user     ", "dom\\u1", "dom\\g2"),
    ]
    members = spark.createDataFrame(rows, schemas.GROUP_MEMBERS)
    got = {(r.server_name, r.group_name, r.account_name): r.depth for r in identity.transitive_group_members(members).collect()}
    links = {(s, p.upper(), a.upper()) for s, a, _, _, _, p in rows if p.upper() != a.upper()}
    groups = {}
    for s, a, t, *_ in rows:
        if t.rstrip() == "group":
            groups.setdefault(s, set()).add(a.upper())
    assert got == brute_closure(links, groups)
    assert got[("S1", "DOM\\G1", "DOM\\U3")] == 3
    assert ("S1", "DOM\\G1", "DOM\\G1") not in got


def test_null_role_check_and_unlisted_logins_stay_admins(spark):
    principals = spark.createDataFrame(
        [("DB1", 1, "dom\\a", "U", 0), ("DB1", 2, "dom\\b", "U", None), ("DB1", 3, "dom\\grp", "G", 0), ("db1", 4, "dom\\c", "S", 0)],
        schemas.PRINCIPALS,
    )
    members = spark.createDataFrame(
        [("DB1", "dom\\d", "user    ", "admin    ", "dom\\d", "DOM\\GRP"), ("DB1", "dom\\e", "user    ", None, "dom\\e", "dom\\grp")],
        schemas.GROUP_MEMBERS,
    )
    non_admins = identity.non_admin_logins(principals, members)
    assert {(r.server_name, r.login) for r in non_admins.collect()} == {("DB1", "DOM\\A"), ("DB1", "DOM\\E"), ("db1", "DOM\\C")}
    logins = spark.createDataFrame(
        [(i, "M", "Application", BASE, login, "DB1", "C") for i, login in enumerate(["DOM\\A", "DOM\\B", "DOM\\C", "DOM\\D", "DOM\\E", "DOM\\X"])],
        schemas.KEPT_LOGINS,
    )
    kept = {r.login for r in identity.drop_non_admins(logins, non_admins).collect()}
    assert kept == {"DOM\\B", "DOM\\D", "DOM\\X"}


def test_null_in_non_admin_set_removes_nothing_else(spark):
    non_admins = spark.createDataFrame([("DB1", None), (None, "DOM\\A")], schemas.NON_ADMIN_LOGINS)
    logins = spark.createDataFrame([(1, "M", "Application", BASE, "DOM\\A", "DB1", "C")], schemas.KEPT_LOGINS)
    assert identity.drop_non_admins(logins, non_admins).count() == 1
