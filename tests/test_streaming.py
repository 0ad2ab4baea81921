"""The streaming jobs over audit files delivered in several drops, with a restart.

All records are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from loginwatch import schemas
from loginwatch.operators import identity
from loginwatch.plans import detection
from loginwatch.streaming import alerts as alert_stream
from loginwatch.streaming import logins as login_stream


def message(login, instance, client):
    return (
        "Audit event: audit_schema_version:1\naction_id:LGIS\nserver_principal_name:"
        + login
        + "\nserver_instance_name:"
        + instance
        + "\nhost_name:"
        + client
        + "\n"
    )


def record(rid, minute, login="dom\\admin", client="WS1", ingest_delay=1):
    t = dt.datetime(2026, 3, 10, 9, 0, 0) + dt.timedelta(minutes=minute)
    return (rid, "M1", t, "Application", "MSSQLSERVER", 33205, message(login, "DB1", client), t + dt.timedelta(minutes=ingest_delay))


def test_restart_gives_each_kept_login_once_and_alerts_match_replay(spark, workdir):
    drops = [
        [record(1, 0), record(2, 1), record(3, 2, login="dom\\svc")],
        [record(4, 9), record(2, 1), record(5, 3, ingest_delay=30)],
        [record(6, 20), record(7, 5, client="KIOSK"), record(1, 0), record(8, 40)],
    ]
    src = f"{workdir}/audit"
    excluded = spark.createDataFrame([("DOM\\SVC",)], schemas.EXCLUDED_LOGINS)
    principals = spark.createDataFrame([("DB1", 1, "dom\\user", "U", 0)], schemas.PRINCIPALS)
    members = spark.createDataFrame([], schemas.GROUP_MEMBERS)
    non_admins = identity.non_admin_logins(principals, members)
    store, arrivals, ckpt = f"{workdir}/kept", f"{workdir}/arrivals", f"{workdir}/ckpt"

    for i, drop in enumerate(drops):
        spark.createDataFrame(drop, schemas.AUDIT_EVENTS).coalesce(1).write.mode("append").parquet(f"{src}/drop={i}")
        q = login_stream.stream_admin_logins(spark, src, excluded, non_admins, store, arrivals, ckpt)
        q.awaitTermination()

    stored = login_stream.read_stored_kept_logins(spark, store)
    assert sorted(r.record_id for r in stored.collect()) == [1, 2, 4, 5, 6, 7, 8]
    fed = spark.read.schema(login_stream.ARRIVALS).parquet(arrivals)
    assert sorted(r.record_id for r in fed.collect()) == [1, 2, 4, 5, 6, 7, 8]

    allow = spark.createDataFrame([("DOM\\ADMIN", 1, "WS%")], schemas.ALLOW_LIST)
    punches = spark.createDataFrame([(1, "1404/12/19", 480), (1, "1404/12/19", 1020)], schemas.ATTENDANCE)
    out = f"{workdir}/alerts"
    q = alert_stream.stream_unexpected_admin_logins(spark, arrivals, allow, punches, out, f"{workdir}/ckpt2")
    q.awaitTermination()
    got = sorted(tuple(r) for r in alert_stream.read_window_alerts(spark, out).collect())

    replay = detection.replay_unexpected_admin_logins(stored, allow, punches)
    last = max(r.login_time for r in stored.collect()) - dt.timedelta(minutes=1)
    expected = sorted(tuple(r) for r in replay.collect() if r.window_end <= last)
    assert got == expected and len(got) >= 1


def test_alert_stream_restarts_neither_lose_nor_repeat(spark, workdir):
    drops = [
        [record(1, 0), record(2, 1, client="KIOSK")],
        [record(4, 9, client="KIOSK"), record(5, 3, ingest_delay=30)],
        [record(6, 20, client="KIOSK"), record(7, 5, client="KIOSK"), record(8, 40)],
    ]
    src = f"{workdir}/audit"
    excluded = spark.createDataFrame([], schemas.EXCLUDED_LOGINS)
    non_admins = identity.non_admin_logins(spark.createDataFrame([], schemas.PRINCIPALS), spark.createDataFrame([], schemas.GROUP_MEMBERS))
    allow = spark.createDataFrame([("DOM\\ADMIN", 1, "WS%")], schemas.ALLOW_LIST)
    punches = spark.createDataFrame([(1, "1404/12/19", 480)], schemas.ATTENDANCE)
    store, arrivals, out = f"{workdir}/kept", f"{workdir}/arrivals", f"{workdir}/alerts"

    def run_both():
        login_stream.stream_admin_logins(spark, src, excluded, non_admins, store, arrivals, f"{workdir}/c1").awaitTermination()
        alert_stream.stream_unexpected_admin_logins(spark, arrivals, allow, punches, out, f"{workdir}/c2").awaitTermination()

    for i, drop in enumerate(drops):
        spark.createDataFrame(drop, schemas.AUDIT_EVENTS).coalesce(1).write.mode("append").parquet(f"{src}/drop={i}")
        run_both()
    got = Counter(tuple(r) for r in alert_stream.read_window_alerts(spark, out).collect())
    run_both()
    assert Counter(tuple(r) for r in alert_stream.read_window_alerts(spark, out).collect()) == got

    stored = login_stream.read_stored_kept_logins(spark, store)
    replay = Counter(tuple(r) for r in detection.replay_unexpected_admin_logins(stored, allow, punches).collect())
    assert not got - replay
    # windows closed before the late record 7 (09:05) arrived are complete
    early = Counter({k: v for k, v in replay.items() if k[0] <= dt.datetime(2026, 3, 10, 9, 4)})
    assert early and not early - got


def test_login_late_by_minutes_is_dropped_as_in_runs_of_their_own(spark, workdir):
    """Late and punctual logins of one morning, fed in joined batches and run by run."""
    nine = dt.datetime(2026, 3, 10, 9)
    minutes = [(0, 1), (5, 6), (30, 31), (0, 45), (29, 46), (60, 61), (40, 65), (58, 66), (90, 91)]  # login, arrival
    rows = [("M1", "Application", i, nine + dt.timedelta(minutes=a), "A", "DB1", "WS1", nine + dt.timedelta(minutes=b)) for i, (a, b) in enumerate(minutes)]
    names = "machine_name string, log_name string, record_id bigint, login_time timestamp_ntz, login string, instance string, client string, ingested_at timestamp_ntz"
    arrived = spark.createDataFrame(rows, names).withColumn("login_date", F.to_date("login_time"))
    joined, single = (
        {(r.last_login, r.window_end, r.arrived, r.dropped) for r in alert_stream.dropped_late_logins(arrived, alert_stream.replay_arrivals(arrived, f"{workdir}/{most}", most)).collect()}
        for most in (1000, 0)
    )
    assert joined == single
    assert {((login - nine).seconds // 60, all_of, lost) for login, _, all_of, lost in joined} == {(0, 2, 1), (40, 1, 1)}


def test_runs_that_bring_late_logins_are_fed_together(spark, workdir):
    """Each run brings one punctual login and one that is half an hour late."""
    nine = dt.datetime(2026, 3, 10, 9, 2)
    rows = [
        ("M1", "Application", 2 * i + late, nine + dt.timedelta(minutes=4 * i - 32 * late), "A", "DB1", f"WS{late}", nine + dt.timedelta(minutes=4 * i))
        for i in range(40) for late in (0, 1)
    ]
    names = "machine_name string, log_name string, record_id bigint, login_time timestamp_ntz, login string, instance string, client string, ingested_at timestamp_ntz"
    arrived = spark.createDataFrame(rows, names).withColumn("login_date", F.to_date("login_time"))
    got = alert_stream.dropped_late_logins(arrived, alert_stream.replay_arrivals(arrived, workdir + "/replay")).collect()
    # Nothing had closed before the first run.
    assert {r.last_login for r in got} == {nine + dt.timedelta(minutes=4 * i - 32) for i in range(1, 40)}
    assert {(r.client, r.arrived, r.dropped) for r in got} == {("WS1", 1, 1)}
    assert sorted(os.listdir(f"{workdir}/replay/fed")) == ["batch=0", "batch=none"]
