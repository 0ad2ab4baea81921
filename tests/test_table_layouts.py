"""Tables as folders, repeated exports, retries without rows, and what a scan reads.

All rows are made up for the tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
from collections import Counter

from loginwatch import schemas
from loginwatch.functions import patterns
from loginwatch.operators import presence
from loginwatch.plans import catalog, ingest
from loginwatch.plans.tables import FleetTables
from loginwatch.sources import readers
from loginwatch.streaming import alerts as alert_stream
from loginwatch.streaming import logins as login_stream
from tests.conftest import rows_of, table_dir
from tests.test_sinks import  kept
from tests.test_streaming import record


def plan_of(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def files_under(path):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def test_stream_reads_a_table_that_is_a_folder(spark, workdir):
    base = table_dir("sf0.001")
    for name in ("principals", "group_members", "excluded_logins", "allow_list", "attendance"):
        os.symlink(f"{base}/{name}.parquet", f"{workdir}/{name}.parquet")
    spark.read.parquet(f"{base}/audit_events.parquet").repartition(3).write.parquet(f"{workdir}/audit_events.parquet")
    folder, file = catalog.stream_admin_logins(spark, workdir), catalog.stream_admin_logins(spark, base)
    want = rows_of(catalog.drop_non_admins(spark, base).select(*folder.columns))
    assert want and rows_of(folder) == want == rows_of(file)


def test_late_report_does_not_read_messages(spark):
    scan = [line for line in plan_of(catalog.late_audit_events(spark, table_dir("sf0.001"))).splitlines() if "ReadSchema" in line]
    assert scan and all("message" not in line for line in scan)


def test_landed_events_are_read_by_date(spark, workdir):
    base = table_dir("sf0.001")
    ingest.ingest_audit_events(spark, f"{base}/audit_events.parquet", f"{workdir}/events", f"{workdir}/quarantine")
    day = dt.datetime(2026, 3, 16)
    bounds = {"time_from": day, "time_to": day + dt.timedelta(hours=12)}
    scan = FleetTables(spark, base, f"{workdir}/events").audit_scan(**bounds)
    assert "PartitionFilters: [isnotnull(event_date" in plan_of(scan)
    assert set(rows_of(scan.drop("ingested_at"))) == set(rows_of(FleetTables(spark, base).audit_scan(**bounds).drop("ingested_at")))


def test_reversed_ranges_hold_no_character(spark):
    rows = [("WS[9-0]", "WS5", False), ("WS[^9-0]", "WS5", True), ("WS[9-05]", "WS5", True), ("[a-]x", "-x", True), ("[]a]", "x", False)]
    rows += [("[&&b]", "&", True), ("[^\\-a]", "b", True), ("[z-a][^z-a]%", "ab", False), ("[\\^]", "^", True)]
    got = patterns.with_pattern_match(spark.createDataFrame(rows, "client_pattern string, client string, want boolean"), "client", "client_pattern")
    assert [(r.client_pattern, r.matches) for r in got.collect()] == [(p, w) for p, _, w in rows]


def test_presence_joins_on_person_and_date(spark):
    stats = "instance string, login string, client string, start_ts timestamp_ntz, finish_ts timestamp_ntz, attempts bigint, personnel_id bigint"
    night = dt.datetime(2026, 3, 10, 23, 50)
    rows = [("I", "A", "C", night, night + dt.timedelta(minutes=20), 2, 1), ("I", "A", "C", night, night, 1, 1), ("I", "B", "C", night, night, 1, 2), ("I", "C", "C", night, night, 1, None)]
    days = spark.createDataFrame([(1, d, 1, 2) for d in ("1404/12/18", "1404/12/19", "1404/12/20", "1404/12/21")], "personnel_id bigint, work_date string, in_sec int, out_sec int")
    got = presence.attach_presence(spark.createDataFrame(rows, stats), days)
    assert Counter((r.login, r.attempts, r.work_date) for r in got.collect()) == Counter(
        [("A", 2, "1404/12/19"), ("A", 2, "1404/12/20"), ("A", 1, "1404/12/19"), ("B", 1, None), ("C", 1, None)]
    )
    assert any("work_date" in line for line in plan_of(got).splitlines() if "keys" in line)


def test_late_login_dropped_by_the_stream_is_reported(spark, workdir):
    allow, punches = spark.createDataFrame([], schemas.ALLOW_LIST), spark.createDataFrame([], schemas.ATTENDANCE)
    excluded, non_admins = spark.createDataFrame([], schemas.EXCLUDED_LOGINS), spark.createDataFrame([], "server_name string, login string")
    for number, drop in enumerate([[record(1, 0), record(2, 30)], [record(3, 0), record(4, 60)]]):
        spark.createDataFrame(drop, schemas.AUDIT_EVENTS).coalesce(1).write.parquet(f"{workdir}/audit/drop={number}")
        login_stream.stream_admin_logins(spark, f"{workdir}/audit", excluded, non_admins, f"{workdir}/kept", f"{workdir}/fed", f"{workdir}/c1").awaitTermination()
        alert_stream.stream_unexpected_admin_logins(
            spark, f"{workdir}/fed", allow, punches, f"{workdir}/alerts", f"{workdir}/c2", summaries_path=f"{workdir}/counts"
        ).awaitTermination()
    fed, counts = (readers.read_table_or_empty(spark, f"{workdir}/{p}", s) for p, s in (("fed", login_stream.ARRIVALS), ("counts", alert_stream.SUMMARIES)))
    got = alert_stream.dropped_late_logins(fed, counts).collect()
    assert {(r.last_login, r.arrived, r.dropped) for r in got} == {(dt.datetime(2026, 3, 10, 9, 0), 2, 1)}
