"""Catching up on late records, the staging table over many runs, and the feed after a stopped write.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

from loginwatch import schemas
from loginwatch.plans import ingest, late
from loginwatch.plans.tables import FleetTables
from loginwatch.streaming import logins as login_stream

NINE = dt.datetime(2026, 3, 10, 9)


def record(i: int, at: dt.datetime, delay: int = 0, client: str = "KIOSK"):
    text = f"audit\naction_id:LGIS\nserver_principal_name:DOM\\ADMIN\nserver_instance_name:DB1\nhost_name:{client}\n"
    return (i, "M1", at, "Application", "MSSQLSERVER", 33205, text, at + dt.timedelta(minutes=delay))


def fleet(spark, folder: str) -> FleetTables:
    small = {"principals": schemas.PRINCIPALS, "group_members": schemas.GROUP_MEMBERS, "excluded_logins": schemas.EXCLUDED_LOGINS}
    for name, schema in (small | {"allow_list": schemas.ALLOW_LIST, "attendance": schemas.ATTENDANCE}).items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return FleetTables(spark, folder, landed_events=f"{folder}/landed")


def land(spark, folder: str, name: str, rows: list) -> None:
    spark.createDataFrame(rows, schemas.AUDIT_EVENTS).write.parquet(f"{folder}/{name}")
    ingest.ingest_audit_events(spark, f"{folder}/{name}", f"{folder}/landed", f"{folder}/quarantine")


def alerts(df) -> Counter:
    return Counter((r.window_end, r.event_ts, r.late_logins, r.description.split()[-1]) for r in df.collect())


def test_catch_up_touches_only_days_with_late_records(spark, workdir):
    t, minute, day = fleet(spark, workdir), dt.timedelta(minutes=1), dt.timedelta(days=1)
    midnight = NINE.replace(hour=0)
    land(spark, workdir, "first", [record(1, NINE), record(2, NINE + minute, 60), record(3, NINE + day), record(4, midnight - 2 * minute), record(5, midnight - 2 * minute, 30)])
    stored = f"{workdir}/late"
    first = alerts(late.catch_up_late_alerts(t, stored))
    # One alert for the morning, with the punctual login too, and one for the run at midnight.
    assert {(end, n) for end, _, n, _ in first} == {(NINE + 4 * minute, 1), (midnight, 1)} and sum(first.values()) == 2
    assert {r[0] for r in spark.read.parquet(stored).select("window_date").distinct().collect()} == {midnight.date()}
    assert alerts(late.catch_up_late_alerts(t, stored)) == first

    land(spark, workdir, "second", [record(6, NINE + day, 600), record(7, NINE + 2 * minute, 120)])
    since = NINE + 123 * minute
    files = set(glob.glob(f"{stored}/window_date={midnight.date()}/*.parquet"))
    only_new = alerts(late.catch_up_late_alerts(t, stored, arrived_from=since))
    assert files == set(glob.glob(f"{stored}/window_date={midnight.date()}/*.parquet"))
    assert only_new - first == Counter({k: 1 for k in only_new if k[0] > NINE + 12 * 60 * minute}) and len(only_new) == 3
    everything = alerts(late.catch_up_late_alerts(t, stored))
    assert {(end, n) for end, _, n, _ in everything} == {(NINE + 4 * minute, 2), (midnight, 1), (NINE + day + 4 * minute, 1)}


def test_nothing_late_gives_no_alerts(spark, workdir):
    t = fleet(spark, workdir)
    land(spark, workdir, "first", [record(1, NINE), record(2, NINE, 3)])
    assert late.catch_up_late_alerts(t, f"{workdir}/late").collect() == []


def test_catch_up_plan_reads_only_its_dates(spark, workdir):
    t = fleet(spark, workdir)
    land(spark, workdir, "first", [record(i, NINE + dt.timedelta(days=i), 60) for i in range(5)])
    plan = t.audit_scan(dates=[NINE.date()])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan or "PartitionFilters: [event_date" in plan
    assert [r.record_id for r in t.audit_scan(dates=[NINE.date()]).collect()] == [0]


def staged_files(path: str) -> int:
    return len(glob.glob(f"{path}/*/*.parquet")) + len(glob.glob(f"{path}/*/*/*.parquet"))


def test_feed_gets_each_login_once_after_a_stopped_write(spark, workdir):
    store, feed = f"{workdir}/kept", f"{workdir}/arrivals"
    batch = spark.createDataFrame([(i, "M", "Application", NINE + dt.timedelta(days=i), "A", "DB1", "WS") for i in range(40)], schemas.KEPT_LOGINS).repartition(4)
    # A write that was stopped before its file was moved into place.
    os.makedirs(f"{feed}/batch=0/_temporary/0")
    login_stream.store_kept_batch(batch, 0, store, feed)
    files = glob.glob(f"{feed}/batch=0/*.parquet")
    assert len(files) == 1
    # Stopped after that move and before the job's end marker: the batch runs again.
    os.rename(f"{feed}/batch=0/_SUCCESS", f"{workdir}/marker")
    login_stream.store_kept_batch(batch, 0, store, feed)
    assert glob.glob(f"{feed}/batch=0/*.parquet") == files
    assert spark.read.schema(login_stream.ARRIVALS).parquet(feed).count() == 40
    assert login_stream.read_stored_kept_logins(spark, store).count() == 40
