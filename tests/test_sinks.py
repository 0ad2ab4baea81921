"""Retry-safe sinks: staging, purge, alerts, non-admin store and the event table.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

from loginwatch import schemas
from loginwatch.plans import ingest
from loginwatch.sources import readers

T0 = dt.datetime(2026, 3, 10, 9, 0, 0)
B1 = dt.datetime(2026, 3, 10, 8, 55, 0)
B2 = dt.datetime(2026, 3, 10, 8, 59, 0)


def staged(spark, path):
    return Counter(tuple(r) for r in readers.read_logon_records(spark, path).collect())


def kept(spark, rows):
    return spark.createDataFrame(
        [(rid, "M", "Application", t, login, inst, client) for rid, t, login, inst, client in rows], schemas.KEPT_LOGINS
    )


def test_missing_staging_table_reads_empty(spark, workdir):
    df = readers.read_logon_records(spark, f"{workdir}/nothing-here", instances=["DB1"])
    assert df.count() == 0 and df.columns == schemas.LOGON_COLUMNS


def test_refresh_non_admins_keeps_absent_servers(spark, workdir):
    path = f"{workdir}/nonadmin"
    p1 = spark.createDataFrame([("S1", 1, "a", "U", 0), ("S2", 1, "b", "U", 0)], schemas.PRINCIPALS)
    m = spark.createDataFrame([], schemas.GROUP_MEMBERS)
    ingest.refresh_non_admin_logins(p1, m, path)
    p2 = spark.createDataFrame([("S1", 1, "a", "U", 1)], schemas.PRINCIPALS)
    out = ingest.refresh_non_admin_logins(p2, m, path)
    assert out.count() == 0
    stored = spark.read.schema(ingest.NON_ADMIN_STORE).parquet(path).where("login is not null")
    assert {(r.server_name, r.login) for r in stored.collect()} == {("S2", "B")}
    again = ingest.refresh_non_admin_logins(p1, m, path)
    assert {(r.server_name, r.login) for r in again.collect()} == {("S1", "A"), ("S2", "B")}
