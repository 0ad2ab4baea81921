"""Reports on a few made-up rows whose answers can be read off."""

from __future__ import annotations

import datetime as dt

import pytest

from loginwatch import schemas
from loginwatch.operators.windows import lookback_windows
from loginwatch.plans import reports

ONE, TWO = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


def at(hour: int, minute: int = 0, day: dt.date = ONE) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour, minute))


@pytest.fixture(scope="module")
def kept(spark):
    rows = [(at(9), "ADM", "DB1", "WS1"), (at(9, 3), "ADM", "DB1", "WS2"), (at(10), "OPS", "DB1", "WS1"), (at(8, 0, TWO), "ADM", "DB2", "WS1")]
    return spark.createDataFrame([(i, "M", "Application", *r) for i, r in enumerate(rows)], schemas.KEPT_LOGINS)


def rows(df, *columns):
    found = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_logins_per_day(kept):
    assert rows(reports.admin_logins_per_day(kept), "instance", "login", "day", "logins", "clients", "first_login", "last_login") == {
        ("DB1", "ADM", ONE, 2, 2, at(9), at(9, 3)),
        ("DB1", "OPS", ONE, 1, 1, at(10), at(10)),
        ("DB2", "ADM", TWO, 1, 1, at(8, 0, TWO), at(8, 0, TWO)),
    }
    assert rows(reports.service_account_activity(kept), "instance", "login", "day", "logins", "clients") == {
        ("DB1", "ADM", ONE, 2, 2), ("DB1", "OPS", ONE, 1, 1), ("DB2", "ADM", TWO, 1, 1),
    }


def test_clients(spark, kept):
    assert rows(reports.top_admin_clients(kept)) == {("DB1", 1, "WS1", 2), ("DB1", 2, "WS2", 1), ("DB2", 1, "WS1", 1)}
    assert rows(reports.top_admin_clients(kept, 1)) == {("DB1", 1, "WS1", 2), ("DB2", 1, "WS1", 1)}
    allowed = spark.createDataFrame([("ADM", 1, "_S1"), ("ADM", 1, "WS1")], schemas.ALLOW_LIST)
    assert rows(reports.first_seen_admin_clients(kept, allowed)) == {
        ("ADM", "WS1", at(9), "DB1", 2, True), ("ADM", "WS2", at(9, 3), "DB1", 1, False), ("OPS", "WS1", at(10), "DB1", 1, False),
    }


def test_unresolved_checks_keep_accounts_without_logins(spark, kept):
    principals = [("db1", 1, "adm", "U", None), ("db1", 2, "idle", "G", None), ("db1", 3, "adm", "C", None), ("db1", 4, "ops", "S", 1)]
    found = reports.unresolved_role_checks(spark.createDataFrame(principals, schemas.PRINCIPALS), kept)
    assert rows(found) == {("db1", "adm", "U", 2), ("db1", "idle", "G", 0)}


def test_a_login_in_the_overlap_counts_in_both_runs(kept):
    found = reports.window_admin_login_counts(lookback_windows(kept))
    assert rows(found, "instance", "window_end", "logins", "accounts", "clients") == {
        ("DB1", at(9, 4), 2, 1, 2), ("DB1", at(9, 8), 1, 1, 1), ("DB1", at(10, 4), 1, 1, 1), ("DB2", at(8, 4, TWO), 1, 1, 1),
    }


def test_repeated_alerts(spark):
    alert = lambda text, end: ("DB1", "AdminLogins", at(9), "WRN", text, 1, end)
    schema = "event_source string, module string, event_ts timestamp_ntz, severity string, description string, is_sms int, window_end timestamp_ntz"
    replayed = spark.createDataFrame([alert("a", at(9, 8)), alert("a", at(9, 4)), alert("b", at(9, 4)), alert("b", at(0, 0, TWO))], schema)
    assert rows(reports.alert_counts_per_instance_day(replayed)) == {("DB1", ONE, 3, 2), ("DB1", TWO, 1, 1)}
    assert rows(reports.alert_first_occurrence(replayed), "description", "first_window_end", "last_window_end", "raised") == {
        ("a", at(9, 4), at(9, 8), 2), ("b", at(9, 4), at(0, 0, TWO), 2),
    }


def test_staged_batches(spark):
    staged = [(1, at(8), "WS1"), (2, at(8), None), (3, at(9), "WS1")]
    records = spark.createDataFrame([(i, batch, batch, "ADM", "DB1", client) for i, batch, client in staged], schemas.LOGON_RECORDS)
    found = reports.staged_batch_summary(records)
    assert rows(found, "instance", "batches", "latest_batch", "rows", "superseded_rows", "null_clients") == {("DB1", 2, at(9), 3, 2, 1)}


def test_allow_list_hygiene(spark, kept):
    listed = [("adm", 1, "WS1"), ("ADM", 1, "WS9"), ("ADM", 1, "WS9"), ("GONE", 2, "%"), ("OPS", 3, "W%")]
    assert rows(reports.allow_list_issues(spark.createDataFrame(listed, schemas.ALLOW_LIST), kept)) == {
        ("adm", 1, "WS1", "not_upper"), ("ADM", 1, "WS9", "repeated"), ("ADM", 1, "WS9", "pattern_unused"), ("GONE", 2, "%", "login_unseen"),
    }
    listed = [("ADM", 1, "WS%"), ("ADM", 1, "WS[12]"), ("ADM", 1, "WS2"), ("ADM", 1, "X%"), ("OPS", 3, "WS1")]
    assert rows(reports.overlapping_allow_patterns(spark.createDataFrame(listed, schemas.ALLOW_LIST), kept)) == {
        ("ADM", "WS%", "WS[12]", 2), ("ADM", "WS%", "WS2", 1), ("ADM", "WS2", "WS[12]", 1),
    }


def test_attendance(spark, kept):
    tenth, eleventh = "1404/12/10", "1404/12/11"  # the two days of the logins
    punches = [(1, tenth, 480), (1, tenth, 960), (1, "1404/12/12", 480), (2, tenth, None)]
    punches += [(4, tenth, 480), (4, tenth, 480), (4, tenth, 960), (4, eleventh, 480), (4, eleventh, 1500)]
    attendance = spark.createDataFrame(punches, schemas.ATTENDANCE)
    checks = ["single_punch", "repeated_punch", "past_midnight", "null_punch"]
    assert rows(reports.attendance_anomalies(attendance), "personnel_id", "work_date", "punches", *checks) == {
        (1, "1404/12/12", 1, True, False, False, False),
        (2, tenth, 1, False, False, False, True),
        (4, tenth, 3, False, True, False, False),
        (4, eleventh, 2, False, False, True, False),
    }
    people = spark.createDataFrame([("ADM", 1, "WS1"), ("ADM", 1, "WS2"), ("OPS", 2, "%"), ("GONE", 3, "%")], schemas.ALLOW_LIST)
    assert rows(reports.admin_presence_coverage(people, attendance, kept)) == {(1, 2, 2, 1), (2, 1, 0, 1), (3, 0, 0, 0)}


def test_copies_that_differ_are_told_apart(spark):
    event = lambda number, text: (number, "M", at(9), "Application", "MSSQLSERVER", 33205, text, at(9, 1))
    raw = [event(1, "a"), event(1, "a"), event(2, "a"), event(2, None), event(2, "a"), event(3, "a")]
    found = reports.duplicate_audit_events(spark.createDataFrame(raw, schemas.AUDIT_EVENTS))
    assert rows(found, "record_id", "copies", "identical") == {(1, 2, True), (2, 3, False)}
