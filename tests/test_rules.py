"""The alert rules on hand-built login summaries, one case per behaviour.

All names, clients and punches below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from loginwatch import schemas
from loginwatch.plans import detection

D = dt.date(2024, 1, 15)  # Jalali 1402/10/25
AS_OF = dt.datetime(2024, 1, 15, 10, 0, 0)


def at(h, m, s=0, day=D):
    return dt.datetime(day.year, day.month, day.day, h, m, s)


# case: (logins [(login, client, time)], allow [(login, pid, pattern)], punches [(pid, date, minute)], as_of, alerts)
CASES = {
    "unknown_admin": ([("A1", "WS9", at(9, 56)), ("A1", "WS9", at(9, 58, 30))], [], [], AS_OF, 1),
    "on_site": ([("A2", "WS2", at(9, 57))], [("A2", 2, "WS%")], [(2, "1402/10/25", 480), (2, "1402/10/25", 598)], AS_OF, 0),
    "unknown_client": ([("A3", "KIOSK", at(9, 57))], [("A3", 3, "WS%")], [(3, "1402/10/25", 480), (3, "1402/10/25", 598)], AS_OF, 1),
    "after_last_punch": ([("A4", "WS4", at(9, 57))], [("A4", 4, "WS4")], [(4, "1402/10/25", 360), (4, "1402/10/25", 540)], AS_OF, 1),
    "open_shift": ([("A5", "WS5", at(9, 57))], [("A5", 5, "%S5%")], [(5, "1402/10/25", 480)], AS_OF, 0),
    "absent": ([("A6", "WS6", at(9, 57))], [("A6", 6, "WS%")], [], AS_OF, 0),
    "inclusive_bounds": (
        [("A7", "WS7", at(9, 56)), ("A7", "WS7", at(9, 58))],
        [("A7", 7, "WS%")],
        [(7, "1402/10/25", 596), (7, "1402/10/25", 598)],
        AS_OF,
        0,
    ),
    "one_second_late": ([("A8", "WS8", at(9, 58, 1))], [("A8", 8, "WS%")], [(8, "1402/10/25", 480), (8, "1402/10/25", 598)], AS_OF, 1),
    "overlapping_patterns": (
        [("A9", "WS9", at(9, 57))],
        [("A9", 9, "WS%"), ("A9", 9, "%9")],
        [(9, "1402/10/25", 360), (9, "1402/10/25", 540)],
        AS_OF,
        2,
    ),
    "across_midnight": (
        [("A10", "WS1", at(23, 58)), ("A10", "WS1", at(0, 1, day=dt.date(2024, 1, 16)))],
        [("A10", 10, "WS%")],
        [(10, "1402/10/25", 1320), (10, "1402/10/25", 1439), (10, "1402/10/26", 0)],
        dt.datetime(2024, 1, 16, 0, 2, 0),
        2,
    ),
    "minutes_wrap": ([("A11", "WS1", at(9, 57))], [("A11", 11, "WS%")], [(11, "1402/10/25", 1920), (11, "1402/10/25", 2038)], AS_OF, 0),
}


def frames(spark, logins, allow, punches):
    batch = spark.createDataFrame(
        [(i, "M1", "Application", t, login, "DB1", client) for i, (login, client, t) in enumerate(logins)],
        schemas.KEPT_LOGINS,
    )
    allow_df = spark.createDataFrame(allow, schemas.ALLOW_LIST)
    punch_df = spark.createDataFrame(punches, schemas.ATTENDANCE)
    return batch, allow_df, punch_df


@pytest.mark.parametrize("case", sorted(CASES))
def test_alert_count(spark, case):
    logins, allow, punches, as_of, expected = CASES[case]
    batch, allow_df, punch_df = frames(spark, logins, allow, punches)
    alerts = detection.detect_alerts(batch, allow_df, punch_df, as_of, 5)
    assert alerts.count() == expected


def test_unknown_admin_alert_row(spark):
    batch, allow_df, punch_df = frames(spark, *CASES["unknown_admin"][:3])
    row = detection.detect_alerts(batch, allow_df, punch_df, AS_OF, 5).collect()[0]
    assert row.asDict() == {
        "event_source": "DB1",
        "module": "AdminLogins",
        "event_ts": at(9, 56),
        "severity": "WRN",
        "description": "Unexpected Login as sysadmin from WS9 client with A1 login between 09:56:00 and 09:58:30 for 2 times.",
        "is_sms": 1,
    }


def test_absent_admin_alerts_when_asked(spark):
    batch, allow_df, punch_df = frames(spark, *CASES["absent"][:3])
    assert detection.detect_alerts(batch, allow_df, punch_df, AS_OF, 5, alert_when_absent=True).count() == 1


def test_distinct_collapses_overlapping_patterns(spark):
    batch, allow_df, punch_df = frames(spark, *CASES["overlapping_patterns"][:3])
    assert detection.detect_alerts(batch, allow_df, punch_df, AS_OF, 5, distinct=True).count() == 1


def test_null_client_gives_null_description(spark):
    batch = spark.createDataFrame([(1, "M1", "Application", at(9, 57), "A1", "DB1", None)], schemas.KEPT_LOGINS)
    allow_df = spark.createDataFrame([], schemas.ALLOW_LIST)
    punch_df = spark.createDataFrame([], schemas.ATTENDANCE)
    rows = detection.detect_alerts(batch, allow_df, punch_df, AS_OF, 5).collect()
    assert len(rows) == 1 and rows[0].description is None


def test_instances_are_analysed_separately(spark):
    logins = [(1, "M1", "Application", at(9, 57), "A1", "DB1", "WS9"), (2, "M2", "Application", at(9, 58), "A1", "DB2", "WS9")]
    batch = spark.createDataFrame(logins, schemas.KEPT_LOGINS)
    allow_df = spark.createDataFrame([], schemas.ALLOW_LIST)
    punch_df = spark.createDataFrame([], schemas.ATTENDANCE)
    rows = detection.detect_alerts(batch, allow_df, punch_df, AS_OF, 5).collect()
    assert sorted((r.event_source, r.description.endswith("for 1 times.")) for r in rows) == [("DB1", True), ("DB2", True)]
