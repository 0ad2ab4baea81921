"""Equivalences between the job's forms: replay vs single runs, fleet vs per instance."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from loginwatch.functions.calendar import jalali_date_py
from loginwatch.operators import events
from loginwatch.plans import catalog, detection
from loginwatch.plans.tables import FleetTables
from tests.conftest import table_dir


def visible_attendance(attendance, end: dt.datetime):
    day = jalali_date_py(end.date())
    sec = end.hour * 3600 + end.minute * 60 + end.second
    return attendance.where(
        F.col("minute_of_day").isNotNull()
        & ((F.col("work_date") < day) | ((F.col("work_date") == day) & (F.col("minute_of_day") * 60 <= sec)))
    )


def test_replay_window_equals_single_run(spark):
    t = FleetTables(spark, table_dir("sf0.01"))
    kept = catalog.whole_period_kept(t).cache()
    replay = detection.replay_unexpected_admin_logins(kept, t.allow_list(), t.attendance()).cache()
    ends = [r.window_end for r in replay.select("window_end").distinct().orderBy("window_end").collect()]
    for end in ends[:: max(1, len(ends) // 4)][:4]:
        start, _ = events.lookback_bounds(end, 5)
        batch = kept.where((F.col("login_time") >= start) & (F.col("login_time") < end))
        single = detection.detect_alerts(batch, t.allow_list(), visible_attendance(t.attendance(), end), end, 5)
        expected = Counter(tuple(r) for r in single.collect())
        got = Counter(tuple(r)[1:] for r in replay.where(F.col("window_end") == end).collect())
        assert got == expected and got


def test_fleet_run_equals_union_of_instance_runs(spark):
    t = FleetTables(spark, table_dir("sf0.01"))
    batch = catalog.window_kept(t).cache()
    allow, attendance = t.allow_list(), t.attendance()
    fleet = Counter(
        tuple(r) for r in detection.detect_alerts(batch, allow, attendance, catalog.REPORT_AS_OF, catalog.REPORT_MINUTES).collect()
    )
    union = Counter()
    for (instance,) in batch.select("instance").distinct().collect():
        one = batch.where(F.col("instance") == instance)
        union.update(
            tuple(r) for r in detection.detect_alerts(one, allow, attendance, catalog.REPORT_AS_OF, catalog.REPORT_MINUTES).collect()
        )
    assert fleet == union and fleet
