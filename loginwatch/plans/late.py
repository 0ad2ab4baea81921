"""Alerts for administrator logins that no scheduled run saw, because their records came too late.

A catch-up finds the late records in the landed event table by their times alone. Only the days
that they touch are then read with their messages and analysed again. The alerts of those days
replace what an earlier catch-up stored for them, so a repeated one changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampNTZType

from loginwatch import schemas
from loginwatch.functions.calendar import ntz
from loginwatch.operators.detect import flagged_to_alerts
from loginwatch.operators.windows import last_run_end, lookback_windows
from loginwatch.plans.detection import REPLAY_LENGTH, REPLAY_SLIDE, attach_visible_presence, fleet_kept_logins, window_summaries
from loginwatch.plans.tables import FleetTables
from loginwatch.session import cut_lineage
from loginwatch.sources.readers import RECORD_KEY, read_table_or_empty
from loginwatch.sources.sinks import overwrite_partitions

LATE_ALERTS = StructType(
    [StructField("window_end", TimestampNTZType(), True)]
    + schemas.ALERTS.fields
    + [StructField("late_logins", LongType(), True), StructField("window_date", DateType(), True)]
)
SUMMARY = ["window_end", "instance", "login", "client"]


def late_records(t: FleetTables, dates: list[dt.date] | None = None) -> DataFrame:
    """Keys and times of the landed records that came after the last run covering them."""
    records = t.audit_scan(dates=dates).select(*RECORD_KEY, "time_created", "ingested_at")
    return records.where(F.col("ingested_at") > last_run_end("time_created", REPLAY_LENGTH, REPLAY_SLIDE))


def touched_window_dates(late: DataFrame) -> list[dt.date]:
    """The days on which the runs ended that should have seen the late records."""
    ends = lookback_windows(late, REPLAY_LENGTH, REPLAY_SLIDE, "time_created")
    return sorted(r[0] for r in ends.select(F.to_date("window_end")).distinct().collect())


def late_window_alerts(t: FleetTables, window_dates: list[dt.date]) -> DataFrame:
    """Alerts of all login summaries of these days that hold at least one late login.

    An alert describes all logins of its summary, the punctual ones as well. The day before each
    is read too, for windows over midnight.
    """
    dates = sorted({day - dt.timedelta(days=back) for day in window_dates for back in (0, 1)})
    kept = cut_lineage(fleet_kept_logins(t, dates=dates))
    came_late = kept.join(late_records(t, dates).select(*RECORD_KEY), RECORD_KEY, "left_semi")
    counted = lookback_windows(came_late, REPLAY_LENGTH, REPLAY_SLIDE).groupBy(*SUMMARY).agg(F.count(F.lit(1)).alias("late_logins"))
    summaries = window_summaries(kept).join(counted.where(F.to_date("window_end").isin(window_dates)), SUMMARY)
    attached = attach_visible_presence(summaries, t.allow_list(), t.attendance())
    return flagged_to_alerts(attached, extra_columns=("window_end", "late_logins"))


def catch_up_late_alerts(t: FleetTables, alerts_path: str, arrived_from: dt.datetime | str | None = None) -> DataFrame:
    """Stores the alerts that late records call for, and returns all that are stored.

    ``t`` must read a landed event table. With ``arrived_from``, only days touched by records that
    came since then are looked at: a daily catch-up passes the time of the one before.
    """
    late = late_records(t)
    if arrived_from is not None:
        late = late.where(F.col("ingested_at") >= ntz(arrived_from))
    window_dates = touched_window_dates(late)
    if window_dates:
        alerts = late_window_alerts(t, window_dates).withColumn("window_date", F.to_date("window_end"))
        overwrite_partitions(alerts.select(*LATE_ALERTS.fieldNames()), alerts_path, ["window_date"])
    return read_late_alerts(t, alerts_path)


def read_late_alerts(t: FleetTables, alerts_path: str) -> DataFrame:
    return read_table_or_empty(t.spark, alerts_path, LATE_ALERTS).select("window_end", *schemas.ALERT_COLUMNS, "late_logins")
