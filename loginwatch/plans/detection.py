"""End-to-end plans: one detection run, the replay of every scheduled run, and variants.

A detection run is one lazy Catalyst plan from the raw audit files to alert rows:

    audit files -> time + record filters (pushed into the scan)
      -> successful-login LIKE -> regex parse -> normalise
      -> anti-join service accounts -> anti-join known non-admins -> collapse copies
      -> per-(instance, login, client) summary (partial aggregation)
      -> allow-list join (login equality + pattern residual)
      -> presence join (person equality + Jalali date range) -> rules -> alerts

Data crosses the network only at the copy collapse (keyed by record, never skewed), the
summary (already aggregated map-side), and joins whose small sides Spark broadcasts
when their measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginwatch.functions.calendar import jalali_date_py
from loginwatch.operators import detect, events, identity, presence
from loginwatch.operators.windows import lookback_windows
from loginwatch.plans.tables import FleetTables
from loginwatch.session import cut_lineage
from loginwatch.sources import sinks

REPLAY_LENGTH = 5
REPLAY_SLIDE = 4


def kept_logins(logins: DataFrame, excluded: DataFrame, non_admins: DataFrame) -> DataFrame:
    """Possible administrator logins: service accounts and known non-admins removed."""
    return identity.drop_non_admins(events.drop_excluded_logins(logins, excluded), non_admins)


def fleet_kept_logins(t: FleetTables, **bounds) -> DataFrame:
    """Kept logins of the whole fleet, each audit record once; ``bounds`` limit the scan.

    Copies are collapsed last, on the narrow parsed rows of possible admins only. The
    parsed columns come from a record's time and message, which its copies share, so a
    hash ``distinct`` (partially aggregated map-side) leaves one row per record without
    sorting the raw audit rows.
    """
    scan = t.audit_scan(**bounds)
    logins = events.login_rows(scan)
    non_admins = identity.non_admin_logins(t.principals(), t.group_members())
    return events.collapse_copies(kept_logins(logins, t.excluded_logins(), non_admins))


def window_kept_logins(t: FleetTables, as_of, minutes: int) -> DataFrame:
    start, end = events.lookback_bounds(as_of, minutes)
    return fleet_kept_logins(t, time_from=start, time_to=end)


def run_presence(attendance: DataFrame, as_of, minutes: int) -> DataFrame:
    """Presence for the dates a run's logins can span, open shifts closed at ``as_of``."""
    start, end = events.lookback_bounds(as_of, minutes)
    first, last = jalali_date_py(start.date()), jalali_date_py(end.date())
    punches = presence.presence_in_range(attendance, first, last)
    return presence.close_open_shift(presence.daily_presence(presence.punch_time(punches)), as_of)


def attached_summaries(batch: DataFrame, allow_list: DataFrame, attendance: DataFrame, as_of, minutes: int) -> DataFrame:
    stats = detect.login_stats(batch)
    matched = detect.match_allow_list(stats, allow_list)
    return presence.attach_presence(matched, run_presence(attendance, as_of, minutes))


def detect_alerts(
    batch: DataFrame,
    allow_list: DataFrame,
    attendance: DataFrame,
    as_of,
    minutes: int,
    alert_when_absent: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Alerts of one run from its kept logins (every active instance, each on its own)."""
    attached = attached_summaries(batch, allow_list, attendance, as_of, minutes)
    return detect.flagged_to_alerts(attached, alert_when_absent, distinct)


def unknown_admin_alerts(batch: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Rule 1 alone: summaries without any allow-list match; attendance is not read."""
    matched = detect.match_allow_list(detect.login_stats(batch), allow_list)
    unknown = detect.unknown_admin_or_client(presence.with_login_clock(matched))
    return detect.to_alerts(unknown)


def detect_unexpected_admin_logins(
    t: FleetTables,
    as_of,
    minutes: int = 5,
    alert_when_absent: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """One fleet-wide run as a lazy plan (no storage): raw records to alert rows."""
    batch = window_kept_logins(t, as_of, minutes)
    return detect_alerts(batch, t.allow_list(), t.attendance(), as_of, minutes, alert_when_absent, distinct)


def run_detection(
    t: FleetTables,
    as_of,
    minutes: int,
    staging_path: str,
    alerts_path: str,
    alert_when_absent: bool = False,
) -> DataFrame:
    """One scheduled run with its side effects, safe to retry with the same ``as_of``.

    The kept batch is materialised once (it feeds two sinks), staged for its active
    instances with their superseded batches purged, analysed, and its alerts stored in
    the run's own partition of the alert table. Returns this run's stored alerts.
    """
    start, _ = events.lookback_bounds(as_of, minutes)
    batch = window_kept_logins(t, as_of, minutes).persist()
    try:
        sinks.stage_logon_batch(batch, staging_path, start)
        alerts = detect_alerts(batch, t.allow_list(), t.attendance(), as_of, minutes, alert_when_absent)
        sinks.write_alerts(alerts, alerts_path, as_of)
    finally:
        batch.unpersist()
    return sinks.read_alerts(t.spark, alerts_path, as_of)


# --- replay of every scheduled run -------------------------------------------------------


def window_summaries(kept: DataFrame, length: int = REPLAY_LENGTH, slide: int = REPLAY_SLIDE) -> DataFrame:
    """Login summaries of every scheduled run window that has kept logins."""
    return detect.login_stats(lookback_windows(kept, length, slide), extra_keys=("window_end",))


def attach_visible_presence(summaries: DataFrame, allow_list: DataFrame, attendance: DataFrame) -> DataFrame:
    """Window summaries matched to the allow-list, with the presence each run could see.

    The matched summaries feed both sides of a join, so they are materialised once (they are
    aggregated, hence small) instead of recomputing the whole chain from the audit scan for each.
    """
    return attach_run_presence(cut_lineage(presence.with_login_clock(detect.match_allow_list(summaries, allow_list))), attendance)


def attach_run_presence(matched: DataFrame, attendance: DataFrame) -> DataFrame:
    """Window summaries of known persons (``personnel_id``) with the presence each run could see.

    ``matched`` are login summaries carrying ``window_end`` and the login clock. A run only sees punches
    made by its end, so presence is aggregated per run from the visible raw punches
    rather than from the finished attendance table. The aggregation runs on distinct
    (person, run, date span) keys and is joined back, so repeated allow-list matches
    stay repeated.
    """
    span_keys = ["personnel_id", "window_end", "start_jalali", "finish_jalali"]
    keys = cut_lineage(presence.with_run_clock(presence.span_dates(matched, span_keys), "window_end"))
    punches = presence.punch_time(attendance)
    seen = keys.join(punches, ["personnel_id", "work_date"])
    daily = presence.visible_punches(seen).groupBy(*span_keys, "end_sec", "work_date").agg(
        F.min("punch_sec").cast("int").alias("in_sec"), F.max("punch_sec").cast("int").alias("out_sec")
    )
    daily = presence.close_open_shift(daily, now_sec=F.col("end_sec")).drop("end_sec")
    return matched.join(daily, span_keys, "left")


def window_alerts(summaries: DataFrame, allow_list: DataFrame, attendance: DataFrame) -> DataFrame:
    """Alerts (with ``window_end``) of the runs whose window summaries are given."""
    attached = attach_visible_presence(summaries, allow_list, attendance)
    return detect.flagged_to_alerts(attached, extra_columns=("window_end",))


def replay_unexpected_admin_logins(
    kept: DataFrame, allow_list: DataFrame, attendance: DataFrame, length: int = REPLAY_LENGTH, slide: int = REPLAY_SLIDE
) -> DataFrame:
    """In one job, the alerts every scheduled run over the period would have raised."""
    return window_alerts(window_summaries(kept, length, slide), allow_list, attendance)
