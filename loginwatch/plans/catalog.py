"""Named queries over a folder of the job's tables, each a function of (spark, base_dir).

These are the entry points a scheduler or an analyst calls: each one binds the job's
standard parameters (a run at ``REPORT_AS_OF`` looking back ``REPORT_MINUTES``, or the
whole period), reads the tables under ``base_dir`` and returns a DataFrame. Queries with
side effects write into fresh folders under the session's shared checkpoint folder and
return what they stored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginwatch.functions import calendar, names, patterns
from loginwatch.operators import detect, events, identity, presence
from loginwatch.operators.windows import lookback_windows
from loginwatch.plans import client_summaries, detection, intrusion, investigations, late, message_templates
from loginwatch.plans import proposals, rate_changes, reports, routes, shared_clients, site_presence
from loginwatch.plans.tables import FleetTables
from loginwatch.session import cut_lineage, new_work_dir
from loginwatch.sources import readers, sinks
from loginwatch.sources.readers import RECORD_KEY

REPORT_AS_OF = _dt.datetime(2026, 3, 16, 12, 0, 0)
REPORT_MINUTES = 1440
JOB_MINUTES = 5
REPORT_DOMAIN = "KAVORIN.TEST"
REPORT_PORT = 49149
ATTENDANCE_FIRST = "1404/12/10"
ATTENDANCE_LAST = "1405/01/10"
STAGED_PREFIX = "KAV-"


def _t(spark: SparkSession, base: str) -> FleetTables:
    return FleetTables(spark, base)


# --- shared intermediate results ---------------------------------------------------------


def normalized_logins(t: FleetTables) -> DataFrame:
    """Normalised successful logins of the whole period, each record once."""
    return events.collapse_copies(events.login_rows(t.audit_scan()))


def excluded_removed(t: FleetTables) -> DataFrame:
    return events.drop_excluded_logins(normalized_logins(t), t.excluded_logins())


def fleet_non_admins(t: FleetTables) -> DataFrame:
    return identity.non_admin_logins(t.principals(), t.group_members())


def whole_period_kept(t: FleetTables) -> DataFrame:
    return detection.fleet_kept_logins(t)


def window_kept(t: FleetTables, as_of=REPORT_AS_OF, minutes: int = REPORT_MINUTES) -> DataFrame:
    return detection.window_kept_logins(t, as_of, minutes)


def first_arrivals(t: FleetTables) -> DataFrame:
    """Each audit record's logging time and first delivery, as a hash aggregation on the
    record key (the wide message column is never shuffled)."""
    return (
        t.audit_scan()
        .groupBy(*RECORD_KEY, "time_created")
        .agg(F.min("ingested_at").alias("ingested_at"))
    )


def report_presence(t: FleetTables, as_of=REPORT_AS_OF) -> DataFrame:
    return presence.close_open_shift(presence.daily_presence(presence.punch_time(t.attendance())), as_of)


def report_matched(t: FleetTables) -> DataFrame:
    return detect.match_allow_list(detect.login_stats(window_kept(t)), t.allow_list())


def report_attached(t: FleetTables) -> DataFrame:
    return presence.attach_presence(report_matched(t), report_presence(t))


# --- readers ---------------------------------------------------------------------------


def read_audit_events(spark, base):
    """Login-audit records of the database engine (one log, event id and provider family), each record once."""
    return _t(spark, base).audit_events()


def read_principals(spark, base):
    """The fleet's principal snapshot, every row as read."""
    return _t(spark, base).principals()


def read_group_members(spark, base):
    """Windows group listings per server, padding and repeats kept."""
    return _t(spark, base).group_members()


def read_allow_list(spark, base):
    """The allow-list with login and client pattern upper-cased."""
    return _t(spark, base).allow_list()


def read_attendance(spark, base):
    """Clock punches dated from 1404/12/10 to 1405/01/10 (Jalali, as text)."""
    return _t(spark, base).attendance(ATTENDANCE_FIRST, ATTENDANCE_LAST)


def read_logon_records(spark, base):
    """Staged logins of the instances whose name starts with the prefix ``KAV-``."""
    t = _t(spark, base)
    chosen = t.logon_records().select("instance").where(F.col("instance").startswith(STAGED_PREFIX)).distinct()
    return t.logon_records(instances=chosen)


def ingest_audit_events(spark, base):
    """Lands the audit export into a fresh event table and quarantine; returns the stored events."""
    t = _t(spark, base)
    work = new_work_dir(spark, "ingest")
    from loginwatch.plans.ingest import ingest_audit_events as ingest

    return ingest(spark, t.audit_path, f"{work}/events", f"{work}/quarantine")


# --- event operators -------------------------------------------------------------------


def within_lookback(spark, base):
    """Audit records logged in the 1,440 minutes before the report time."""
    return events.within_lookback(_t(spark, base).audit_scan(), REPORT_AS_OF, REPORT_MINUTES).dropDuplicates(RECORD_KEY)


def successful_logins(spark, base):
    """Records showing a successful login with its three needed keys in order."""
    return events.successful_logins(_t(spark, base).audit_scan()).dropDuplicates(RECORD_KEY)


def parse_audit_messages(spark, base):
    """Login, instance and client of every parsable successful login."""
    return events.collapse_copies(events.parse_audit_messages(events.successful_logins(_t(spark, base).audit_scan())))


def normalize_logins(spark, base):
    """Parsed logins in staging form (whole seconds, upper case, stored widths)."""
    return normalized_logins(_t(spark, base))


def drop_excluded_logins(spark, base):
    """Normalised logins without the service accounts."""
    return excluded_removed(_t(spark, base))


def drop_non_admins(spark, base):
    """Possible administrator logins of the whole period (the kept logins)."""
    t = _t(spark, base)
    return identity.drop_non_admins(excluded_removed(t), fleet_non_admins(t))


def quarantine_unparsed_audit_events(spark, base):
    """Successful-login records that do not parse, written to a quarantine folder and read back."""
    t = _t(spark, base)
    rows = events.unparsed_audit_messages(events.successful_logins(t.audit_scan())).dropDuplicates(RECORD_KEY)
    folder = new_work_dir(spark, "quarantine")
    rows.write.mode("overwrite").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def duplicate_audit_events(spark, base):
    """Records the export delivered more than once, and whether the copies agree."""
    return reports.duplicate_audit_events(_t(spark, base).raw_audit_events())


def late_audit_events(spark, base):
    """Records that reached the log after the last scheduled run covering them."""
    return reports.late_audit_events(first_arrivals(_t(spark, base)))


def active_instances(spark, base):
    """Instances with kept logins in the report window, with their counts."""
    return detect.active_instances(window_kept(_t(spark, base)))


# --- identity --------------------------------------------------------------------------


def non_admin_principals(spark, base):
    """Logins directly known not to be sysadmins."""
    return identity.non_admin_principals(_t(spark, base).principals())


def non_admin_groups(spark, base):
    """Windows groups that are not sysadmins."""
    return identity.non_admin_groups(_t(spark, base).principals())


def expand_groups(spark, base):
    """Direct members of the non-admin groups."""
    t = _t(spark, base)
    return identity.expand_groups(identity.non_admin_groups(t.principals()), t.group_members())


def non_admin_group_logins(spark, base):
    """Members reaching a server through a non-admin group without admin privilege."""
    t = _t(spark, base)
    return identity.non_admin_group_logins(identity.expand_groups(identity.non_admin_groups(t.principals()), t.group_members()))


def non_admin_logins(spark, base):
    """The fleet's known non-administrator logins per server."""
    return fleet_non_admins(_t(spark, base))


def refresh_non_admin_logins(spark, base):
    """Stores the non-admin login set in a fresh store; returns the stored rows."""
    t = _t(spark, base)
    from loginwatch.plans.ingest import refresh_non_admin_logins as refresh

    return refresh(t.principals(), t.group_members(), new_work_dir(spark, "non_admin_logins"))


def transitive_group_members(spark, base):
    """Every account reachable through nested groups, with its shortest depth."""
    return identity.transitive_group_members(_t(spark, base).group_members())


def unresolved_role_checks(spark, base):
    """Principals with an unresolved sysadmin check and their kept logins."""
    t = _t(spark, base)
    return reports.unresolved_role_checks(t.principals(), whole_period_kept(t))


# --- names -----------------------------------------------------------------------------


def qualify_instance_name(spark, base):
    """Connection labels of the fleet's server names."""
    servers = _t(spark, base).principals().select("server_name").distinct()
    return names.qualify_instance_name(servers, REPORT_DOMAIN, REPORT_PORT)


def build_endpoints(spark, base):
    """Connection endpoints from the host inventory."""
    return names.build_endpoints(_t(spark, base).hosts())


# --- summaries and matching ----------------------------------------------------------------


def login_stats(spark, base):
    """Per instance, login and client: first and last login time and count in the report window."""
    return detect.login_stats(window_kept(_t(spark, base)))


def client_pattern_match(spark, base):
    """Every allow-list pattern and observed client it admits."""
    t = _t(spark, base)
    pats = t.allow_list().select("client_pattern").distinct()
    clients = normalized_logins(t).select("client").distinct()
    return patterns.client_pattern_pairs(pats, clients)


def match_allow_list(spark, base):
    """Report-window summaries with the personnel id of each allow-list row that admits them."""
    return report_matched(_t(spark, base))


def time_of_day(spark, base):
    """Seconds after midnight of each staged login."""
    return _t(spark, base).logon_records().select("id", calendar.time_of_day("login_time").alias("login_sec"))


def jalali_date(spark, base):
    """Jalali date of each staged login."""
    return _t(spark, base).logon_records().select("id", calendar.jalali_date("login_time").alias("login_jalali"))


def punch_time(spark, base):
    """Each punch as seconds after midnight."""
    return presence.punch_time(_t(spark, base).attendance())


def daily_presence(spark, base):
    """Earliest and latest punch per person and Jalali date."""
    return presence.daily_presence(presence.punch_time(_t(spark, base).attendance()))


def close_open_shift(spark, base):
    """Daily presence with single-punch days kept open until the report time."""
    return report_presence(_t(spark, base))


def attach_presence(spark, base):
    """Matched report-window summaries with the presence of every date they span."""
    return report_attached(_t(spark, base))


def unknown_admin_or_client(spark, base):
    """Rule 1: report-window summaries no allow-list row admits."""
    return detect.unknown_admin_or_client(report_attached(_t(spark, base))).select(
        "instance", "login", "client", "start_ts", "finish_ts", "start_sec", "finish_sec", "attempts"
    )


def outside_presence(spark, base):
    """Rule 2: known admins whose first or last login lies outside the day's presence."""
    return detect.outside_presence(report_attached(_t(spark, base))).select(
        "instance",
        "login",
        "client",
        "start_ts",
        "finish_ts",
        "start_sec",
        "finish_sec",
        "attempts",
        "personnel_id",
        "work_date",
        "in_sec",
        "out_sec",
    )


def alert_description(spark, base):
    """The alert sentence of every summary of the staging table."""
    return reports.staged_alert_descriptions(_t(spark, base).logon_records())


def to_alerts(spark, base):
    """Alert rows of the report window (both rules)."""
    attached = report_attached(_t(spark, base))
    return detect.flagged_to_alerts(attached)


# --- detection runs ----------------------------------------------------------------------


def detect_unexpected_admin_logins_plan(spark, base):
    """The detection run's alerts as a pure plan, without its staging side effects."""
    return detection.detect_unexpected_admin_logins(_t(spark, base), REPORT_AS_OF, REPORT_MINUTES)


def unknown_admin_alerts(spark, base):
    """Rule-1 alerts of the report window; attendance is not read."""
    t = _t(spark, base)
    return detection.unknown_admin_alerts(window_kept(t), t.allow_list())


def absent_admin_alerts(spark, base):
    """Report-window alerts, also raised for known admins without punches."""
    return detection.detect_unexpected_admin_logins(_t(spark, base), REPORT_AS_OF, REPORT_MINUTES, alert_when_absent=True)


def distinct_alerts(spark, base):
    """Report-window alerts with equal alerts collapsed."""
    return detection.detect_unexpected_admin_logins(_t(spark, base), REPORT_AS_OF, REPORT_MINUTES, distinct=True)


def write_alerts(spark, base):
    """Stores the report window's alerts in a fresh alert table; returns the stored rows."""
    t = _t(spark, base)
    path = new_work_dir(spark, "alerts")
    alerts = detection.detect_unexpected_admin_logins(t, REPORT_AS_OF, REPORT_MINUTES)
    sinks.write_alerts(alerts, path, REPORT_AS_OF)
    return sinks.read_alerts(spark, path)


def append_logon_records(spark, base):
    """Stages the 5-minute batch before the report time in a fresh staging table; returns it."""
    t = _t(spark, base)
    start, _ = events.lookback_bounds(REPORT_AS_OF, JOB_MINUTES)
    batch = window_kept(t, REPORT_AS_OF, JOB_MINUTES)
    return sinks.append_logon_records(batch, new_work_dir(spark, "logon_records"), start)


def purge_superseded_batches(spark, base):
    """The staging table with superseded batches removed, stored and read back."""
    t = _t(spark, base)
    path = new_work_dir(spark, "logon_records")
    sinks.store_logon_records(sinks.purge_superseded_batches(t.logon_records()), path)
    return readers.read_logon_records(spark, path)


# --- schedule, replay and streams -----------------------------------------------------------


def lookback_windows_query(spark, base):
    """Every kept login paired with each scheduled run that sees it."""
    kept = whole_period_kept(_t(spark, base))
    return lookback_windows(kept).select(
        "machine_name", "log_name", "record_id", "instance", "login", "client", "login_time", "window_start", "window_end"
    )


def double_reported_logins(spark, base):
    """Kept logins per instance and day, and how many two runs report."""
    return reports.double_reported_logins(whole_period_kept(_t(spark, base)))


def window_admin_login_counts(spark, base):
    """Kept logins, accounts and clients per instance and run window."""
    return reports.window_admin_login_counts(lookback_windows(whole_period_kept(_t(spark, base))))


def replay_unexpected_admin_logins(spark, base):
    """The alerts of every scheduled run of the period, each with its run end."""
    t = _t(spark, base)
    return detection.replay_unexpected_admin_logins(whole_period_kept(t), t.allow_list(), t.attendance())


def alert_counts_per_instance_day(spark, base):
    """Replayed alert volume per instance and day."""
    return reports.alert_counts_per_instance_day(replay_unexpected_admin_logins(spark, base))


def alert_first_occurrence(spark, base):
    """Each distinct replayed alert with the first and last run raising it and how often."""
    return reports.alert_first_occurrence(replay_unexpected_admin_logins(spark, base))


def _stream_path(t: FleetTables) -> str:
    """The audit table as a pattern: a stream takes a pattern for a file and for a folder."""
    return f"{t.audit_path[:-1]}[{t.audit_path[-1]}]"


def stream_admin_logins(spark, base):
    """Runs the kept-login stream over the audit table to completion; returns the stored logins."""
    from loginwatch.streaming.logins import read_stored_kept_logins
    from loginwatch.streaming.logins import stream_admin_logins as start

    t = _t(spark, base)
    work = new_work_dir(spark, "stream_logins")
    q = start(
        spark,
        _stream_path(t),
        t.excluded_logins(),
        fleet_non_admins(t),
        f"{work}/kept",
        f"{work}/arrivals",
        f"{work}/checkpoint",
    )
    q.awaitTermination()
    return read_stored_kept_logins(spark, f"{work}/kept").select(
        "machine_name", "log_name", "record_id", "login_time", "login", "instance", "client"
    )


def stream_unexpected_admin_logins(spark, base):
    """Runs both streams to completion; returns the alerts of the closed windows."""
    from loginwatch.streaming.alerts import read_window_alerts
    from loginwatch.streaming.alerts import stream_unexpected_admin_logins as start_alerts
    from loginwatch.streaming.logins import stream_admin_logins as start_logins

    t = _t(spark, base)
    work = new_work_dir(spark, "stream_alerts")
    q = start_logins(
        spark,
        _stream_path(t),
        t.excluded_logins(),
        fleet_non_admins(t),
        f"{work}/kept",
        f"{work}/arrivals",
        f"{work}/checkpoint_logins",
    )
    q.awaitTermination()
    q = start_alerts(spark, f"{work}/arrivals", t.allow_list(), t.attendance(), f"{work}/alerts", f"{work}/checkpoint_alerts")
    q.awaitTermination()
    return read_window_alerts(spark, f"{work}/alerts")


def stream_dropped_late_logins(spark, base):
    """Kept logins that the alert stream drops as late, when it runs at every scheduled run end."""
    from loginwatch.streaming import alerts

    t = _t(spark, base)
    arrived = whole_period_kept(t).join(first_arrivals(t).select(*RECORD_KEY, "ingested_at"), RECORD_KEY)
    arrived = cut_lineage(arrived.where(F.col("ingested_at").isNotNull()).withColumn("login_date", F.to_date("login_time")))
    return alerts.dropped_late_logins(arrived, alerts.replay_arrivals(arrived, new_work_dir(spark, "stream_dropped")))


# --- reports ---------------------------------------------------------------------------------


def admin_logins_per_day(spark, base):
    """Daily activity of each possible administrator per instance."""
    return reports.admin_logins_per_day(whole_period_kept(_t(spark, base)))


def first_seen_admin_clients(spark, base):
    """First use of each client by each possible administrator, and whether it is allowed."""
    t = _t(spark, base)
    return reports.first_seen_admin_clients(whole_period_kept(t), t.allow_list())


def top_admin_clients(spark, base):
    """The three busiest clients of possible administrators per instance."""
    return reports.top_admin_clients(whole_period_kept(_t(spark, base)))


def service_account_activity(spark, base):
    """Daily successful logins of service accounts per instance."""
    t = _t(spark, base)
    return reports.service_account_activity(events.excluded_login_rows(normalized_logins(t), t.excluded_logins()))


def approx_distinct_clients(spark, base):
    """Estimated distinct clients per instance and day, from sketches."""
    t = _t(spark, base)
    return reports.approx_distinct_clients(events.login_rows(t.audit_scan()))


def approx_login_time_quantiles(spark, base):
    """Approximate median and 90th-percentile login time of day per possible administrator."""
    return reports.approx_login_time_quantiles(whole_period_kept(_t(spark, base)))


def usual_hours_outliers(spark, base):
    """Logins after the report time scored against each login's earlier hours and instances."""
    t = _t(spark, base)
    return reports.usual_hours_outliers(whole_period_kept(t), t.allow_list(), REPORT_AS_OF)


def staged_batch_summary(spark, base):
    """What the staging table holds per instance."""
    return reports.staged_batch_summary(_t(spark, base).logon_records())


def allow_list_issues(spark, base):
    """Allow-list rows with case, repeat, unseen-login or unused-pattern problems."""
    t = _t(spark, base)
    return reports.allow_list_issues(t.raw_allow_list(), whole_period_kept(t))


def overlapping_allow_patterns(spark, base):
    """Pairs of one login's patterns that both admit an observed client."""
    t = _t(spark, base)
    return reports.overlapping_allow_patterns(t.allow_list(), whole_period_kept(t))


def attendance_anomalies(spark, base):
    """Person-days whose punches break the presence rule's assumptions."""
    return reports.attendance_anomalies(_t(spark, base).attendance())


def admin_presence_coverage(spark, base):
    """Per allow-listed person: login days, punch days and login days without punches."""
    t = _t(spark, base)
    return reports.admin_presence_coverage(t.allow_list(), t.attendance(), whole_period_kept(t))


# --- investigations ----------------------------------------------------------------------------


def admin_fleet_sweeps(spark, base):
    """For each possible administrator, the hour in which the account reached the most instances."""
    return investigations.admin_fleet_sweeps(whole_period_kept(_t(spark, base)), minutes=60)


def admin_session_gaps(spark, base):
    """Each possible administrator's breaks of more than eight hours and the session after each."""
    return investigations.admin_session_gaps(whole_period_kept(_t(spark, base)), hours=8)


def audit_silences(spark, base):
    """Stretches of more than six hours without an audit record of an instance of the inventory."""
    t = _t(spark, base)
    return investigations.audit_silences(t.audit_scan(), t.hosts(), hours=6)


def logins_after_failed_attempts(spark, base):
    """Possible administrator logins within a day after failed attempts on the same account."""
    t = _t(spark, base)
    failed = events.failed_login_rows(t.audit_scan())
    return investigations.logins_after_failed_attempts(whole_period_kept(t), events.collapse_copies(failed), REPORT_MINUTES)


def sysadmin_access_review(spark, base):
    """Every account that holds sysadmin on a server, how, whether it is expected, and its last login."""
    t = _t(spark, base)
    members = t.group_members()
    return investigations.sysadmin_access_review(
        t.principals(), members, identity.transitive_group_members(members), t.allow_list(), normalized_logins(t)
    )


def catch_up_late_alerts(spark, base):
    """Lands the audit export, then stores alerts for the logins that came too late for any scheduled run."""
    from loginwatch.plans.ingest import ingest_audit_events as ingest

    work = new_work_dir(spark, "late_alerts")
    ingest(spark, _t(spark, base).audit_path, f"{work}/events", f"{work}/quarantine")
    return late.catch_up_late_alerts(FleetTables(spark, base, landed_events=f"{work}/events"), f"{work}/alerts")


def stream_failed_login_bursts(spark, base):
    """Runs the stream of failed-login bursts over the audit table; returns the reports: three attempts, four hours apart at most."""
    from loginwatch.streaming import bursts

    work = new_work_dir(spark, "bursts")
    bursts.stream_failed_login_bursts(
        spark, _stream_path(_t(spark, base)), f"{work}/bursts", f"{work}/checkpoint", minutes=240, attempts=3
    ).awaitTermination()
    return bursts.read_bursts(spark, f"{work}/bursts")


def accounts_sharing_clients(spark, base):
    """Pairs of accounts that have at least half of their client machines in common."""
    return shared_clients.accounts_sharing_clients(excluded_removed(_t(spark, base)), share=0.5)


def distinct_clients_any_period(spark, base):
    """Stores daily client summaries and answers a range of days from them alone."""
    path = new_work_dir(spark, "client_summaries")
    client_summaries.add_to_summaries(events.login_rows(_t(spark, base).audit_scan()), path)
    return client_summaries.distinct_clients(spark, path, "2026-03-05", "2026-03-24")


def audit_message_templates(spark, base):
    """Templates of all audit messages, with counts."""
    return message_templates.audit_message_templates(_t(spark, base).audit_scan())


def login_rate_changes(spark, base):
    """Hours at which an instance's volume of successful logins shifted lastingly."""
    return rate_changes.login_rate_changes(normalized_logins(_t(spark, base)), penalty=3)


def people_on_site(spark, base):
    """People and administrators on site at any time, and the administrator logins made meanwhile."""
    t = _t(spark, base)
    return site_presence.people_on_site(t.attendance(), t.allow_list(), whole_period_kept(t))


def propose_allow_list_entries(spark, base):
    """Entries that would admit known administrators where they log in, and the alerts each would save."""
    t = _t(spark, base)
    return proposals.propose_allow_list_entries(whole_period_kept(t), t.allow_list(), t.attendance())


def trace_compromised_client(spark, base):
    """What an intruder on the machine of the first login could have reached since then."""
    logins = cut_lineage(normalized_logins(_t(spark, base)))
    first = logins.groupBy("login_time").agg(F.min("client").alias("client")).orderBy("login_time").first()
    if first is None:
        return spark.createDataFrame([], "kind string, name string, reached_at timestamp_ntz")
    return intrusion.trace_compromised_client(logins, first["client"], first["login_time"])


def usual_instance_sequences(spark, base):
    """Orders of instances that lie in at least one in a hundred daily routes of possible administrators."""
    return routes.usual_instance_sequences(whole_period_kept(_t(spark, base)), percent=1)
