"""Every catalogue query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from loginwatch.plans import catalog
from loginwatch.plans import duckdb_sql as q
from tests.conftest import assert_same_rows, duck, rows_of, sql_rows, table_dir

PAIRS = {
    "read_audit_events": (catalog.read_audit_events, q.READ_AUDIT_EVENTS_SQL),
    "within_lookback": (catalog.within_lookback, q.WITHIN_LOOKBACK_SQL),
    "successful_logins": (catalog.successful_logins, q.SUCCESSFUL_LOGINS_SQL),
    "parse_audit_messages": (catalog.parse_audit_messages, q.PARSE_AUDIT_MESSAGES_SQL),
    "normalize_logins": (catalog.normalize_logins, q.NORMALIZE_LOGINS_SQL),
    "drop_excluded_logins": (catalog.drop_excluded_logins, q.DROP_EXCLUDED_LOGINS_SQL),
    "drop_non_admins": (catalog.drop_non_admins, q.DROP_NON_ADMINS_SQL),
    "quarantine_unparsed_audit_events": (catalog.quarantine_unparsed_audit_events, q.QUARANTINE_UNPARSED_SQL),
    "active_instances": (catalog.active_instances, q.ACTIVE_INSTANCES_SQL),
    "read_principals": (catalog.read_principals, q.READ_PRINCIPALS_SQL),
    "read_group_members": (catalog.read_group_members, q.READ_GROUP_MEMBERS_SQL),
    "read_allow_list": (catalog.read_allow_list, q.READ_ALLOW_LIST_SQL),
    "read_attendance": (catalog.read_attendance, q.READ_ATTENDANCE_SQL),
    "read_logon_records": (catalog.read_logon_records, q.READ_LOGON_RECORDS_SQL),
    "non_admin_principals": (catalog.non_admin_principals, q.NON_ADMIN_PRINCIPALS_SQL),
    "non_admin_groups": (catalog.non_admin_groups, q.NON_ADMIN_GROUPS_SQL),
    "expand_groups": (catalog.expand_groups, q.EXPAND_GROUPS_SQL),
    "non_admin_group_logins": (catalog.non_admin_group_logins, q.NON_ADMIN_GROUP_LOGINS_SQL),
    "non_admin_logins": (catalog.non_admin_logins, q.NON_ADMIN_LOGINS_SQL),
    "refresh_non_admin_logins": (catalog.refresh_non_admin_logins, q.NON_ADMIN_LOGINS_SQL),
    "login_stats": (catalog.login_stats, q.LOGIN_STATS_SQL),
    "match_allow_list": (catalog.match_allow_list, q.MATCH_ALLOW_LIST_SQL),
    "client_pattern_match": (catalog.client_pattern_match, q.CLIENT_PATTERN_MATCH_SQL),
    "punch_time": (catalog.punch_time, q.PUNCH_TIME_SQL),
    "daily_presence": (catalog.daily_presence, q.DAILY_PRESENCE_SQL),
    "close_open_shift": (catalog.close_open_shift, q.CLOSE_OPEN_SHIFT_SQL),
    "attach_presence": (catalog.attach_presence, q.ATTACH_PRESENCE_SQL),
    "unknown_admin_or_client": (catalog.unknown_admin_or_client, q.UNKNOWN_ADMIN_OR_CLIENT_SQL),
    "outside_presence": (catalog.outside_presence, q.OUTSIDE_PRESENCE_SQL),
    "to_alerts": (catalog.to_alerts, q.DETECTION_ALERTS_SQL),
    "detection_plan": (catalog.detect_unexpected_admin_logins_plan, q.DETECTION_ALERTS_SQL),
    "unknown_admin_alerts": (catalog.unknown_admin_alerts, q.UNKNOWN_ADMIN_ALERTS_SQL),
    "absent_admin_alerts": (catalog.absent_admin_alerts, q.ABSENT_ADMIN_ALERTS_SQL),
    "distinct_alerts": (catalog.distinct_alerts, q.DISTINCT_ALERTS_SQL),
    "write_alerts": (catalog.write_alerts, q.DETECTION_ALERTS_SQL),
    "time_of_day": (catalog.time_of_day, q.TIME_OF_DAY_SQL),
    "jalali_date": (catalog.jalali_date, q.JALALI_DATE_SQL),
    "lookback_windows": (catalog.lookback_windows_query, q.LOOKBACK_WINDOWS_SQL),
    "window_admin_login_counts": (catalog.window_admin_login_counts, q.WINDOW_ADMIN_LOGIN_COUNTS_SQL),
    "double_reported_logins": (catalog.double_reported_logins, q.DOUBLE_REPORTED_LOGINS_SQL),
    "replay_unexpected_admin_logins": (catalog.replay_unexpected_admin_logins, q.REPLAY_UNEXPECTED_ADMIN_LOGINS_SQL),
    "alert_counts_per_instance_day": (catalog.alert_counts_per_instance_day, q.ALERT_COUNTS_PER_INSTANCE_DAY_SQL),
    "alert_first_occurrence": (catalog.alert_first_occurrence, q.ALERT_FIRST_OCCURRENCE_SQL),
    "duplicate_audit_events": (catalog.duplicate_audit_events, q.DUPLICATE_AUDIT_EVENTS_SQL),
    "late_audit_events": (catalog.late_audit_events, q.LATE_AUDIT_EVENTS_SQL),
    "admin_logins_per_day": (catalog.admin_logins_per_day, q.ADMIN_LOGINS_PER_DAY_SQL),
    "service_account_activity": (catalog.service_account_activity, q.SERVICE_ACCOUNT_ACTIVITY_SQL),
    "top_admin_clients": (catalog.top_admin_clients, q.TOP_ADMIN_CLIENTS_SQL),
    "first_seen_admin_clients": (catalog.first_seen_admin_clients, q.FIRST_SEEN_ADMIN_CLIENTS_SQL),
    "unresolved_role_checks": (catalog.unresolved_role_checks, q.UNRESOLVED_ROLE_CHECKS_SQL),
    "staged_batch_summary": (catalog.staged_batch_summary, q.STAGED_BATCH_SUMMARY_SQL),
    "purge_superseded_batches": (catalog.purge_superseded_batches, q.PURGE_SUPERSEDED_BATCHES_SQL),
    "alert_description": (catalog.alert_description, q.ALERT_DESCRIPTION_SQL),
    "attendance_anomalies": (catalog.attendance_anomalies, q.ATTENDANCE_ANOMALIES_SQL),
    "admin_presence_coverage": (catalog.admin_presence_coverage, q.ADMIN_PRESENCE_COVERAGE_SQL),
    "qualify_instance_name": (catalog.qualify_instance_name, q.QUALIFY_INSTANCE_NAME_SQL),
    "build_endpoints": (catalog.build_endpoints, q.BUILD_ENDPOINTS_SQL),
    "allow_list_issues": (catalog.allow_list_issues, q.ALLOW_LIST_ISSUES_SQL),
    "overlapping_allow_patterns": (catalog.overlapping_allow_patterns, q.OVERLAPPING_ALLOW_PATTERNS_SQL),
    "append_logon_records": (catalog.append_logon_records, q.APPEND_LOGON_RECORDS_SQL),
    "ingest_audit_events": (catalog.ingest_audit_events, q.INGEST_AUDIT_EVENTS_SQL),
    "stream_admin_logins": (catalog.stream_admin_logins, q.STREAM_ADMIN_LOGINS_SQL),
    "transitive_group_members": (catalog.transitive_group_members, q.TRANSITIVE_GROUP_MEMBERS_SQL),
    "stream_unexpected_admin_logins": (catalog.stream_unexpected_admin_logins, q.STREAM_UNEXPECTED_ADMIN_LOGINS_SQL),
    "admin_fleet_sweeps": (catalog.admin_fleet_sweeps, q.ADMIN_FLEET_SWEEPS_SQL),
    "admin_session_gaps": (catalog.admin_session_gaps, q.ADMIN_SESSION_GAPS_SQL),
    "audit_silences": (catalog.audit_silences, q.AUDIT_SILENCES_SQL),
    "logins_after_failed_attempts": (catalog.logins_after_failed_attempts, q.LOGINS_AFTER_FAILED_ATTEMPTS_SQL),
    "catch_up_late_alerts": (catalog.catch_up_late_alerts, q.CATCH_UP_LATE_ALERTS_SQL),
    "stream_failed_login_bursts": (catalog.stream_failed_login_bursts, q.STREAM_FAILED_LOGIN_BURSTS_SQL),
    "accounts_sharing_clients": (catalog.accounts_sharing_clients, q.ACCOUNTS_SHARING_CLIENTS_SQL),
    "audit_message_templates": (catalog.audit_message_templates, q.AUDIT_MESSAGE_TEMPLATES_SQL),
    "propose_allow_list_entries": (catalog.propose_allow_list_entries, q.PROPOSE_ALLOW_LIST_ENTRIES_SQL),
    "people_on_site": (catalog.people_on_site, q.PEOPLE_ON_SITE_SQL),
    "usual_instance_sequences": (catalog.usual_instance_sequences, q.USUAL_INSTANCE_SEQUENCES_SQL),
    "sysadmin_access_review": (catalog.sysadmin_access_review, q.SYSADMIN_ACCESS_REVIEW_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, name, folder):
    base = table_dir(folder)
    query, sql = PAIRS[name]
    assert_same_rows(rows_of(query(spark, base)), sql_rows(duck(base), sql))
