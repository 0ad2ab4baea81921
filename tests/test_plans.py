"""Every read-only catalogue query plans without Python evaluation or product joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from loginwatch.plans import catalog
from tests.conftest import table_dir

READ_ONLY = [
    "read_audit_events",
    "within_lookback",
    "successful_logins",
    "parse_audit_messages",
    "normalize_logins",
    "drop_excluded_logins",
    "drop_non_admins",
    "active_instances",
    "duplicate_audit_events",
    "late_audit_events",
    "non_admin_logins",
    "unresolved_role_checks",
    "qualify_instance_name",
    "build_endpoints",
    "login_stats",
    "client_pattern_match",
    "match_allow_list",
    "attach_presence",
    "to_alerts",
    "detect_unexpected_admin_logins_plan",
    "unknown_admin_alerts",
    "absent_admin_alerts",
    "distinct_alerts",
    "lookback_windows_query",
    "double_reported_logins",
    "window_admin_login_counts",
    "replay_unexpected_admin_logins",
    "alert_counts_per_instance_day",
    "admin_logins_per_day",
    "first_seen_admin_clients",
    "top_admin_clients",
    "service_account_activity",
    "approx_distinct_clients",
    "approx_login_time_quantiles",
    "usual_hours_outliers",
    "staged_batch_summary",
    "allow_list_issues",
    "overlapping_allow_patterns",
    "attendance_anomalies",
    "admin_presence_coverage",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_or_product_join(spark, name):
    df = getattr(catalog, name)(spark, table_dir("sf0.01"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    assert not [bad for bad in FORBIDDEN if bad in plan]
