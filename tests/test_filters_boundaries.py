"""The successful-login search against a direct check, and late-record boundaries."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loginwatch import schemas
from loginwatch.operators import events
from loginwatch.plans import reports

KEYS = ["action_id:lgis", "server_principal_name:", "server_instance_name:", "host_name:"]


def in_order(text: str) -> bool:
    """The wildcard test *k1*k2*k3*k4* on the lower-cased text."""
    low, pos = text.lower(), 0
    for k in KEYS:
        i = low.find(k, pos)
        if i < 0:
            return False
        pos = i + len(k)
    return True


_PIECES = st.sampled_from(
    ["action_id:LGIS", "ACTION_ID:lgis", "action_id:LGIF", "actionXid:LGIS", "server_principal_name:", "SERVER_PRINCIPAL_NAME:",
     "server_instance_name:", "host_name:", "HOST_NAME:", "\n", "\r\n", "x", "_", ":", "server_", "name:"]
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(_PIECES, max_size=14).map("".join), min_size=1, max_size=30))
def test_login_search_equals_wildcard_test(spark, texts):
    t = dt.datetime(2026, 3, 5)
    rows = [(i, "M", t, "Application", "MSSQLSERVER", 33205, m, t) for i, m in enumerate(texts)]
    got = {r.record_id for r in events.successful_logins(spark.createDataFrame(rows, schemas.AUDIT_EVENTS)).collect()}
    assert got == {i for i, m in enumerate(texts) if in_order(m)}


def test_late_records_at_the_run_boundary(spark):
    base = dt.datetime(2026, 3, 5, 9, 56, 0)
    cases = [
        (1, base, base + dt.timedelta(minutes=4)),
        (2, base, base + dt.timedelta(minutes=4, microseconds=1)),
        (3, base - dt.timedelta(minutes=1), base + dt.timedelta(minutes=4)),
        (4, base - dt.timedelta(minutes=1), base + dt.timedelta(minutes=4, seconds=1)),
        (5, base + dt.timedelta(seconds=59), base + dt.timedelta(minutes=8)),
    ]
    rows = [(rid, "M", t, "Application", "MSSQLSERVER", 33205, "m", ing) for rid, t, ing in cases]
    out = {r.record_id: (r.last_run_end, r.delay_seconds) for r in reports.late_audit_events(spark.createDataFrame(rows, schemas.AUDIT_EVENTS)).collect()}
    ten = dt.datetime(2026, 3, 5, 10, 0, 0)
    assert out == {2: (ten, 240), 4: (ten, 301), 5: (ten, 421)}
