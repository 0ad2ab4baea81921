"""Results do not depend on the session time zone (the data crosses a DST change)."""

from __future__ import annotations

from collections import Counter

import pytest

from loginwatch.plans import catalog
from tests.conftest import table_dir


@pytest.mark.parametrize("name", ["replay_unexpected_admin_logins", "lookback_windows_query", "normalize_logins", "late_audit_events"])
def test_same_rows_in_a_daylight_saving_zone(spark, name):
    query = getattr(catalog, name)
    base = table_dir("sf0.01")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = Counter(tuple(r) for r in query(spark, base).collect())
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        dst = Counter(tuple(r) for r in query(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert utc == dst and utc
