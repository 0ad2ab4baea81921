"""Summaries, allow-list matching, the two alert rules and alert rows.

Rule 1 flags a login summary that no allow-list row admits: an unknown administrator,
or a known one on a client machine the list does not allow. Rule 2 flags a known
administrator whose first or last login time of day lies outside that date's presence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginwatch.functions.patterns import admits, pattern_regex
from loginwatch.functions.text import ALERT_MODULE, ALERT_SEVERITY, alert_description
from loginwatch.schemas import ALERT_COLUMNS

SUMMARY_KEY = ["instance", "login", "client"]


def active_instances(logins: DataFrame) -> DataFrame:
    """Instances with a non-empty batch, and how many rows each batch holds."""
    return logins.groupBy("instance").agg(F.count(F.lit(1)).alias("logins"))


def login_stats(logins: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """First time, last time and count per (instance, login, client), NULL client a group.

    Partial aggregation runs before the shuffle, so a hot instance or login costs one
    small row per map task, never a skewed partition.
    """
    keys = list(extra_keys) + SUMMARY_KEY
    return logins.groupBy(*keys).agg(
        F.min("login_time").alias("start_ts"),
        F.max("login_time").alias("finish_ts"),
        F.count(F.lit(1)).alias("attempts"),
    )


def allow_list_regexes(allow_list: DataFrame) -> DataFrame:
    """The allow-list with each client pattern translated once into its regex."""
    return allow_list.select("login", "personnel_id", pattern_regex("client_pattern").alias("pattern_regex"))


def match_allow_list(stats: DataFrame, allow_list: DataFrame) -> DataFrame:
    """One row per allow-list row admitting the summary's login and client, else NULL.

    A left join on equal login with the pattern as a residual condition, so Spark plans
    a hash join (broadcast when the measured allow-list is small) and never a nested
    loop. Repeated or overlapping allow-list rows repeat the summary.
    """
    a = allow_list_regexes(allow_list).alias("a")
    s = stats.alias("s")
    cond = (F.col("s.login") == F.col("a.login")) & admits(F.col("s.client"), F.col("a.pattern_regex"))
    return s.join(a, cond, "left").select("s.*", F.col("a.personnel_id").alias("personnel_id"))


def unknown_admin_or_client(attached: DataFrame) -> DataFrame:
    """Rule 1: no allow-list row admits the summary."""
    return attached.where(F.col("personnel_id").isNull())


def outside_presence_condition(alert_when_absent: bool = False):
    """Rule 2 as a predicate. Unknown presence (NULL bounds) only alerts when asked.

    SQL three-valued logic is intended: a NULL range test is not true, so a known
    admin without punches on that date raises nothing unless ``alert_when_absent``.
    """

    def inside(c):
        return F.col(c).between(F.col("in_sec"), F.col("out_sec"))

    outside = ~inside("start_sec") | ~inside("finish_sec")
    known = F.col("personnel_id").isNotNull()
    if alert_when_absent:
        absent = F.col("in_sec").isNull() | F.col("out_sec").isNull()
        return known & (absent | outside)
    return known & outside


def outside_presence(attached: DataFrame, alert_when_absent: bool = False) -> DataFrame:
    """Rule 2: a known admin's first or last login time outside the date's presence."""
    return attached.where(outside_presence_condition(alert_when_absent))


def alert_condition(alert_when_absent: bool = False):
    return F.col("personnel_id").isNull() | outside_presence_condition(alert_when_absent)


def to_alerts(flagged: DataFrame, distinct: bool = False, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Alert rows for the shared alert table; ``distinct`` collapses equal alerts."""
    alerts = flagged.select(
        *extra_columns,
        F.col("instance").alias("event_source"),
        F.lit(ALERT_MODULE).alias("module"),
        F.col("start_ts").alias("event_ts"),
        F.lit(ALERT_SEVERITY).alias("severity"),
        alert_description("client", "login", "start_sec", "finish_sec", "attempts").alias("description"),
        F.lit(1).alias("is_sms"),
    )
    return alerts.distinct() if distinct else alerts


def flagged_to_alerts(attached: DataFrame, alert_when_absent: bool = False, distinct: bool = False, extra_columns=()) -> DataFrame:
    """Both rules, then alert rows."""
    return to_alerts(attached.where(alert_condition(alert_when_absent)), distinct, tuple(extra_columns))


__all__ = [
    "ALERT_COLUMNS",
    "active_instances",
    "alert_condition",
    "allow_list_regexes",
    "flagged_to_alerts",
    "login_stats",
    "match_allow_list",
    "outside_presence",
    "to_alerts",
    "unknown_admin_or_client",
]
