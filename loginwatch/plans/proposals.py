"""Allow-list entries that would save alerts: known administrators on machines not listed for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginwatch.functions.patterns import admits
from loginwatch.operators.detect import allow_list_regexes, outside_presence_condition
from loginwatch.operators.presence import with_login_clock
from loginwatch.plans.detection import attach_run_presence, window_summaries
from loginwatch.session import cut_lineage

PLACE = ["login", "client"]


def unlisted_places(kept: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Logins of listed administrators with the clients that none of their entries admits."""
    used = kept.groupBy(*PLACE).agg(F.count_distinct(F.to_date("login_time")).alias("login_days"))
    listed = allow_list_regexes(allow_list)
    admitted = used.join(listed, "login").where(admits(F.col("client"), F.col("pattern_regex"))).select(*PLACE)
    return used.join(listed.select("login").distinct(), "login", "left_semi").join(admitted, PLACE, "left_anti")


def propose_allow_list_entries(kept: DataFrame, allow_list: DataFrame, attendance: DataFrame) -> DataFrame:
    """One row for each person, login and client that an entry could add, with the alerts of the
    replayed runs as they are and as they would be with that entry alone.

    Without an entry each summary of the pair raises one alert. With it, those outside the person's
    presence still do.
    """
    places = cut_lineage(unlisted_places(kept, allow_list))
    persons = allow_list.where("personnel_id IS NOT NULL").select("login", "personnel_id").distinct()
    summaries = cut_lineage(window_summaries(kept.join(places.select(*PLACE), PLACE, "left_semi")))
    alerts = summaries.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("alerts"))
    attached = attach_run_presence(cut_lineage(with_login_clock(summaries.join(persons, "login"))), attendance)
    left = attached.where(outside_presence_condition()).groupBy(*PLACE, "personnel_id").agg(F.count(F.lit(1)).alias("alerts_left"))
    entries = places.join(persons, "login").join(alerts, PLACE).join(left, [*PLACE, "personnel_id"], "left")
    return entries.select(*PLACE, "personnel_id", "login_days", "alerts", F.coalesce("alerts_left", F.lit(0)).cast("bigint").alias("alerts_left"))
