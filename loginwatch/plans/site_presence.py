"""How many people and administrators were on site at any time, and the logins made meanwhile.

Presences are turned into changes, counted by the minute. Running totals are taken within each
day and start from the totals of the days before, so no task holds more than a day's minutes or
one number for each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginwatch.functions.calendar import MICROS_PER_SECOND, date_of_jalali, epoch_micros, from_epoch_micros

MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
DAY = 1440


def presences(attendance: DataFrame) -> DataFrame:
    """Stretches of minutes (``start`` up to ``end``) in which a person was on site, apart from each other.

    A day lasts from its first to its last punch. With a single punch time, it lasts until midnight
    or that punch, if it is later. Punches without a minute or a real date don't count.
    """
    punches = attendance.select("personnel_id", (F.unix_date(date_of_jalali("work_date")) * DAY).cast("long").alias("midnight"), "minute_of_day")
    last = F.max("minute_of_day")
    days = punches.where("midnight IS NOT NULL AND minute_of_day IS NOT NULL").groupBy("personnel_id", "midnight").agg(
        F.min("minute_of_day").alias("first"), F.when(F.min("minute_of_day") == last, F.greatest(last, F.lit(DAY - 1))).otherwise(last).alias("last")
    )
    spans = days.select("personnel_id", (F.col("midnight") + F.col("first")).alias("start"), (F.col("midnight") + F.col("last") + 1).alias("end"))
    in_order = Window.partitionBy("personnel_id").orderBy("start", "end")
    until = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("new", (until.isNull() | (F.col("start") > until)).cast("int")).withColumn("stretch", F.sum("new").over(in_order))
    return apart.groupBy("personnel_id", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def people_on_site(attendance: DataFrame, allow_list: DataFrame, kept: DataFrame) -> DataFrame:
    """Each longest stretch with the same number of people and administrators on site."""
    admins = allow_list.select("personnel_id").distinct().withColumn("admin", F.lit(1))
    stays = presences(attendance).join(admins, "personnel_id", "left").withColumn("admin", F.coalesce("admin", F.lit(0)))
    edges = F.explode(F.expr("array(struct(start AS minute, 1 AS people), struct(end AS minute, -1 AS people))"))
    changes = stays.select(edges.alias("edge"), "admin").select("edge.minute", "edge.people", (F.col("edge.people") * F.col("admin")).alias("admins"), F.lit(0).alias("logins"))
    logins = kept.select(F.floor(epoch_micros("login_time") / MICROS_PER_MINUTE).alias("minute"), F.lit(0).alias("people"), F.lit(0).alias("admins"), F.lit(1).alias("logins"))
    minutes = changes.unionByName(logins).groupBy("minute").agg(*(F.sum(c).alias(c) for c in ("people", "admins", "logins")))
    minutes = minutes.withColumns({"day": F.floor(F.col("minute") / DAY), "changed": F.when((F.col("people") != 0) | (F.col("admins") != 0), F.col("minute"))})

    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row for each day
    after = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    days = minutes.groupBy("day").agg(F.sum("people").alias("p"), F.sum("admins").alias("a"), F.min("changed").alias("first"), F.max("changed").alias("last"))
    days = days.select(
        "day",
        F.coalesce(F.sum("p").over(before), F.lit(0)).alias("people_before"),
        F.coalesce(F.sum("a").over(before), F.lit(0)).alias("admins_before"),
        F.max("last").over(before).alias("change_before"),
        F.min("first").over(after).alias("change_after"),
    )
    so_far = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    to_come = Window.partitionBy("day").orderBy("minute").rowsBetween(1, Window.unboundedFollowing)
    stretches = minutes.join(days, "day").select(
        F.coalesce(F.max("changed").over(so_far), "change_before").alias("start"),
        F.coalesce(F.min("changed").over(to_come), "change_after").alias("end"),
        (F.col("people_before") + F.sum("people").over(so_far)).alias("people"),
        (F.col("admins_before") + F.sum("admins").over(so_far)).alias("admins"),
        "logins",
    )
    at = lambda minute: from_epoch_micros(F.col(minute) * MICROS_PER_MINUTE)
    return (
        stretches.where("start IS NOT NULL AND end IS NOT NULL")
        .groupBy("start", "end", "people", "admins")
        .agg(F.sum("logins").alias("admin_logins"))
        .select(at("start").alias("from_time"), at("end").alias("to_time"), "people", "admins", "admin_logins")
    )
