"""Orders in which administrators usually visit instances within a day.

Sequences grow by one instance at a time, all of one length together. For every sequence, one
count over its routes tells how often each other instance stands in each of its gaps. It
answers three questions:

* an instance that follows often enough makes a longer sequence;
* an instance that follows in every route makes the sequence redundant;
* an instance that stands in an earlier gap in every route makes it redundant together with
  all that it would grow into, so it is dropped. Sweeps that visit a whole fleet in one
  order therefore cost as many steps as they have instances, not one for each subset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginwatch.session import new_work_dir, stored


def _visits(logins: DataFrame) -> DataFrame:
    """First login of each account on each instance and date."""
    return logins.groupBy("login", F.to_date("login_time").alias("day"), "instance").agg(F.min("login_time").alias("first"))


def _routes(visits: DataFrame) -> DataFrame:
    """Each account's different routes and the number of ``days`` on which it took them."""
    in_order = F.array_sort(F.collect_list(F.struct("first", "instance")))["instance"]
    return visits.groupBy("login", "day").agg(in_order.alias("route")).groupBy("login", "route").agg(F.count(F.lit(1)).alias("days"))


def _neighbours(held: DataFrame) -> DataFrame:
    """For each sequence, the days on which an instance stands in a gap of it; gap 0 is before its start."""
    passed = lambda place: F.size(F.filter("places", lambda p: p < place))
    others = F.filter(
        F.transform("route", lambda name, i: F.struct(passed(i).alias("gap"), name.alias("next"))),
        lambda other: ~F.array_contains("instances", other["next"]),
    )
    return held.select("instances", "days", F.explode(others).alias("o")).groupBy("instances", "o.gap", "o.next").agg(F.sum("days").alias("n"))


def usual_instance_sequences(logins: DataFrame, percent: float = 1) -> DataFrame:
    """Sequences of two or more instances that lie in at least ``percent`` of all routes.

    A route lists the instances that an account reached on a date, by its first login on each.
    A sequence lies in a route that has its instances in the same order, with any others between.
    It is left out if a longer one that contains it lies in just as many routes.
    """
    work = new_work_dir(logins.sparkSession, "routes")
    visits = stored(_visits(logins), f"{work}/visits")
    least = visits.select("login", "day").distinct().count() * percent / 100
    # An instance on few routes is in no usual sequence, and in no gap of all routes of one.
    usual = visits.groupBy("instance").agg(F.count(F.lit(1)).alias("routes")).where(F.col("routes") >= least)
    grown = usual.select(F.array("instance").alias("instances"), "routes")
    held = _routes(visits.join(usual, "instance", "left_semi")).select("*", F.posexplode("route").alias("place", "next"))
    held = held.select("login", "route", "days", F.array("next").alias("instances"), F.array("place").alias("places"))
    length = 1
    while True:
        held = stored(held, f"{work}/held/{length}")
        near = stored(_neighbours(held).join(grown, "instances"), f"{work}/near/{length}")
        last = F.col("gap") == length
        everywhere = near.where(F.col("n") == F.col("routes"))
        if length > 1:
            usual = held.join(everywhere, "instances", "left_anti").groupBy("instances")
            found = stored(usual.agg(F.sum("days").alias("routes"), F.count_distinct("login").alias("logins")), f"{work}/found")
        follow = near.where(last & (F.col("n") >= least)).join(everywhere.where(~last), "instances", "left_anti")
        longer = F.concat("instances", F.array("next")).alias("instances")
        grown = follow.select(longer, F.col("n").alias("routes"))
        if length > 1 and grown.isEmpty():
            return found
        place = F.array_position("route", F.col("next")).cast("int") - 1
        held = (
            held.join(follow.select("instances", "next"), "instances")
            .withColumn("place", place).where(F.col("place") > F.element_at("places", -1))
            .select("login", "route", "days", longer, F.concat("places", F.array("place")).alias("places"))
        )
        length += 1
