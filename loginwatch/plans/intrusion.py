"""What an intruder on one client machine could have reached.

Reach spreads in time: a login from a machine that was already reached gives the intruder its
account, and a login by an account that was already reached gives its instance and its machine.
Each round follows only what the last one reached earlier than known before, from a table of
logins that is reduced to one row for each account, machine, instance and second.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginwatch.functions.calendar import ntz
from loginwatch.session import cut_lineage


def account() -> Column:
    """A login, and its instance if other instances may have an account of that name too."""
    shared = F.contains("login", F.lit("\\")) & ~F.startswith("login", F.lit("NT "))
    return F.struct("login", F.when(~shared, F.col("instance")).alias("instance"))


def _first_logins(logins: DataFrame, reached: DataFrame, by: str, to: list[str]) -> DataFrame:
    """For each value of ``to``, the first login by something in ``reached`` since it was reached."""
    since = logins.join(reached.select(by, "reached_at"), by).where("login_time >= reached_at")
    return since.groupBy(*to).agg(F.min("login_time").alias("reached_at"))


def _earlier(found: DataFrame, known: DataFrame, name: str) -> DataFrame:
    """The rows of ``found`` that are new or earlier than in ``known``."""
    before = known.select(name, F.col("reached_at").alias("before"))
    return cut_lineage(found.join(before, name, "left").where("before IS NULL OR reached_at < before").select(name, "reached_at"))


def _with(known: DataFrame, news: DataFrame, name: str) -> DataFrame:
    return cut_lineage(known.unionByName(news).groupBy(name).agg(F.min("reached_at").alias("reached_at")))


def trace_compromised_client(logins: DataFrame, client: str, from_time: dt.datetime | str) -> DataFrame:
    """Everything reached from ``client`` since ``from_time``: kind, name and the earliest time."""
    spark = logins.sparkSession
    used = cut_lineage(logins.where(F.col("login_time") >= ntz(from_time)).select(account().alias("account"), "client", "instance", "login_time").distinct())
    clients = new_clients = spark.range(1).select(F.lit(client).alias("client"), ntz(from_time).alias("reached_at"))
    accounts = used.select("account", F.col("login_time").alias("reached_at")).limit(0)
    while True:
        new_accounts = _earlier(_first_logins(used, new_clients, "client", ["account"]), accounts, "account")
        if new_accounts.isEmpty():
            break
        accounts = _with(accounts, new_accounts, "account")
        new_clients = _earlier(_first_logins(used, new_accounts, "account", ["client"]), clients, "client")
        clients = _with(clients, new_clients, "client")
    instances = _first_logins(used, accounts, "account", ["instance"])
    named = lambda rows, kind, name: rows.groupBy(F.lit(kind).alias("kind"), F.col(name).alias("name")).agg(F.min("reached_at").alias("reached_at"))
    return named(clients, "client", "client").union(named(accounts, "login", "account.login")).union(named(instances, "instance", "instance"))
