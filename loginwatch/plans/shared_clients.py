"""Accounts that work from nearly the same client machines.

An exact similarity join of the accounts' sets of clients. Two sets can only be alike enough if
their sizes are, and if they share one of their rarest clients: of sets with ``a`` and ``b``
clients that must have ``k`` in common, the rarest ``a - k + 1`` of one and ``b - k + 1`` of the
other can't all differ. So accounts meet by rare clients, and a machine that everybody uses
brings no two together unless they have hardly any other.

A set is kept as one row for each client, so an account that logs in from everywhere never
makes a long row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loginwatch.session import cut_lineage

# Rounding of the fractions below must never lose a pair; all pairs are checked at the end.
SLACK = 1e-9


def client_sets(logins: DataFrame) -> DataFrame:
    """Each account's clients, with their ``place`` (1 for the rarest) and their number ``n``."""
    used = cut_lineage(logins.select("login", "client").dropna().distinct())
    users = used.groupBy("client").agg(F.count(F.lit(1)).alias("users"))
    sizes = used.groupBy("login").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(W.partitionBy("login").orderBy("users", "client"))
    return used.join(users, "client").join(sizes, "login").select("login", "client", "n", place.alias("place"))


def partner_sizes(sets: DataFrame, share: float) -> DataFrame:
    """For each size ``n`` of a set, the sizes ``m`` of sets that may be alike enough, and how many
    of its rarest clients such a set must be offered."""
    sizes = sets.select("n").distinct()
    near = F.sequence(F.ceil(F.col("n") * share - SLACK), F.floor(F.col("n") / share + SLACK))
    common = F.ceil((F.col("n") + F.col("m")) * (share / (1 + share)) - SLACK)
    found = sizes.select("n", F.explode(near).alias("m")).join(sizes.select(F.col("n").alias("m")), "m")
    return found.select("n", "m", (F.col("n") - common + 1).alias("offered"))


def possible_pairs(sets: DataFrame, share: float) -> DataFrame:
    """Pairs of accounts, the one with fewer clients first, that may share enough of them.

    An account is offered to each size that a partner may have and some account has, with the
    clients of which one must then be common.
    """
    offered = sets.join(partner_sizes(sets, share), "n").where("place <= offered")
    fewer = offered.where("n <= m").select("client", F.col("n").alias("small"), F.col("m").alias("large"), F.col("login").alias("one"))
    more = offered.where("n >= m").select("client", F.col("m").alias("small"), F.col("n").alias("large"), F.col("login").alias("other"))
    return fewer.join(more, ["client", "small", "large"]).where("small < large OR one < other").select("one", "other", "small", "large").distinct()


def accounts_sharing_clients(logins: DataFrame, share: float = 0.5) -> DataFrame:
    """Pairs of accounts whose common clients are at least ``share`` of all clients of both."""
    sets = cut_lineage(client_sets(logins))
    clients = lambda name: sets.select(F.col("login").alias(name), "client")
    both = possible_pairs(sets, share).join(clients("one"), "one").join(clients("other"), ["other", "client"])
    counted = both.groupBy("one", "other", "small", "large").agg(F.count(F.lit(1)).alias("shared"))
    first = F.col("one") < F.col("other")
    return counted.where(F.col("shared") >= share * (F.col("small") + F.col("large") - F.col("shared"))).select(
        F.least("one", "other").alias("login_a"),
        F.greatest("one", "other").alias("login_b"),
        F.when(first, F.col("small")).otherwise(F.col("large")).alias("clients_a"),
        F.when(first, F.col("large")).otherwise(F.col("small")).alias("clients_b"),
        "shared",
    )
