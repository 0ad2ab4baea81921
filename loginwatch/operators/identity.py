"""Who is known not to be an administrator, fleet-wide.

A login counts as a possible administrator unless it is known not to be one on its own
server: a non-sysadmin login or a member, without admin privilege, of a non-sysadmin
Windows group. Unlisted logins and unresolved (NULL) role checks therefore stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginwatch.session import cut_lineage

NOT_LOGINS = ["C", "R", "G"]  # certificate-mapped principal, server role, Windows group


def non_admin_principals(principals: DataFrame) -> DataFrame:
    """Logins (not certificates, roles or groups) whose sysadmin check is 0."""
    return principals.where((F.col("is_sysadmin") == 0) & ~F.col("type").isin(NOT_LOGINS)).select(
        "server_name", F.upper("name").alias("login")
    )


def non_admin_groups(principals: DataFrame) -> DataFrame:
    """Windows groups whose sysadmin check is 0 (NULL checks are not listed)."""
    return principals.where((F.col("type") == "G") & (F.col("is_sysadmin") == 0)).select(
        "server_name", F.upper("name").alias("group_name")
    )


def expand_groups(groups: DataFrame, members: DataFrame) -> DataFrame:
    """Direct members of each listed group, matched on server and upper-cased path.

    Each member row appears once per matching group name, even if the group is listed
    twice on its server; nested groups are not followed here.
    """
    g = groups.select("server_name", "group_name").distinct()
    m = members.withColumn("group_name", F.upper("permission_path"))
    return m.join(g, ["server_name", "group_name"], "inner").select(
        "server_name", "group_name", "account_name", "type", "privilege"
    )


def non_admin_group_logins(expanded: DataFrame) -> DataFrame:
    """Members reached through a non-admin group whose own privilege is not admin."""
    privilege = F.upper(F.rtrim(F.coalesce(F.col("privilege"), F.lit(""))))
    return expanded.where(privilege != "ADMIN").select("server_name", F.upper("account_name").alias("login"))


def non_admin_logins(principals: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct (server_name, login) pairs known not to be administrators."""
    direct = non_admin_principals(principals)
    via_groups = non_admin_group_logins(expand_groups(non_admin_groups(principals), members))
    return direct.unionByName(via_groups).distinct()


def drop_non_admins(logins: DataFrame, non_admins: DataFrame) -> DataFrame:
    """Removes logins known to be non-administrators on their own server.

    An anti-join on (upper server name, login): NULLs in the set match nothing, unlike
    ``NOT IN``. The set is sized by the fleet's principals, not by the audit volume;
    Spark broadcasts it when its measured size allows and shuffles both sides otherwise,
    with adaptive execution splitting a skewed instance.
    """
    key = non_admins.select(F.upper("server_name").alias("instance"), "login").where(
        F.col("instance").isNotNull() & F.col("login").isNotNull()
    )
    return logins.join(key.distinct(), ["instance", "login"], "left_anti").select(*logins.columns)


def group_links(members: DataFrame) -> DataFrame:
    """Distinct (server, group, member) links, names upper-cased, self-links removed."""
    return (
        members.select(
            "server_name",
            F.upper("permission_path").alias("group_name"),
            F.upper("account_name").alias("account_name"),
        )
        .where(F.col("group_name") != F.col("account_name"))
        .distinct()
    )


def nested_groups(members: DataFrame) -> DataFrame:
    """Accounts listed with type ``group`` on a server: their own members count too."""
    return (
        members.where(F.rtrim("type") == "group")
        .select("server_name", F.upper("account_name").alias("account_name"))
        .distinct()
    )


def _fresh(df: DataFrame, cols: list[str]) -> DataFrame:
    """The same columns under new attribute ids, for joining a table with a derivative of itself."""
    return df.select(*[F.col(c).alias(c) for c in cols])


def transitive_group_members(members: DataFrame) -> DataFrame:
    """Every account reachable from each group, once, with the fewest links as depth.

    Breadth-first expansion as repeated joins: each round joins only the accounts first
    reached in the previous round (the frontier) to the links, and keeps pairs not seen
    before, so cycles end and every pair gets its shortest depth. The rounds are bounded
    by the deepest nesting, not by the data size; each round's result is checkpointed so
    the plan does not grow with the number of rounds. The loop always ends: every round
    adds new pairs, and there are finitely many.
    """
    links = cut_lineage(group_links(members))
    groups = nested_groups(members)
    reached = links.select("server_name", "group_name", "account_name", F.lit(1).alias("depth"))
    reached = cut_lineage(reached)
    frontier = reached.join(groups, ["server_name", "account_name"], "left_semi")
    depth = 1
    while True:
        f = frontier.select(
            F.col("server_name").alias("server_name"), F.col("group_name").alias("root"), F.col("account_name").alias("via")
        )
        l_ = links.select(
            F.col("server_name").alias("l_server"), F.col("group_name").alias("via"), F.col("account_name").alias("member")
        )
        step = (
            f.join(l_, (f["server_name"] == l_["l_server"]) & (f["via"] == l_["via"]))
            .select("server_name", F.col("root").alias("group_name"), F.col("member").alias("account_name"))
            .where(F.col("group_name") != F.col("account_name"))
            .distinct()
            .join(_fresh(reached, ["server_name", "group_name", "account_name"]), ["server_name", "group_name", "account_name"], "left_anti")
            .withColumn("depth", F.lit(depth + 1))
        )
        step = cut_lineage(step)
        if step.isEmpty():
            break
        depth += 1
        reached = cut_lineage(reached.unionByName(step))
        frontier = step.join(groups, ["server_name", "account_name"], "left_semi")
    return reached.select("server_name", "group_name", "account_name", F.col("depth").cast("int"))
