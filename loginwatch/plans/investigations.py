"""Reports for looking into one account or one server.

Logins are first counted per second or per stretch of some hours, so what a task sorts for one
account depends on the length of the period, not on how often the account logs in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loginwatch.functions.calendar import MICROS_PER_SECOND, epoch_micros, from_epoch_micros, ntz, seconds_between
from loginwatch.session import cut_lineage

MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def _second(ts: str) -> Column:
    return F.floor(epoch_micros(ts) / MICROS_PER_SECOND)


def _distinct_in(sets: str, frame) -> Column:
    """Number of distinct values in all sets of a window frame."""
    return F.size(F.array_distinct(F.flatten(F.collect_list(sets).over(frame)))).cast("long")


def admin_fleet_sweeps(kept: DataFrame, minutes: int = 60) -> DataFrame:
    """For each login, the stretch of ``minutes`` in which it reached the most instances.

    A stretch starts at a login; of equal ones the earliest counts. Time is cut into blocks as
    long as a stretch, and each second is also given to the block before its own, so every
    stretch lies within one block's rows.
    """
    span = minutes * 60
    seconds = kept.groupBy("login", _second("login_time").alias("second")).agg(
        F.collect_set("instance").alias("instances"), F.collect_set("client").alias("clients"), F.count(F.lit(1)).alias("n")
    )
    own_block = F.floor(F.col("second") / span)
    dealt = seconds.withColumn("block", F.explode(F.array(own_block - 1, own_block)))
    stretch = Window.partitionBy("login", "block").orderBy("second").rangeBetween(0, span - 1)
    reached = dealt.select(
        "login",
        "block",
        "second",
        _distinct_in("instances", stretch).alias("instances"),
        _distinct_in("clients", stretch).alias("clients"),
        F.sum("n").over(stretch).alias("logins"),
    ).where(F.col("block") == own_block)
    widest = F.min(F.struct((-F.col("instances")).alias("rank"), "second", "instances", "clients", "logins"))
    return reached.groupBy("login").agg(widest.alias("s")).select(
        "login", from_epoch_micros(F.col("s.second") * MICROS_PER_SECOND).alias("sweep_start"), "s.instances", "s.clients", "s.logins"
    )


def _attempt_changes(failed: DataFrame, span: int) -> DataFrame:
    """Per account and block of ``span`` seconds, how the attempts and clients that count change.

    An attempt counts from the second after it for ``span`` seconds. A client counts once, so its
    time ends early if it tries again. ``expires`` is the last second in which an attempt counts.
    """
    keys = ["instance", "login", "block"]
    block = F.floor(F.col("at") / span)
    attempts = (
        failed.groupBy("instance", "login", "client", _second("login_time").alias("at")).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("block", F.explode(F.array(block, block + 1)))
        .withColumn("again", F.lead("at").over(Window.partitionBy(*keys, "client").orderBy("at")))
    )
    expires = F.col("at") + span
    change = lambda second, tries, clients, last=None: F.struct(
        second.alias("second"), tries.cast("long").alias("tries"), F.lit(clients).cast("long").alias("clients"), F.lit(last).cast("long").alias("expires")
    )
    changes = F.array(
        change(F.col("at") + 1, F.col("n"), 1),
        change(F.least("again", expires) + 1, F.lit(0), -1),
        change(expires + 1, -F.col("n"), 0),
        change(expires, F.lit(0), 0, last=expires),
    )
    return (
        attempts.select(*keys, F.explode(changes).alias("c")).groupBy(*keys, "c.second")
        .agg(F.sum("c.tries").alias("tries"), F.sum("c.clients").alias("clients"), F.max("c.expires").alias("expires"))
    )


def logins_after_failed_attempts(kept: DataFrame, failed: DataFrame, minutes: int = 5) -> DataFrame:
    """Kept logins with failed attempts on the same instance and account in the ``minutes`` before.

    An attempt in the same second as the login does not count. Attempts are given to their own
    block of time and the next, so a login finds all of its attempts in its own block. There,
    running sums tell what counts at each second, so an account under constant attack costs one
    pass over its seconds however long the look-back is.
    """
    span = minutes * 60
    account = ["instance", "login"]
    kept = cut_lineage(kept)  # used for the search and for the result
    second = _second("login_time")
    times = kept.select(*account, "login_time", second.alias("second"), F.floor(second / span).alias("block")).distinct()
    in_block = Window.partitionBy(*account, "block")
    so_far = in_block.orderBy("second").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_now = in_block.orderBy(F.desc("second")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        times.unionByName(_attempt_changes(failed, span), allowMissingColumns=True)
        .select(
            *account,
            "login_time",
            F.sum("tries").over(so_far).alias("failures"),
            from_epoch_micros((F.min("expires").over(from_now) - span) * MICROS_PER_SECOND).alias("first_failure"),
            F.sum("clients").over(so_far).alias("failed_clients"),
        )
        .where(F.col("login_time").isNotNull() & (F.col("failures") > 0))
    )
    return kept.join(found, [*account, "login_time"]).select(*kept.columns, "failures", "first_failure", "failed_clients")


def _busy_blocks(rows: DataFrame, keys: list[str], time: str, hours: int) -> DataFrame:
    """First and last time and number of rows per key and block of ``hours``.

    Two times of one block are less than ``hours`` apart, so a longer break always lies between
    the last time of a block and the first of the next one that has rows.
    """
    return rows.groupBy(*keys, F.floor(epoch_micros(time) / (hours * MICROS_PER_HOUR)).alias("block")).agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("n")
    )


def _longer_than(start: str, end: str, hours: int) -> Column:
    return F.coalesce(epoch_micros(end) - epoch_micros(start) > hours * MICROS_PER_HOUR, F.lit(False))


def admin_session_gaps(kept: DataFrame, hours: int = 8) -> DataFrame:
    """Each login's breaks of more than ``hours``, with the session that follows each."""
    in_order = Window.partitionBy("login").orderBy("first")
    blocks = _busy_blocks(kept, ["login"], "login_time", hours).withColumn("before", F.lag("last").over(in_order))
    opens = _longer_than("before", "first", hours).cast("int")
    sessions = blocks.withColumn("session", F.sum(opens).over(in_order)).where(F.col("session") > 0)
    return (
        sessions.groupBy("login", "session")
        .agg(
            F.min_by("before", "first").alias("gap_start"),
            F.min("first").alias("gap_end"),
            F.max("last").alias("session_end"),
            F.sum("n").alias("session_logins"),
        )
        .select("login", "gap_start", "gap_end", seconds_between("gap_start", "gap_end").alias("gap_seconds"), "session_end", "session_logins")
    )


def audit_silences(records: DataFrame, hosts: DataFrame, hours: int = 6) -> DataFrame:
    """Stretches of more than ``hours`` in which an instance of the inventory sent no audit record.

    The period runs from the first to the last record of the whole fleet; both ends bound a
    stretch, so an instance without records is silent for all of it.
    """
    keys = ["machine", "instance_name"]
    provider = F.col("provider_name")
    sent = records.select(
        F.substring_index(F.upper("machine_name"), ".", 1).alias("machine"),
        F.when(provider == "MSSQLSERVER", provider).otherwise(F.upper(F.regexp_replace(provider, r"^MSSQL\$", ""))).alias("instance_name"),
        "time_created",
    )
    busy = cut_lineage(_busy_blocks(sent, keys, "time_created", hours))
    start, end = busy.agg(F.min("first"), F.max("last")).first()
    if start is None:
        return busy.select(*keys, F.col("first").alias("silent_from"), F.col("last").alias("silent_to")).limit(0)
    instances = hosts.select(F.upper("machine").alias("machine"), F.upper("instance_name").alias("instance_name")).distinct()
    ends = instances.withColumn("first", F.explode(F.array(ntz(start), ntz(end)))).withColumn("last", F.col("first"))
    known = busy.join(instances, keys, "left_semi").select(*keys, "first", "last").unionByName(ends)
    in_order = Window.partitionBy(*keys).orderBy("first", "last")
    return (
        known.withColumn("silent_from", F.lag("last").over(in_order))
        .where(_longer_than("silent_from", "first", hours))
        .select(*keys, "silent_from", F.col("first").alias("silent_to"))
    )


def sysadmin_access_review(
    principals: DataFrame, members: DataFrame, reachable: DataFrame, allow_list: DataFrame, logins: DataFrame
) -> DataFrame:
    """Every account that holds sysadmin on a server: how, whether it is expected, and its last use.

    ``reachable`` lists the accounts of each group, through nested groups as well. Groups
    themselves are not accounts. An unresolved sysadmin check is not counted as sysadmin.
    """
    account = ["server_name", "login"]
    admins = principals.where(F.col("is_sysadmin") == 1)
    direct = admins.where(~F.col("type").isin("C", "R", "G")).select("server_name", F.upper("name").alias("login"))
    admin_groups = admins.where(F.col("type") == "G").select("server_name", F.upper("name").alias("group_name"))
    through = reachable.join(admin_groups, ["server_name", "group_name"], "left_semi").select(
        "server_name", F.col("account_name").alias("login")
    )
    listed = members.select("server_name", F.upper("account_name").alias("login"), F.rtrim("type").alias("type"), "privilege")
    marked = listed.where(F.upper(F.rtrim("privilege")) == "ADMIN").select(*account)
    groups = listed.where(F.col("type") == "group").select(*account)
    via_group = through.unionByName(marked).join(groups, account, "left_anti")

    holders = (
        direct.withColumns({"direct": F.lit(True), "via_group": F.lit(False)})
        .unionByName(via_group.withColumns({"direct": F.lit(False), "via_group": F.lit(True)}))
        .groupBy(*account)
        .agg(F.max("direct").alias("direct"), F.max("via_group").alias("via_group"))
    )
    expected = allow_list.select("login").distinct().withColumn("allow_listed", F.lit(True))
    used = logins.groupBy("instance", "login").agg(F.count(F.lit(1)).alias("logins"), F.max("login_time").alias("last_login"))
    return (
        holders.withColumn("instance", F.upper("server_name"))
        .join(expected, "login", "left")
        .join(used, ["instance", "login"], "left")
        .select(
            *account,
            "direct",
            "via_group",
            F.coalesce("allow_listed", F.lit(False)).alias("allow_listed"),
            F.coalesce("logins", F.lit(0)).cast("long").alias("logins"),
            "last_login",
        )
    )
