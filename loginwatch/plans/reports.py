"""Operational reports around the detection job.

Each report is a DataFrame function over the job's tables or its intermediate results.
Aggregations are written so that Spark can combine them map-side (counts, minima,
maxima, sketches) before any shuffle, and small dimension tables meet large ones only
after the large side has been reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginwatch.functions.calendar import epoch_micros, jalali_date, ntz, seconds_between, time_of_day
from loginwatch.functions.patterns import admits, pattern_regex
from loginwatch.functions.text import alert_description
from loginwatch.operators import detect
from loginwatch.operators.windows import MICROS_PER_MINUTE, last_run_end, run_ends_after
from loginwatch.session import cut_lineage
from loginwatch.sources.readers import RECORD_KEY


# --- audit-log quality ---------------------------------------------------------------


def duplicate_audit_events(raw: DataFrame) -> DataFrame:
    """Records the export delivered more than once, and whether the copies agree.

    One pass: copies are counted, and a digest of every column tells whether they differ, so
    no message is shuffled.
    """
    digest = F.unhex(F.md5(F.to_json(F.struct(*(F.col(c).cast("string").alias(c) for c in raw.columns)))))
    counted = raw.select(*RECORD_KEY, digest.alias("digest")).groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"), (F.min("digest") == F.max("digest")).alias("identical")
    )
    return counted.where(F.col("copies") > 1).select(*RECORD_KEY, "copies", "identical")


def late_audit_events(records: DataFrame, length: int = 5, slide: int = 4) -> DataFrame:
    """Records ingested after the last scheduled run whose look-back covers them."""
    out = records.withColumn("last_run_end", last_run_end("time_created", length, slide))
    return out.where(F.col("ingested_at") > F.col("last_run_end")).select(
        "machine_name",
        "log_name",
        "record_id",
        "time_created",
        "ingested_at",
        "last_run_end",
        seconds_between("time_created", "ingested_at").alias("delay_seconds"),
    )


# --- activity of possible administrators ----------------------------------------------


def admin_logins_per_day(kept: DataFrame) -> DataFrame:
    return kept.groupBy("instance", "login", F.to_date("login_time").alias("day")).agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_distinct("client").alias("clients"),
        F.min("login_time").alias("first_login"),
        F.max("login_time").alias("last_login"),
    )


def service_account_activity(excluded_rows: DataFrame) -> DataFrame:
    return excluded_rows.groupBy("instance", "login", F.to_date("login_time").alias("day")).agg(
        F.count(F.lit(1)).alias("logins"), F.count_distinct("client").alias("clients")
    )


def top_admin_clients(kept: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` clients with most kept logins per instance (ties: client text order).

    Counted per (instance, client) first, so the ranking window only sorts one row per
    client of an instance.
    """
    counts = kept.groupBy("instance", "client").agg(F.count(F.lit(1)).alias("logins"))
    w = Window.partitionBy("instance").orderBy(F.col("logins").desc(), F.col("client").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("instance", "rank", "client", "logins")


def first_seen_admin_clients(kept: DataFrame, allow_list: DataFrame) -> DataFrame:
    """First use of each (login, client), where it happened, and if the allow-list admits it.

    The large side is reduced by a hash aggregation per (login, client, instance);
    only that small result is ordered to pick the first instance (smallest name on
    ties). The per-pair summary feeds both the allow-list test and the result, so it is
    materialised once rather than recomputed from the audit scan for each.
    """
    per_instance = kept.groupBy("login", "client", "instance").agg(
        F.min("login_time").alias("first_time"), F.count(F.lit(1)).alias("n")
    )
    stats = cut_lineage(
        per_instance.groupBy("login", "client").agg(
            F.min(F.struct("first_time", "instance")).alias("first"), F.sum("n").alias("logins")
        )
    )
    pairs = stats.select("login", "client")
    a = detect.allow_list_regexes(allow_list).alias("a")
    p = pairs.alias("p")
    allowed = p.join(a, (F.col("p.login") == F.col("a.login")) & admits(F.col("p.client"), F.col("a.pattern_regex")), "left_semi")
    allowed = allowed.withColumn("allowed", F.lit(True))
    return stats.join(allowed, ["login", "client"], "left").select(
        "login",
        "client",
        F.col("first.first_time").alias("first_seen"),
        F.col("first.instance").alias("first_instance"),
        "logins",
        F.coalesce(F.col("allowed"), F.lit(False)).alias("allowed"),
    )


def unresolved_role_checks(principals: DataFrame, kept: DataFrame) -> DataFrame:
    """Principals whose sysadmin check is NULL (treated as possible admins) and their logins."""
    unresolved = principals.where(F.col("is_sysadmin").isNull() & ~F.col("type").isin("C", "R"))
    counts = kept.groupBy("instance", "login").agg(F.count(F.lit(1)).alias("logins"))
    u = unresolved.alias("u")
    c = counts.alias("c")
    cond = (F.upper(F.col("u.server_name")) == F.col("c.instance")) & (F.upper(F.col("u.name")) == F.col("c.login"))
    return u.join(c, cond, "left").select(
        "u.server_name", "u.name", "u.type", F.coalesce(F.col("c.logins"), F.lit(0)).cast("long").alias("logins")
    )


def approx_distinct_clients(logins: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct clients per instance and day, from mergeable HLL sketches.

    With ``lg_config_k`` 12 the relative standard error is about 1.6%; small counts are
    kept exactly in the sketch's list mode. Copies of a record cannot change a distinct
    count, so no de-duplication shuffle is needed.
    """
    return logins.groupBy("instance", F.to_date("login_time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client", lg_config_k)).alias("clients")
    )


def approx_login_time_quantiles(kept: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile time of day per login (rank error 1/accuracy)."""
    q = F.percentile_approx(time_of_day("login_time"), [0.5, 0.9], accuracy)
    return kept.groupBy("login").agg(F.count(F.lit(1)).alias("logins"), q.alias("q")).select(
        "login", "logins", F.col("q")[0].cast("int").alias("p50_sec"), F.col("q")[1].cast("int").alias("p90_sec")
    )


def usual_hours_outliers(
    kept: DataFrame,
    allow_list: DataFrame,
    as_of,
    min_share: float = 0.02,
    smoothing: float = 1.0,
) -> DataFrame:
    """Scores logins from ``as_of`` on against each login's history before it.

    The history gives each login an hour-of-day profile, smoothed over the neighbouring
    hours (a login at 08:55 supports 09:00), and its set of instances. A new login is an
    outlier when its hour's share of the history is below ``min_share`` or it is on an
    instance the login never used. ``score`` is the surprise in nats: ``-ln`` of the
    smoothed hour share, plus ``ln(history + 2)`` for an unseen instance. Logins
    without history are scored against a uniform profile and flagged by instance.
    """
    t = ntz(as_of)
    kept = cut_lineage(kept)  # read four times below, parsed once
    history = kept.where(F.col("login_time") < t)
    recent = kept.where(F.col("login_time") >= t)

    hourly = history.groupBy("login", F.hour("login_time").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    spread = hourly.select(
        "login", F.explode(F.array(*[F.pmod(F.col("hour") + d, F.lit(24)) for d in (-1, 0, 1)])).alias("hour"), "n"
    ).groupBy("login", "hour").agg(F.sum("n").alias("near"))
    totals = history.groupBy("login").agg(F.count(F.lit(1)).alias("history_logins"))
    seen = history.select("login", "instance").distinct().withColumn("instance_seen", F.lit(True))
    listed = allow_list.select("login").distinct().withColumn("allow_listed", F.lit(True))

    r = recent.withColumn("hour", F.hour("login_time"))
    out = (
        r.join(totals, "login", "left")
        .join(spread, ["login", "hour"], "left")
        .join(seen, ["login", "instance"], "left")
        .join(listed, "login", "left")
    )
    total = F.coalesce(F.col("history_logins"), F.lit(0))
    near = F.coalesce(F.col("near"), F.lit(0))
    share = (near + smoothing) / (total * 3 + smoothing * 24)
    instance_seen = F.coalesce(F.col("instance_seen"), F.lit(False))
    score = -F.log(share) + F.when(instance_seen, F.lit(0.0)).otherwise(F.log(total + 2))
    return out.select(
        "record_id",
        "machine_name",
        "log_name",
        "login",
        "instance",
        "client",
        "login_time",
        "hour",
        total.alias("history_logins"),
        share.alias("hour_share"),
        instance_seen.alias("instance_seen"),
        F.coalesce(F.col("allow_listed"), F.lit(False)).alias("allow_listed"),
        score.alias("score"),
        ((share < min_share) | ~instance_seen).alias("is_outlier"),
    )


# --- schedule coverage -------------------------------------------------------------------


def windows_per_login(ts_col: str = "login_time", length: int = 5, slide: int = 4):
    """How many scheduled runs see a login (1 or 2 for the default schedule)."""
    step = slide * MICROS_PER_MINUTE
    span = length * MICROS_PER_MINUTE
    return F.floor((epoch_micros(ts_col) + span - run_ends_after(ts_col, slide)) / step) + 1


def double_reported_logins(kept: DataFrame, length: int = 5, slide: int = 4) -> DataFrame:
    """Kept logins per instance and day, and how many of them two runs report.

    Counts the windows of each login arithmetically instead of exploding the windows.
    """
    n = windows_per_login("login_time", length, slide)
    return kept.groupBy("instance", F.to_date("login_time").alias("day")).agg(
        F.count(F.lit(1)).alias("logins"), F.count(F.when(n >= 2, F.lit(1))).alias("doubled")
    )


def window_admin_login_counts(windows: DataFrame) -> DataFrame:
    return windows.groupBy("instance", "window_end").agg(
        F.count(F.lit(1)).alias("logins"),
        F.count_distinct("login").alias("accounts"),
        F.count_distinct("client").alias("clients"),
    )


def alert_counts_per_instance_day(replayed: DataFrame) -> DataFrame:
    return replayed.groupBy("event_source", F.to_date("window_end").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct(F.struct("event_ts", "description")).alias("distinct_alerts"),
    )


def alert_first_occurrence(replayed: DataFrame) -> DataFrame:
    """Each distinct alert of a replay with the first run that raised it and its repeats.

    Overlapping look-backs and later runs raise the same alert again; a notifier that
    should page once per alert needs the first run only. A hash aggregation per alert.
    """
    return replayed.groupBy("event_source", "module", "event_ts", "severity", "description", "is_sms").agg(
        F.min("window_end").alias("first_window_end"),
        F.max("window_end").alias("last_window_end"),
        F.count(F.lit(1)).alias("raised"),
    )


# --- staging table -------------------------------------------------------------------------


def staged_batch_summary(records: DataFrame) -> DataFrame:
    """Per instance: batches held, the latest, row counts and rows awaiting purge."""
    per_batch = records.groupBy("instance", "batch_time").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("client").isNull(), F.lit(1))).alias("nulls")
    )
    return per_batch.groupBy("instance").agg(
        F.count(F.lit(1)).alias("batches"),
        F.max("batch_time").alias("latest_batch"),
        F.sum("n").alias("rows"),
        (F.sum("n") - F.max_by("n", "batch_time")).alias("superseded_rows"),
        F.sum("nulls").alias("null_clients"),
    )


def staged_alert_descriptions(records: DataFrame) -> DataFrame:
    """The alert sentence of each (instance, login, client) summary of the staging table."""
    stats = detect.login_stats(records)
    return stats.select(
        "instance",
        "login",
        "client",
        alert_description("client", "login", time_of_day("start_ts"), time_of_day("finish_ts"), "attempts").alias(
            "description"
        ),
    )


# --- allow-list and attendance hygiene ----------------------------------------------------


def allow_list_issues(raw_allow_list: DataFrame, kept: DataFrame) -> DataFrame:
    """Allow-list rows with problems: case, repeats, unseen logins, unused patterns."""
    rows = raw_allow_list.groupBy("login", "personnel_id", "client_pattern").agg(F.count(F.lit(1)).alias("n"))
    pairs = cut_lineage(kept.select("login", "client").distinct())
    seen_logins = pairs.select("login").distinct().withColumn("seen", F.lit(True))
    r = rows.withColumns(
        {"u_login": F.upper("login"), "u_regex": pattern_regex(F.upper(F.col("client_pattern")))}
    )
    used = (
        r.alias("r")
        .join(pairs.alias("p"), (F.col("r.u_login") == F.col("p.login")) & admits(F.col("p.client"), F.col("r.u_regex")), "left_semi")
        .select("login", "personnel_id", "client_pattern")
        .withColumn("used", F.lit(True))
    )
    checked = (
        r.join(seen_logins.withColumnRenamed("login", "u_login"), "u_login", "left")
        .join(used, ["login", "personnel_id", "client_pattern"], "left")
    )
    seen = F.coalesce(F.col("seen"), F.lit(False))
    is_used = F.coalesce(F.col("used"), F.lit(False))
    issues = F.array(
        F.when((F.col("login") != F.upper("login")) | (F.col("client_pattern") != F.upper("client_pattern")), F.lit("not_upper")),
        F.when(F.col("n") > 1, F.lit("repeated")),
        F.when(~seen, F.lit("login_unseen")),
        F.when(seen & ~is_used, F.lit("pattern_unused")),
    )
    return checked.select(
        "login", "personnel_id", "client_pattern", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")
    )


def overlapping_allow_patterns(allow_list: DataFrame, kept: DataFrame) -> DataFrame:
    """Pairs of one login's patterns that both admit an observed client of that login.

    A login's patterns are the few rows an operator typed for one person, so pairing
    them per (login, client) stays small whatever the audit volume.
    """
    patterns = allow_list.select("login", "client_pattern").distinct()
    patterns = patterns.withColumn("pattern_regex", pattern_regex("client_pattern")).alias("a")
    pairs = kept.select("login", "client").distinct().alias("p")
    admitted = cut_lineage(patterns.join(
        pairs, (F.col("a.login") == F.col("p.login")) & admits(F.col("p.client"), F.col("a.pattern_regex"))
    ).select(F.col("a.login").alias("login"), F.col("p.client").alias("client"), F.col("a.client_pattern").alias("pattern")))
    x = admitted.alias("x")
    y = admitted.alias("y")
    both = x.join(
        y, (F.col("x.login") == F.col("y.login")) & (F.col("x.client") == F.col("y.client")) & (F.col("x.pattern") < F.col("y.pattern"))
    )
    return both.groupBy(
        F.col("x.login").alias("login"), F.col("x.pattern").alias("pattern_a"), F.col("y.pattern").alias("pattern_b")
    ).agg(F.count_distinct(F.col("x.client")).alias("clients"))


def attendance_anomalies(attendance: DataFrame) -> DataFrame:
    """Person-days that break the presence rule's assumptions."""
    m = F.col("minute_of_day")
    agg = attendance.groupBy("personnel_id", "work_date").agg(
        F.count(F.lit(1)).alias("punches"),
        F.count(m).alias("_nonnull"),
        F.count_distinct(m).alias("_distinct"),
        F.max(m).alias("_max"),
        F.min(m).alias("_min"),
    )
    out = agg.select(
        "personnel_id",
        "work_date",
        "punches",
        (F.col("_distinct") == 1).alias("single_punch"),
        (F.col("_nonnull") > F.col("_distinct")).alias("repeated_punch"),
        F.coalesce((F.col("_max") >= 1440) | (F.col("_min") < 0), F.lit(False)).alias("past_midnight"),
        (F.col("punches") > F.col("_nonnull")).alias("null_punch"),
    )
    return out.where(F.col("single_punch") | F.col("repeated_punch") | F.col("past_midnight") | F.col("null_punch"))


def admin_presence_coverage(allow_list: DataFrame, attendance: DataFrame, kept: DataFrame) -> DataFrame:
    """Per allow-listed person: login days, punch days and login days without punches.

    Kept logins are first reduced to distinct (login, Jalali date) pairs, so the join
    to the small allow-list never sees the raw login volume.
    """
    people = allow_list.select("personnel_id").distinct()
    login_dates = kept.select("login", jalali_date("login_time").alias("work_date")).distinct()
    person_logins = allow_list.select("login", "personnel_id").distinct()
    login_days = cut_lineage(person_logins.join(login_dates, "login").select("personnel_id", "work_date").distinct())
    punch_days = attendance.where(F.col("minute_of_day").isNotNull()).select("personnel_id", "work_date").distinct()
    uncovered = login_days.join(punch_days, ["personnel_id", "work_date"], "left_anti")

    def count_by_person(df, name):
        return df.groupBy("personnel_id").agg(F.count(F.lit(1)).alias(name))

    out = (
        people.join(count_by_person(login_days, "login_days"), "personnel_id", "left")
        .join(count_by_person(punch_days, "punch_days"), "personnel_id", "left")
        .join(count_by_person(uncovered, "uncovered_days"), "personnel_id", "left")
    )
    return out.select(
        "personnel_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("login_days", "punch_days", "uncovered_days")],
    )


