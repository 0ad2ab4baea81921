"""Readers for the job's inputs, each with a declared schema.

Every reader takes a path and returns a lazy DataFrame, so Catalyst pushes the caller's
filters and column choices into the Parquet scan. The audit-log reader also takes the
run's time bounds so that they prune row groups before any de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from loginwatch import schemas
from loginwatch.functions.calendar import ntz, to_datetime

AUDIT_EVENT_CODE = 33205
AUDIT_LOG = "Application"
DEFAULT_PROVIDER = "MSSQLSERVER"
NAMED_PROVIDER_PREFIX = "MSSQL$"
RECORD_KEY = ["machine_name", "log_name", "record_id"]


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options) -> DataFrame:
    """Reads files of any Spark format with a fixed schema (no inference)."""
    reader = spark.read.schema(schema).options(**options)
    return reader.format(fmt).load(path)


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Like :func:`read_table`, but a table that does not exist yet reads as no rows."""
    try:
        return read_table(spark, path, schema, fmt)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def audit_record_filter(log_name: str = AUDIT_LOG, event_code: int = AUDIT_EVENT_CODE, providers=None):
    """Database-engine audit records: one log, one event id and the engine's providers.

    ``providers`` lists exact provider names; by default the default instance's provider
    and every named instance's ``MSSQL$<INSTANCE>``.
    """
    cond = (F.col("event_code") == event_code) & (F.col("log_name") == log_name)
    if providers is None:
        prov = (F.col("provider_name") == DEFAULT_PROVIDER) | F.col("provider_name").startswith(NAMED_PROVIDER_PREFIX)
    else:
        prov = F.col("provider_name").isin(list(providers))
    return cond & prov


def scan_audit_events(
    spark: SparkSession,
    path: str,
    time_from=None,
    time_to=None,
    log_name: str = AUDIT_LOG,
    event_code: int = AUDIT_EVENT_CODE,
    providers=None,
    fmt: str = "parquet",
    dated: bool = False,
    dates=None,
) -> DataFrame:
    """Audit records of the login audit, copies not yet collapsed.

    ``time_from`` (inclusive) and ``time_to`` (exclusive) bound ``time_created``; they and
    the record filters are pushed into the file scan. ``dated`` tells that ``path`` is a landed
    event table, partitioned by ``event_date``: then only the folders of those dates are read, or of
    the given ``dates`` if there are any.
    """
    schema = schemas.INGESTED_EVENTS if dated else schemas.AUDIT_EVENTS
    df = read_table(spark, path, schema, fmt).where(audit_record_filter(log_name, event_code, providers))
    if dates is not None:
        df = df.where((F.col("event_date") if dated else F.to_date("time_created")).isin(list(dates)))
    if dated and time_from is not None:
        df = df.where(F.col("event_date") >= F.lit(to_datetime(time_from).date()))
    if dated and time_to is not None:
        df = df.where(F.col("event_date") <= F.lit(to_datetime(time_to).date()))
    if time_from is not None:
        df = df.where(F.col("time_created") >= ntz(time_from))
    if time_to is not None:
        df = df.where(F.col("time_created") < ntz(time_to))
    return df.select(*schemas.AUDIT_EVENTS.fieldNames())


def read_audit_events(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    """Audit records, each record once.

    The export delivers some records twice; rows equal in machine, log and record number
    are copies of one record, so they collapse with a hash de-duplication on that key
    (an even key, never skewed: record numbers are unique per machine and log).
    """
    return scan_audit_events(spark, path, **kwargs).dropDuplicates(RECORD_KEY)


def read_principals(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Fleet snapshot of server principals (logins, groups, roles, certificates)."""
    return read_table(spark, path, schemas.PRINCIPALS, fmt, **options)


def read_group_members(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Directory listings of Windows group members, padding and repeats kept."""
    return read_table(spark, path, schemas.GROUP_MEMBERS, fmt, **options)


def read_hosts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.HOSTS, fmt)


def read_excluded_logins(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, path, schemas.EXCLUDED_LOGINS, fmt)


def excluded_logins_from_text(spark: SparkSession, accounts: str) -> DataFrame:
    """Service accounts given as one comma-separated setting."""
    return spark.createDataFrame([(a,) for a in accounts.split(",")], schemas.EXCLUDED_LOGINS)


def upper_allow_list(allow_list: DataFrame) -> DataFrame:
    """Login and client pattern upper-cased (entries are meant to be typed that way)."""
    return allow_list.select(
        F.upper("login").alias("login"), "personnel_id", F.upper("client_pattern").alias("client_pattern")
    )


def read_allow_list(spark: SparkSession, source, fmt: str = "parquet") -> DataFrame:
    """Expected administrators: login, personnel id and client pattern, upper-cased.

    ``source`` is a path, or rows of (login, personnel_id, client_pattern).
    """
    if isinstance(source, str):
        raw = read_table(spark, source, schemas.ALLOW_LIST, fmt)
    else:
        raw = spark.createDataFrame(list(source), schemas.ALLOW_LIST)
    return upper_allow_list(raw)


def read_attendance(spark: SparkSession, path: str, first_date=None, last_date=None, fmt: str = "parquet") -> DataFrame:
    """Clock punches, optionally for a range of Jalali dates compared as text."""
    df = read_table(spark, path, schemas.ATTENDANCE, fmt)
    if first_date is not None:
        df = df.where(F.col("work_date") >= F.lit(first_date))
    if last_date is not None:
        df = df.where(F.col("work_date") <= F.lit(last_date))
    return df


def read_logon_records(spark: SparkSession, path: str, instances=None) -> DataFrame:
    """Staged administrator logins; a staging table not created yet gives no rows.

    ``instances`` (exact names, a list or a DataFrame with an ``instance`` column)
    restricts the rows; on a table partitioned by instance a list prunes whole
    partitions, and a DataFrame becomes a semi-join.
    """
    df = read_table_or_empty(spark, path, schemas.LOGON_RECORDS)
    if isinstance(instances, DataFrame):
        df = df.join(instances.select("instance").distinct(), "instance", "left_semi")
    elif instances is not None:
        df = df.where(F.col("instance").isin(list(instances)))
    return df.select(*schemas.LOGON_COLUMNS)
