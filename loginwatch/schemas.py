"""Declared schemas of every table the job reads, stores or emits.

Readers always pass these schemas to Spark, so no file is sampled for inference and a
renamed or retyped column fails loudly instead of silently changing the results.
Timestamps are ``TIMESTAMP_NTZ``: audit logs and attendance punches share one local
wall clock and no time-zone conversion happens anywhere in the job.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


AUDIT_EVENTS = _schema(
    ("record_id", LongType()),
    ("machine_name", StringType()),
    ("time_created", TimestampNTZType()),
    ("log_name", StringType()),
    ("provider_name", StringType()),
    ("event_code", IntegerType()),
    ("message", StringType()),
    ("ingested_at", TimestampNTZType()),
)

HOSTS = _schema(
    ("machine", StringType()),
    ("domain", StringType()),
    ("instance_name", StringType()),
    ("tcp_ports", StringType()),
)

PRINCIPALS = _schema(
    ("server_name", StringType()),
    ("principal_id", IntegerType()),
    ("name", StringType()),
    ("type", StringType()),
    ("is_sysadmin", IntegerType()),
)

GROUP_MEMBERS = _schema(
    ("server_name", StringType()),
    ("account_name", StringType()),
    ("type", StringType()),
    ("privilege", StringType()),
    ("mapped_login_name", StringType()),
    ("permission_path", StringType()),
)

EXCLUDED_LOGINS = _schema(("login", StringType()))

ALLOW_LIST = _schema(
    ("login", StringType()),
    ("personnel_id", LongType()),
    ("client_pattern", StringType()),
)

ATTENDANCE = _schema(
    ("personnel_id", LongType()),
    ("work_date", StringType()),
    ("minute_of_day", IntegerType()),
)

LOGON_RECORDS = _schema(
    ("id", LongType()),
    ("batch_time", TimestampNTZType()),
    ("login_time", TimestampNTZType()),
    ("login", StringType()),
    ("instance", StringType()),
    ("client", StringType()),
)

NON_ADMIN_LOGINS = _schema(("server_name", StringType()), ("login", StringType()))

KEPT_LOGINS = _schema(
    ("record_id", LongType()),
    ("machine_name", StringType()),
    ("log_name", StringType()),
    ("login_time", TimestampNTZType()),
    ("login", StringType()),
    ("instance", StringType()),
    ("client", StringType()),
)

ALERTS = _schema(
    ("event_source", StringType()),
    ("module", StringType()),
    ("event_ts", TimestampNTZType()),
    ("severity", StringType()),
    ("description", StringType()),
    ("is_sms", IntegerType()),
)

INGESTED_EVENTS = StructType(
    AUDIT_EVENTS.fields
    + [StructField("event_date", DateType(), True), StructField("usable", BooleanType(), True)]
)

ALERT_COLUMNS = [f.name for f in ALERTS.fields]
LOGON_COLUMNS = [f.name for f in LOGON_RECORDS.fields]
KEPT_COLUMNS = [f.name for f in KEPT_LOGINS.fields]
