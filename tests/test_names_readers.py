"""Instance names and the small readers, on hand-built rows (all names made up)."""

from __future__ import annotations

from loginwatch import schemas
from loginwatch.functions import names
from loginwatch.sources import readers


def test_build_endpoints_odd_rows(spark):
    hosts = spark.createDataFrame(
        [
            ("db1", None, "MSSQLSERVER", "1433"),
            ("db2", "", "mssqlserver", ""),
            ("db3", "corp.test", "Main", "1433, 1434"),
            ("db4", "corp.test", "APP", None),
            ("db4", "corp.test", "APP", None),
            ("db5", "corp.test", "MSSQLSERVER", " 50000,1433"),
        ],
        schemas.HOSTS,
    )
    out = [r.endpoint for r in names.build_endpoints(hosts).collect()]
    assert out == ["DB1,1433", "DB2", "DB3.CORP.TEST\\MAIN,1433", "DB4.CORP.TEST\\APP", "DB4.CORP.TEST\\APP", "DB5.CORP.TEST, 50000"]


def test_qualified_label(spark):
    df = spark.createDataFrame([("db1\\node",), ("db2",), ("a\\b\\c",)], "server_name string")
    out = [r.instance_label for r in names.qualify_instance_name(df, "corp.test", 49149).collect()]
    assert out == ["DB1.CORP.TEST\\NODE,49149", "DB2.CORP.TEST,49149", "A.CORP.TEST\\B.CORP.TEST\\C,49149"]
    long = spark.createDataFrame([("x" * 300,)], "server_name string")
    assert len(names.qualify_instance_name(long, "d", 1).first().instance_label) == 255


def test_allow_list_from_rows_is_upper_cased(spark):
    rows = [("corp\\alice", 1, "ws-%"), ("CORP\\Alice", 1, "Ws-[a-c]")]
    out = [tuple(r) for r in readers.read_allow_list(spark, rows).collect()]
    assert out == [("CORP\\ALICE", 1, "WS-%"), ("CORP\\ALICE", 1, "WS-[A-C]")]


def test_excluded_logins_from_setting(spark):
    df = readers.excluded_logins_from_text(spark, "CORP\\svc_a,CORP\\svc_b")
    assert [r.login for r in df.collect()] == ["CORP\\svc_a", "CORP\\svc_b"]


def test_attendance_range_is_text_compared(spark, workdir):
    path = f"{workdir}/att"
    spark.createDataFrame(
        [(1, "1404/12/09", 480), (1, "1404/12/10", None), (1, "1405/01/10", 1500), (1, "1405/01/11", 60)], schemas.ATTENDANCE
    ).write.parquet(path)
    out = sorted(tuple(r) for r in readers.read_attendance(spark, path, "1404/12/10", "1405/01/10").collect())
    assert out == [(1, "1404/12/10", None), (1, "1405/01/10", 1500)]
