"""Calendar and clock expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loginwatch.functions import calendar

# Gregorian date and its Jalali (Solar Hijri) date, from the Persian calendar.
JALALI = [
    ("1995-01-01", "1373/10/11"),
    ("2000-02-29", "1378/12/10"),
    ("2024-01-01", "1402/10/11"),
    ("2024-01-21", "1402/11/01"),
    ("2024-03-19", "1402/12/29"),
    ("2024-03-20", "1403/01/01"),
    ("2024-09-21", "1403/06/31"),
    ("2024-09-22", "1403/07/01"),
    ("2025-03-20", "1403/12/30"),
    ("2025-03-21", "1404/01/01"),
    ("2026-03-01", "1404/12/10"),
    ("2026-03-20", "1404/12/29"),
    ("2026-03-21", "1405/01/01"),
]


@pytest.mark.parametrize("greg,jal", JALALI)
def test_jalali_known_dates(spark, greg, jal):
    d = dt.date.fromisoformat(greg)
    got = spark.createDataFrame([(d,)], "d date").select(calendar.jalali_date("d")).first()[0]
    assert got == jal
    assert calendar.jalali_date_py(d) == jal


def test_jalali_column_equals_driver_rule_over_two_centuries(spark):
    days = spark.range(-25567, 47482).select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    rows = days.select("d", calendar.jalali_date("d").alias("j")).collect()
    assert all(calendar.jalali_date_py(r.d) == r.j for r in rows)
    texts = [r.j for r in sorted(rows, key=lambda r: r.d)]
    assert texts == sorted(texts) and len(set(texts)) == len(texts)


def test_time_of_day_and_truncation(spark):
    t = dt.datetime(2026, 3, 8, 2, 30, 59, 999999)
    r = spark.createDataFrame([(t,)], "t timestamp_ntz").select(
        calendar.time_of_day("t").alias("s"), calendar.truncate_to_second("t").alias("w"), calendar.hms(F.lit(3723)).alias("h")
    ).first()
    assert r.s == 2 * 3600 + 30 * 60 + 59
    assert r.w == dt.datetime(2026, 3, 8, 2, 30, 59)
    assert r.h == "01:02:03"


def test_punch_seconds_wrap(spark):
    df = spark.createDataFrame([(0,), (1439,), (1440,), (2038,), (-1,), (None,)], "m int")
    assert [r[0] for r in df.select(calendar.punch_seconds("m")).collect()] == [0, 86340, 0, 35880, 86340, None]


def test_epoch_micros_round_trip(spark):
    t = dt.datetime(2026, 3, 29, 2, 15, 0, 17)
    r = spark.createDataFrame([(t,)], "t timestamp_ntz").select(
        calendar.from_epoch_micros(calendar.epoch_micros("t")).alias("a"),
        calendar.from_instant(calendar.to_instant("t")).alias("b"),
    ).first()
    assert r.a == t and r.b == t
