"""Attendance: when was each person on site.

Presence on a Jalali date is the span from the earliest to the latest punch; breaks in
between count as present. A day with one distinct punch time means the person is still
there, so its end becomes the run's current time of day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginwatch.functions.calendar import jalali_date, punch_seconds, time_of_day, to_datetime


def punch_time(attendance: DataFrame) -> DataFrame:
    """Adds ``punch_sec``: the punch as seconds after midnight, wrapping at 24 hours."""
    return attendance.select(
        "personnel_id", "work_date", "minute_of_day", punch_seconds("minute_of_day").alias("punch_sec")
    )


def daily_presence(punches: DataFrame) -> DataFrame:
    """Earliest and latest punch per person and Jalali date (NULL punches ignored)."""
    return punches.groupBy("personnel_id", "work_date").agg(
        F.min("punch_sec").cast("int").alias("in_sec"), F.max("punch_sec").cast("int").alias("out_sec")
    )


def seconds_of(as_of) -> int:
    t = to_datetime(as_of)
    return t.hour * 3600 + t.minute * 60 + t.second


def close_open_shift(presence: DataFrame, as_of=None, now_sec: Column | None = None) -> DataFrame:
    """Where in equals out, out becomes the current time of day (any date, past too).

    The current time is ``as_of`` (whole seconds) or a per-row ``now_sec`` column.
    """
    now = F.lit(seconds_of(as_of)) if now_sec is None else now_sec
    return presence.withColumn(
        "out_sec", F.when(F.col("in_sec") == F.col("out_sec"), now).otherwise(F.col("out_sec")).cast("int")
    )


def with_login_clock(stats: DataFrame) -> DataFrame:
    """Adds times of day and Jalali dates of the first and last login."""
    return stats.withColumns(
        {
            "start_sec": time_of_day("start_ts"),
            "finish_sec": time_of_day("finish_ts"),
            "start_jalali": jalali_date("start_ts"),
            "finish_jalali": jalali_date("finish_ts"),
        }
    )


ATTACHED_COLUMNS = [
    "instance",
    "login",
    "client",
    "start_ts",
    "finish_ts",
    "start_sec",
    "finish_sec",
    "start_jalali",
    "finish_jalali",
    "attempts",
    "personnel_id",
    "work_date",
    "in_sec",
    "out_sec",
]


def attach_presence(matched: DataFrame, presence: DataFrame) -> DataFrame:
    """One row per presence date the summary's logins span, or one row of NULLs.

    Each distinct person and span is first dealt out to its dates and meets the presence of
    that person on that date; the few matches are then joined back to the summaries.
    """
    s = with_login_clock(matched)
    met = span_dates(s, SPAN).join(presence.select("personnel_id", "work_date", "in_sec", "out_sec"), ["personnel_id", "work_date"])
    extra = [c for c in matched.columns if c not in ATTACHED_COLUMNS]
    return s.join(met, SPAN, "left").select(*ATTACHED_COLUMNS, *extra)


SPAN = ["personnel_id", "start_jalali", "finish_jalali"]


def span_dates(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct ``keys`` of known persons' summaries, one row for each date (``work_date``)
    from their first to their last login."""
    days = F.sequence(F.to_date("start_ts"), F.to_date("finish_ts"))
    spans = summaries.where(F.col("personnel_id").isNotNull() & (F.col("start_ts") <= F.col("finish_ts")))
    dated = spans.select(*keys, F.explode(days).alias("day")).distinct()
    return dated.select(*keys, jalali_date("day").alias("work_date"))


def with_run_clock(df: DataFrame, end_col: str = "window_end") -> DataFrame:
    """Adds the run end's Jalali date ``end_jalali`` and time of day ``end_sec``."""
    return df.withColumns({"end_jalali": jalali_date(end_col), "end_sec": time_of_day(end_col)})


def visible_punches(punches: DataFrame) -> DataFrame:
    """Punches a run could see: made by its end, NULL minutes never.

    Visible when the work date is before the run's Jalali date ``end_jalali``, or on it
    with the minute offset (unwrapped) not after the run's time of day ``end_sec``.
    """
    end_date = F.col("end_jalali")
    end_sec = F.col("end_sec")
    return punches.where(
        F.col("minute_of_day").isNotNull()
        & ((F.col("work_date") < end_date) | ((F.col("work_date") == end_date) & (F.col("minute_of_day") * 60 <= end_sec)))
    )


def presence_in_range(attendance: DataFrame, first_date: str, last_date: str) -> DataFrame:
    return attendance.where((F.col("work_date") >= first_date) & (F.col("work_date") <= last_date))

