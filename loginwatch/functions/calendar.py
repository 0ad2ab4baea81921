"""Clock and calendar expressions, all native Spark column arithmetic.

None of these depends on the session time zone: wall-clock timestamps are
``TIMESTAMP_NTZ`` and every conversion goes through integer microseconds or calendar
fields, so a run gives the same answer on any cluster.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# Solar Hijri (Jalali) arithmetic calendar, 33-year cycle: offset of day 0 of the Unix
# epoch in days since the calendar's origin, and the constants of the leap rule.
JALALI_EPOCH_OFFSET = 492268
JALALI_CYCLE_DAYS = 12053
JALALI_CYCLE_YEARS = 33
JALALI_FIRST_HALF_DAYS = 186  # six 31-day months, followed by 30-day months


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from a ``datetime`` or ``'yyyy-MM-dd HH:mm:ss'`` text."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def to_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    return _dt.datetime.fromisoformat(str(value))


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp.

    Built from the calendar fields read as UTC, because timestamp arithmetic on
    ``TIMESTAMP_NTZ`` passes through the session time zone and would shift wall-clock
    times that fall into a daylight-saving gap there.
    """
    c = _col(ts)
    seconds = F.date_part(F.lit("SECOND"), c)
    instant = F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), seconds, F.lit("UTC"))
    return F.unix_micros(instant)


def from_epoch_micros(micros) -> Column:
    """Inverse of :func:`epoch_micros`, giving ``TIMESTAMP_NTZ`` (calendar fields only)."""
    m = _col(micros)
    day_micros = F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)
    days = F.floor(m / day_micros)
    of_day = m - days * day_micros
    date = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    seconds = ((of_day % (60 * MICROS_PER_SECOND)) / MICROS_PER_SECOND).cast("decimal(8,6)")
    return F.make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        F.floor(of_day / (3600 * MICROS_PER_SECOND)).cast("int"),
        (F.floor(of_day / (60 * MICROS_PER_SECOND)) % 60).cast("int"),
        seconds,
    )


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero, zone-free."""
    return ((epoch_micros(end) - epoch_micros(start)) / MICROS_PER_SECOND).cast("long")


def to_instant(ts) -> Column:
    """Wall clock as an instant read in UTC, for Spark operators that need ``TIMESTAMP``."""
    return F.timestamp_micros(epoch_micros(ts))


def from_instant(ts) -> Column:
    """Inverse of :func:`to_instant`."""
    return from_epoch_micros(F.unix_micros(_col(ts)))


def truncate_to_second(ts) -> Column:
    """Drops sub-second digits without passing through a time zone."""
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c)
    )


def time_of_day(ts) -> Column:
    """Seconds after midnight, 0 to 86399, fractions dropped."""
    c = _col(ts)
    return (F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)).cast("int")


def punch_seconds(minute_of_day) -> Column:
    """A punch's minute offset as seconds after midnight, wrapping at 24 hours."""
    return (F.pmod(_col(minute_of_day), F.lit(1440)) * 60).cast("int")


def hms(seconds) -> Column:
    """``HH:mm:ss`` text of a seconds-after-midnight value."""
    s = _col(seconds)
    return F.format_string(
        "%02d:%02d:%02d", F.floor(s / 3600), F.floor(s / 60) % 60, s % 60
    )


def jalali_date(d, sep: str = "/") -> Column:
    """Jalali (Solar Hijri) date of a date or timestamp column, as ``yyyy/MM/dd`` text."""
    n = F.unix_date(F.to_date(_col(d))) + JALALI_EPOCH_OFFSET
    year = F.floor((n * JALALI_CYCLE_YEARS + 3) / JALALI_CYCLE_DAYS) + 1
    k = n - (year - 1) * 365 - F.floor((year * 8 + 21) / JALALI_CYCLE_YEARS)
    first_half = k < JALALI_FIRST_HALF_DAYS
    month = F.when(first_half, F.floor(k / 31) + 1).otherwise(
        F.floor((k - JALALI_FIRST_HALF_DAYS) / 30) + 7
    )
    day = F.when(first_half, k % 31 + 1).otherwise((k - JALALI_FIRST_HALF_DAYS) % 30 + 1)
    fmt = "%04d" + sep + "%02d" + sep + "%02d"
    return F.format_string(fmt, year.cast("int"), month.cast("int"), day.cast("int"))


def date_of_jalali(text) -> Column:
    """The date that a Jalali date ``yyyy/MM/dd`` names; NULL for any other text."""
    c = _col(text)
    year, month, day = (F.split(c, "/").getItem(i).try_cast("int") for i in range(3))
    of_year = F.when(month <= 6, (month - 1) * 31).otherwise(JALALI_FIRST_HALF_DAYS + (month - 7) * 30) + day - 1
    n = (year - 1) * 365 + F.floor((year * 8 + 21) / JALALI_CYCLE_YEARS) + of_year
    # The rule gives a date for the 31st of a short month or a month 13 as well, but not back.
    date = F.when(c.rlike(r"\A\d{4}/\d\d/\d\d\z"), F.date_from_unix_date((n - JALALI_EPOCH_OFFSET).cast("int")))
    return F.when(jalali_date(date) == c, date)


def jalali_date_py(d: _dt.date, sep: str = "/") -> str:
    """The same rule on the driver, for parameters such as a run's date."""
    n = (d - _dt.date(1970, 1, 1)).days + JALALI_EPOCH_OFFSET
    year = 1 + (JALALI_CYCLE_YEARS * n + 3) // JALALI_CYCLE_DAYS
    k = n - 365 * (year - 1) - (8 * year + 21) // JALALI_CYCLE_YEARS
    if k < JALALI_FIRST_HALF_DAYS:
        month, day = k // 31 + 1, k % 31 + 1
    else:
        month, day = (k - JALALI_FIRST_HALF_DAYS) // 30 + 7, (k - JALALI_FIRST_HALF_DAYS) % 30 + 1
    return f"{year:04d}{sep}{month:02d}{sep}{day:02d}"
