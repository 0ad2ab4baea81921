"""The run schedule as event-time windows.

Runs end at every multiple of ``slide`` minutes after midnight and look back ``length``
minutes over ``[end - length, end)``. With the default 5-minute look-back every
4 minutes, a login is seen by one run, or by two when its seconds after midnight modulo
240 are at least 180. Window ends are computed with integer microseconds, so they are
exact and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginwatch.functions.calendar import epoch_micros, from_epoch_micros

MICROS_PER_MINUTE = 60_000_000


def run_ends_after(ts_col: str, slide: int = 4) -> "F.Column":
    """The first scheduled run end strictly after ``ts_col``, in epoch microseconds."""
    step = slide * MICROS_PER_MINUTE
    return (F.floor(epoch_micros(ts_col) / step) + 1) * step


def lookback_windows(logins: DataFrame, length: int = 5, slide: int = 4, ts_col: str = "login_time") -> DataFrame:
    """Each login paired with every run whose look-back covers it (one generate, no join).

    Adds ``window_start`` and ``window_end``.
    """
    step = slide * MICROS_PER_MINUTE
    span = length * MICROS_PER_MINUTE
    m = epoch_micros(ts_col)
    first = run_ends_after(ts_col, slide)
    # every end e with m < e <= m + span, on the slide grid
    count = F.floor((m + span - first) / step) + 1
    ends = F.transform(F.sequence(F.lit(0), (count - 1).cast("int")), lambda i: first + i * step)
    out = logins.withColumn("_end", F.explode(ends))
    return out.withColumns(
        {
            "window_start": from_epoch_micros(F.col("_end") - span),
            "window_end": from_epoch_micros(F.col("_end")),
        }
    ).drop("_end")


def last_run_end(ts_col: str, length: int = 5, slide: int = 4) -> "F.Column":
    """The latest run end whose look-back covers ``ts_col`` (as ``TIMESTAMP_NTZ``)."""
    step = slide * MICROS_PER_MINUTE
    span = length * MICROS_PER_MINUTE
    m = epoch_micros(ts_col)
    last = F.floor((m + span) / step) * step
    return from_epoch_micros(last)
