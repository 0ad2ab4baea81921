"""Bursts of failed logins on one account, reported while they last.

A burst is a run of one account's failed attempts, on any instances, with neighbours at most some
minutes apart. It is reported when it has enough attempts and again when it is over. Both wait
until the watermark, one minute behind the latest attempt of any account, has passed: then no
earlier attempt can still arrive, so reports are never taken back.

The state of an account is the run that it is in and the attempts above the watermark, counted
by the second. It doesn't grow with the number of attempts, and it goes when the run is over.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from loginwatch import schemas
from loginwatch.functions.calendar import MICROS_PER_SECOND, epoch_micros, from_epoch_micros, to_instant
from loginwatch.operators import events
from loginwatch.sources.readers import RECORD_KEY, audit_record_filter, read_table_or_empty

DELAY = "1 minute"
BURSTS = StructType(
    [
        StructField("login", StringType(), True),
        StructField("burst_start", TimestampNTZType(), True),
        StructField("event", StringType(), True),
        StructField("event_time", TimestampNTZType(), True),
        StructField("failures", LongType(), True),
    ]
)


class Run(NamedTuple):
    """Attempts in a row: seconds of the first and the last, and their number."""

    first: int
    last: int
    failures: int


def advance(run: Run | None, waiting: Counter[int], passed: float, gap: int, attempts: int) -> tuple[Run | None, list[tuple[int, str, int, int]]]:
    """Takes the attempts up to second ``passed`` out of ``waiting`` and adds them to the run.

    Returns the run that is still open and the reports: start of the burst, event, its time and
    the number of failures. Attempts at most ``gap`` seconds apart belong to one run.
    """
    reports = []

    def over(ended: Run) -> None:
        if ended.failures >= attempts:
            reports.append((ended.first, "end", ended.last, ended.failures))

    for second in sorted(s for s in waiting if s <= passed):
        number = waiting.pop(second)
        if run and second - run.last > gap:
            over(run)
            run = None
        before = run.failures if run else 0
        run = Run(run.first if run else second, second, before + number)
        if before < attempts <= run.failures:
            reports.append((run.first, "start", second, attempts))
    if run and run.last + gap < passed:
        over(run)
        run = None
    return run, reports


def failed_login_bursts(attempts_stream: DataFrame, minutes: int, attempts: int) -> DataFrame:
    """The reports on a stream of failed attempts; copies of a record count once."""
    gap = minutes * 60

    def account(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, last, failures, seconds, numbers = state.get if state.exists else (None, None, None, [], [])
        run = None if first is None else Run(first, last, failures)
        waiting = Counter(dict(zip(seconds, numbers, strict=True)))
        for batch in batches:
            waiting.update(batch["second"].tolist())
        passed = state.getCurrentWatermarkMs() / 1000
        run, reports = advance(run, waiting, passed, gap, attempts)
        if run or waiting:
            state.update((*(run or (None, None, None)), list(waiting), list(waiting.values())))
            # The next time at which there is something to do, one millisecond early: the timer
            # rings only after the watermark has passed it.
            due = [min(waiting) * 1000 - 1] if waiting else []
            due += [(run.last + gap) * 1000] if run else []
            state.setTimeoutTimestamp(max(min(due), state.getCurrentWatermarkMs() + 1))
        else:
            state.remove()
        yield pd.DataFrame([(key[0], *report) for report in reports], columns=["login", "first", "event", "second", "failures"])

    timed = attempts_stream.withColumn("attempt", to_instant("login_time")).withWatermark("attempt", DELAY)
    seconds = timed.dropDuplicatesWithinWatermark(RECORD_KEY).select(
        "login", "attempt", F.floor(epoch_micros("login_time") / MICROS_PER_SECOND).alias("second")
    )
    reported = seconds.groupBy("login").applyInPandasWithState(
        account,
        "login string, first bigint, event string, second bigint, failures bigint",
        "first bigint, last bigint, failures bigint, seconds array<bigint>, numbers array<bigint>",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    at = lambda second: from_epoch_micros(F.col(second) * MICROS_PER_SECOND)
    return reported.select("login", at("first").alias("burst_start"), "event", at("second").alias("event_time"), "failures")


def stream_failed_login_bursts(
    spark: SparkSession,
    audit_dir: str,
    bursts_path: str,
    checkpoint_path: str,
    minutes: int = 5,
    attempts: int = 10,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Starts the stream over a folder of audit files (or a pattern); returns the running query.

    Reports are appended to ``bursts_path``, each once: the folder's log tells which files count.
    Progress and open bursts are saved under ``checkpoint_path``, and a restart goes on from there.
    """
    reader = spark.readStream.schema(schemas.AUDIT_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = reader.parquet(audit_dir).where(audit_record_filter())
    writer = failed_login_bursts(events.failed_login_rows(records), minutes, attempts).writeStream.outputMode("append").format("parquet")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.option("checkpointLocation", checkpoint_path).start(bursts_path)


def read_bursts(spark: SparkSession, bursts_path: str) -> DataFrame:
    return read_table_or_empty(spark, bursts_path, BURSTS)
