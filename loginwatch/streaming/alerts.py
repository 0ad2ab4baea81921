"""Alerts as each scheduled run window closes, from the stream of kept logins.

The run schedule becomes Spark's sliding event-time window (5 minutes every 4, offset
so that windows end on the 4-minute grid from midnight). A watermark one minute behind
the latest login time closes windows: in append mode each window's summaries are
emitted once, when it closes, and logins reaching an already closed window are dropped
by Spark. Closed windows then get the batch job's allow-list and presence checks inside
``foreachBatch``. Summaries and alerts are stored by date and micro-batch, so a batch that
is repeated after a failure replaces its own rows only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from loginwatch import schemas
from loginwatch.functions.calendar import epoch_micros, from_instant, ntz, to_instant
from loginwatch.operators.windows import MICROS_PER_MINUTE, lookback_windows, run_ends_after
from loginwatch.plans.detection import window_alerts
from loginwatch.session import cut_lineage
from loginwatch.sources.readers import read_table_or_empty
from loginwatch.sources.sinks import overwrite_partitions
from loginwatch.streaming.logins import ARRIVALS

WINDOW_ALERTS = StructType(
    [StructField("window_end", TimestampNTZType(), True)]
    + schemas.ALERTS.fields
    + [StructField("window_date", DateType(), True), StructField("batch", LongType(), True)]
)
SUMMARIES = StructType(
    [StructField("window_end", TimestampNTZType(), True)]
    + [StructField(c, StringType(), True) for c in ("instance", "login", "client")]
    + [StructField("attempts", LongType(), True), StructField("window_date", DateType(), True), StructField("batch", LongType(), True)]
)
WINDOW_ALERT_COLUMNS = ["window_end"] + schemas.ALERT_COLUMNS
FED = StructType(ARRIVALS.fields + [StructField("closed_by", TimestampType(), True)])
# Each fed batch is one file, so that the stream never sees a part of it.
BATCH_ROWS = 100_000


def read_window_alerts(spark: SparkSession, path: str) -> DataFrame:
    return read_table_or_empty(spark, path, WINDOW_ALERTS).select(*WINDOW_ALERT_COLUMNS)


def closed_window_summaries(
    kept_stream: DataFrame, delay: str = "1 minute", length: int = 5, slide: int = 4, closed_by: str | None = None
) -> DataFrame:
    """Streaming login summaries per run window, emitted once the window has closed.

    ``closed_by`` names a column with the time up to which windows had closed when the login
    arrived. Those windows don't count it, even if the stream gets it together with earlier ones.
    """
    offset = (-length) % slide
    timed = kept_stream.withColumn("event_time", to_instant("login_time")).withWatermark("event_time", delay)
    timed = timed.withColumn("w", F.window("event_time", f"{length} minutes", f"{slide} minutes", f"{offset} minutes"))
    if closed_by:
        timed = timed.where(F.col(closed_by).isNull() | (F.col("w.end") > F.col(closed_by)))
    return timed.groupBy("w", "instance", "login", "client").agg(
        F.min("login_time").alias("start_ts"), F.max("login_time").alias("finish_ts"), F.count(F.lit(1)).alias("attempts")
    )


def store_window_alerts(
    summaries: DataFrame, batch_id: int, allow_list: DataFrame, attendance: DataFrame, alerts_path: str, summaries_path: str | None = None
) -> None:
    """Stores alerts, and on request summaries, of the windows that one micro-batch closed.

    The batch's summaries are materialised first: the checks read them more than once,
    and each read of the raw batch would run the stateful aggregation again.
    """
    stats = cut_lineage(
        summaries.select(
            from_instant(F.col("w.end")).alias("window_end"), "instance", "login", "client", "start_ts", "finish_ts", "attempts"
        )
    )
    dated = lambda rows: rows.withColumns({"window_date": F.to_date("window_end"), "batch": F.lit(batch_id).cast("long")})
    if summaries_path:
        overwrite_partitions(dated(stats).select(*SUMMARIES.fieldNames()), summaries_path, ["window_date", "batch"])
    alerts = window_alerts(stats, allow_list, attendance)
    overwrite_partitions(dated(alerts).select(*WINDOW_ALERTS.fieldNames()), alerts_path, ["window_date", "batch"])


def stream_unexpected_admin_logins(
    spark: SparkSession,
    arrivals_path: str,
    allow_list: DataFrame,
    attendance: DataFrame,
    alerts_path: str,
    checkpoint_path: str,
    delay: str = "1 minute",
    available_now: bool = True,
    processing_time: str | None = None,
    summaries_path: str | None = None,
):
    """Starts the alert stream over the kept-login arrivals feed; returns the query.

    With ``summaries_path``, it also stores what each closed window counted, for
    :func:`dropped_late_logins`.
    """
    kept = spark.readStream.schema(ARRIVALS).parquet(arrivals_path)
    summaries = closed_window_summaries(kept, delay)
    writer = (
        summaries.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda df, batch_id: store_window_alerts(df, batch_id, allow_list, attendance, alerts_path, summaries_path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def feeding_batches(runs: Iterable[tuple[int, int, int]], most: int = BATCH_ROWS) -> list[tuple[int, int, int | None]]:
    """The batch in which the arrivals of each run are fed, and the time up to which windows had closed before it.

    ``runs`` holds, for each run with arrivals, its end, the newest login time (both in
    microseconds) and the number of logins. Runs share a batch up to ``most`` logins.
    """
    out: list[tuple[int, int, int | None]] = []
    batch = held = 0
    newest = None
    for run, latest, n in sorted(runs):
        if out and held + n > most:
            batch, held = batch + 1, 0
        out.append((run, batch, None if newest is None else newest - MICROS_PER_MINUTE))
        newest, held = latest if newest is None else max(latest, newest), held + n
    return out


def replay_arrivals(arrived: DataFrame, folder: str, most: int = BATCH_ROWS) -> DataFrame:
    """What the stream's closed windows count when it runs at every scheduled run end.

    ``arrived`` holds kept logins with ``ingested_at``. One stream stays open and gets the arrivals
    in order, many runs at a time. Each login carries the time up to which windows had closed
    before its own run, so the stream drops the same logins as if it got every run by itself. The
    driver sees one short row for each run.
    """
    spark = arrived.sparkSession
    timed = cut_lineage(arrived.where("login_time IS NOT NULL AND ingested_at IS NOT NULL").withColumn("run", run_ends_after("ingested_at").cast("bigint")))
    runs = [tuple(r) for r in timed.groupBy("run").agg(F.max(epoch_micros("login_time").cast("bigint")), F.count(F.lit(1))).collect()]
    batches = feeding_batches(runs, most)
    if not batches:
        return spark.createDataFrame([], SUMMARIES)
    known = spark.createDataFrame(batches, "run bigint, batch int, closed bigint").withColumn("closed_by", F.timestamp_micros("closed"))
    numbered = timed.join(F.broadcast(known), "run").select(*FED.fieldNames(), "batch")
    numbered.repartition("batch").write.partitionBy("batch").parquet(f"{folder}/waiting")
    # The feed's folder must exist before the stream starts.
    spark.createDataFrame([], FED).write.parquet(f"{folder}/fed/batch=none")
    closed = closed_window_summaries(spark.readStream.schema(FED).parquet(f"{folder}/fed/*"), closed_by="closed_by")
    counted = closed.select(from_instant(F.col("w.end")).alias("window_end"), "instance", "login", "client", "attempts")
    query = counted.writeStream.option("checkpointLocation", f"{folder}/checkpoint").start(f"{folder}/summaries", format="parquet", outputMode="append")
    try:
        for batch in range(batches[-1][1] + 1):
            rows = spark.read.schema(FED).parquet(f"{folder}/waiting/batch={batch}")
            rows.coalesce(1).write.parquet(f"{folder}/fed/batch={batch}")
            query.processAllAvailable()
    finally:
        query.stop()
    return read_table_or_empty(spark, f"{folder}/summaries", SUMMARIES)


def dropped_late_logins(arrivals: DataFrame, summaries: DataFrame, length: int = 5, slide: int = 4) -> DataFrame:
    """Logins that the alert stream dropped because their run window had closed.

    ``arrivals`` is what the stream was given, ``summaries`` what its closed windows counted
    (both as stored by the streams). Up to the last closed window, whatever arrived and was not
    counted was dropped.
    """
    keys = ["window_end", "instance", "login", "client"]
    arrived = lookback_windows(arrivals, length, slide).groupBy(*keys).agg(F.count(F.lit(1)).alias("arrived"), F.max("login_time").alias("last_login"))
    counted = summaries.groupBy(*keys).agg(F.sum("attempts").alias("counted"))
    last = summaries.agg(F.max("window_end")).first()[0]
    closed = F.lit(False) if last is None else F.col("window_end") <= ntz(last)
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
    missing = F.col("arrived") - F.coalesce(F.col("counted"), F.lit(0))
    return (
        arrived.where(closed).alias("a").join(counted.alias("c"), same, "left")
        .where(missing > 0).select(*(f"a.{k}" for k in keys), "last_login", "arrived", missing.alias("dropped"))
    )
