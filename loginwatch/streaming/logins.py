"""Kept logins as a Structured Streaming job that survives restarts.

New audit files are read as a stream with the record filters pushed into the scan. Each
micro-batch then goes through ``foreachBatch``, where it is a plain DataFrame: parsed and
filtered with the same operators as the
batch job (service-account and non-admin anti-joins against the static tables), and

* the kept rows whose record the stored table does not hold yet are appended to it,
  partitioned by login date and batch; only the record keys of the touched dates are
  read for that check, so a copy delivered hours or days later is stored once without
  keeping every record key in streaming state or rewriting stored days;
* the rows not stored by any earlier batch are written to an append-only arrivals feed, one
  file for each batch. A file appears at once or not at all, so a batch that has one was fed,
  whatever stopped the job afterwards. This feed is the stream of kept logins that downstream
  streaming jobs read, each record exactly once.

Both writes are functions of the batch's input and of what earlier batches stored, so a
batch replayed after a failure produces the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from loginwatch import schemas
from loginwatch.operators import events
from loginwatch.plans.detection import kept_logins
from loginwatch.session import cut_lineage
from loginwatch.sources.readers import RECORD_KEY, audit_record_filter, read_table_or_empty
from loginwatch.sources.sinks import in_partitions_of, overwrite_partitions

STORED_KEPT = StructType(
    schemas.KEPT_LOGINS.fields + [StructField("login_date", DateType(), True), StructField("batch", LongType(), True)]
)
ARRIVALS = StructType(schemas.KEPT_LOGINS.fields + [StructField("login_date", DateType(), True)])


def read_stored_kept_logins(spark: SparkSession, path: str) -> DataFrame:
    return read_table_or_empty(spark, path, STORED_KEPT).select(*schemas.KEPT_COLUMNS)


def _fed(spark: SparkSession, folder: str) -> bool:
    """Whether a batch's file is there; what a stopped write left behind doesn't count."""
    try:
        return bool(spark.read.schema(ARRIVALS).parquet(folder).inputFiles())
    except AnalysisException:
        return False


def store_kept_batch(batch: DataFrame, batch_id: int, store_path: str, arrivals_path: str) -> None:
    """Merges one micro-batch of kept logins into the store and the arrivals feed."""
    spark = batch.sparkSession
    rows = events.collapse_copies(batch).withColumn("login_date", F.to_date("login_time"))
    rows = cut_lineage(rows.select(*ARRIVALS.fieldNames()))
    others = read_table_or_empty(spark, store_path, STORED_KEPT).where(F.col("batch") != batch_id)
    held = in_partitions_of(others, rows, "login_date").select(*RECORD_KEY)
    new = cut_lineage(rows.join(held, RECORD_KEY, "left_anti"))

    folder = f"{arrivals_path.rstrip('/')}/batch={batch_id}"
    if not _fed(spark, folder):
        new.coalesce(1).write.mode("overwrite").parquet(folder)

    stored = new.withColumn("batch", F.lit(batch_id).cast("long")).select(*STORED_KEPT.fieldNames())
    overwrite_partitions(stored, store_path, ["login_date", "batch"])


def kept_login_stream(
    spark: SparkSession,
    audit_dir: str,
    excluded: DataFrame,
    non_admins: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The streaming DataFrame of login-audit records (copies not yet collapsed).

    ``audit_dir`` is a folder of audit files, or a glob pattern.
    """
    reader = spark.readStream.schema(schemas.AUDIT_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(audit_dir).where(audit_record_filter())


def kept_batch(records: DataFrame, excluded: DataFrame, non_admins: DataFrame) -> DataFrame:
    """Kept logins of one micro-batch of audit records."""
    return kept_logins(events.login_rows(records), excluded, non_admins)


def stream_admin_logins(
    spark: SparkSession,
    audit_dir: str,
    excluded: DataFrame,
    non_admins: DataFrame,
    store_path: str,
    arrivals_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Starts the kept-login stream; returns the running ``StreamingQuery``.

    ``available_now`` processes what is there and stops (a scheduled catch-up);
    otherwise ``processing_time`` sets the trigger interval of a continuous run.
    Progress is saved under ``checkpoint_path``; a restart resumes from it.
    """
    stream = kept_login_stream(spark, audit_dir, excluded, non_admins, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda df, batch_id: store_kept_batch(kept_batch(df, excluded, non_admins), batch_id, store_path, arrivals_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
