"""Landing jobs: the de-duplicated event table and the stored non-admin login set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loginwatch import schemas
from loginwatch.operators import identity
from loginwatch.sources.readers import RECORD_KEY, audit_record_filter, read_table, read_table_or_empty
from loginwatch.sources.sinks import append_new_rows, overwrite_partitions, read_batched_table
from loginwatch.session import cut_lineage


def with_event_date_and_usable(raw: DataFrame) -> DataFrame:
    """Adds ``event_date`` and ``usable`` (a login-audit record with a message)."""
    usable = F.coalesce(audit_record_filter() & F.col("message").isNotNull(), F.lit(False))
    return raw.withColumns({"event_date": F.to_date("time_created"), "usable": usable})


def export_batch_id(export: DataFrame) -> str:
    """A stable id for one export, made from its files' paths, sizes and times.

    The same files always land as the same batch, and a new export at the same path is a new one.
    """
    file = F.concat_ws("|", "_metadata.file_path", F.col("_metadata.file_size"), F.col("_metadata.file_modification_time"))
    listed = export.select(file.alias("file")).distinct().agg(F.sha1(F.concat_ws("\n", F.array_sort(F.collect_list("file")))).alias("id"))
    return listed.first()["id"][:16]


def ingest_audit_events(
    spark: SparkSession, source: str, table_path: str, quarantine_path: str, fmt: str = "parquet", batch: str | None = None
) -> DataFrame:
    """Lands an export into the event table, each record once, and quarantines the rest.

    Both tables are partitioned by event date and export batch and only ever appended
    to: an export stores the records whose (machine, log, record number) no other batch
    holds yet, in its own partitions. Rerunning an export, or restarting it after a stop
    part-way, replaces exactly those partitions with the same rows; a later export that
    repeats old records adds nothing for them. Records the detection cannot use
    (another log, event or provider, or no message) also go to the quarantine table.
    Exports that don't come as files need a ``batch`` id. Returns the stored event table.
    """
    raw = read_table(spark, source, schemas.AUDIT_EVENTS, fmt)
    batch = batch or export_batch_id(raw)
    rows = with_event_date_and_usable(raw)
    append_new_rows(rows, table_path, schemas.INGESTED_EVENTS, "event_date", RECORD_KEY, batch)
    stored = read_batched_table(spark, table_path, schemas.INGESTED_EVENTS, batch)
    append_new_rows(stored.where(~F.col("usable")), quarantine_path, schemas.INGESTED_EVENTS, "event_date", RECORD_KEY, batch)
    return read_batched_table(spark, table_path, schemas.INGESTED_EVENTS)


NON_ADMIN_STORE = StructType(
    [StructField("login", StringType(), True), StructField("server_name", StringType(), True)]
)


def refresh_non_admin_logins(principals: DataFrame, members: DataFrame, store_path: str) -> DataFrame:
    """Replaces the stored non-admin set of every server present in the new snapshots.

    The store is partitioned by server. Each server in the input also gets one marker
    row with a NULL login, so a server whose new set is empty still has its partition
    replaced; servers absent from the input are untouched. Returns the stored rows of
    the servers in the input.
    """
    spark = principals.sparkSession
    current = identity.non_admin_logins(principals, members)
    servers = principals.select("server_name").unionByName(members.select("server_name")).distinct()
    markers = servers.select(F.lit(None).cast("string").alias("login"), "server_name")
    rows = cut_lineage(current.select("login", "server_name").unionByName(markers))
    overwrite_partitions(rows, store_path, ["server_name"])
    stored = read_table_or_empty(spark, store_path, NON_ADMIN_STORE)
    return (
        stored.join(servers, "server_name", "left_semi")
        .where(F.col("login").isNotNull())
        .select("server_name", "login")
    )
