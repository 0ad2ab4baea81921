"""Session helpers: where the job keeps its own files, and how it cuts lineage.

Everything the job stores for itself (materialised intermediate tables, scratch copies
before an in-place rewrite) goes under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so a lost executor
never takes a needed file with it. Only a local session may leave it unset; the job then
picks a folder under the session's warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Re-plan joins and partition counts from real shuffle sizes, and split skewed
    # partitions (one server or one login may carry a third of all rows).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sinks replace only the partitions a run touches (one instance, one run, one date).
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Materialised intermediate tables go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for the job's own files; sets one only when none is configured."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/_loginwatch_checkpoints"
        spark.sparkContext.setCheckpointDir(base)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared base, for one run of one job."""
    return f"{checkpoint_base(spark)}/loginwatch/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a plan that reads it.

    Used before a table is rewritten from its own contents, and between rounds of an
    iterative expansion, so that a retry never recomputes from a half-written source.
    """
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Adds ``df`` to the table at ``path`` and returns that table.

    For loops that join their own results: a checkpoint keeps the size that Spark guessed for its
    plan, and such guesses multiply with every join; a table has its real size.
    """
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
