"""Daily summaries that tell how many distinct clients used an instance in any range of days.

A summary is a sketch of the clients that logged in to one instance on one day. Sketches of
several days can be merged, and a client of several days then counts once. So any range is
answered from a few kilobytes for each instance and day, and the log is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StringType, StructField, StructType

from loginwatch.session import cut_lineage
from loginwatch.sources.readers import read_table_or_empty
from loginwatch.sources.sinks import in_partitions_of, overwrite_partitions

SUMMARIES = StructType(
    [StructField("instance", StringType(), True), StructField("clients", BinaryType(), True), StructField("day", DateType(), True)]
)
# Relative standard error of about 1.6%; some hundred clients are still counted exactly.
SKETCH_SIZE = 12


def add_to_summaries(logins: DataFrame, path: str) -> None:
    """Adds logins to the stored summaries of their days.

    Only the touched days are read and written. Adding a login again changes no summary, so a late
    record or a repeated load is added like any other.
    """
    new = cut_lineage(logins.groupBy("instance", F.to_date("login_time").alias("day")).agg(F.hll_sketch_agg("client", SKETCH_SIZE).alias("clients")))
    stored = in_partitions_of(read_table_or_empty(logins.sparkSession, path, SUMMARIES), new, "day")
    merged = new.unionByName(stored).groupBy("instance", "day").agg(F.hll_union_agg("clients").alias("clients"))
    overwrite_partitions(cut_lineage(merged.select("instance", "clients", "day")), path, ["day"])


def distinct_clients(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """Estimated number of distinct clients of each instance from ``first_day`` to ``last_day``, both included."""
    days = F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    merged = read_table_or_empty(spark, path, SUMMARIES).where(days).groupBy("instance").agg(F.hll_union_agg("clients").alias("clients"))
    return merged.select("instance", F.hll_sketch_estimate("clients").alias("clients"))
