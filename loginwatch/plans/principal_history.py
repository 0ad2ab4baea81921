"""The history of every server's principals, kept from one snapshot to the next.

Each row tells what a principal was from ``valid_from`` up to, but not on, ``valid_to``; the row
that holds now has none. The table is partitioned by server, and a snapshot rewrites only the
servers that it covers. So a server that was not scanned keeps its history as it is.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from loginwatch.session import cut_lineage
from loginwatch.sources.readers import read_table_or_empty
from loginwatch.sources.sinks import overwrite_partitions

KEY = ["server_name", "principal_id"]
VALUES = ["name", "type", "is_sysadmin"]
HISTORY = StructType(
    [
        StructField("principal_id", IntegerType(), True),
        StructField("valid_from", DateType(), True),
        StructField("valid_to", DateType(), True),
        StructField("name", StringType(), True),
        StructField("type", StringType(), True),
        StructField("is_sysadmin", IntegerType(), True),
        StructField("server_name", StringType(), True),
    ]
)


def merged(stored: DataFrame, snapshot: DataFrame, taken: dt.date) -> DataFrame:
    """``stored`` history of the servers in ``snapshot``, with what that shows of them.

    A row that began on the same date and is contradicted now, by a corrected snapshot, goes.
    """
    day = F.lit(taken).cast("date")
    known, seen = stored.where("valid_to IS NULL").alias("known"), snapshot.select(*KEY, *VALUES, F.lit(True).alias("seen")).alias("seen")
    both = cut_lineage(known.join(seen, KEY, "full"))
    same = reduce(and_, (F.col(f"known.{v}").eqNullSafe(F.col(f"seen.{v}")) for v in VALUES))
    holds = F.col("valid_from").isNotNull() & F.col("seen").isNotNull() & same
    row = lambda side, start, end: [*KEY, start.alias("valid_from"), end.cast("date").alias("valid_to"), *(F.col(f"{side}.{v}") for v in VALUES)]
    parts = [
        stored.where("valid_to IS NOT NULL"),
        both.where(holds).select(*row("known", F.col("valid_from"), F.lit(None))),
        both.where(~holds & (F.col("valid_from") < day)).select(*row("known", F.col("valid_from"), day)),
        both.where(~holds & F.col("seen").isNotNull()).select(*row("seen", day, F.lit(None))),
    ]
    return reduce(DataFrame.unionByName, parts)


def add_snapshot(snapshot: DataFrame, taken: dt.date, path: str) -> None:
    """Adds the snapshot of the date ``taken`` to the history stored under ``path``.

    Loading the latest snapshot again changes nothing. Servers whose history already goes beyond
    that date are left alone, so an old snapshot that comes late does no harm.
    """
    history = read_table_or_empty(snapshot.sparkSession, path, HISTORY)
    beyond = history.where(F.greatest("valid_from", "valid_to") > F.lit(taken).cast("date")).select("server_name").distinct()
    usable = cut_lineage(snapshot.join(beyond, "server_name", "left_anti"))
    stored = history.join(usable.select("server_name").distinct(), "server_name", "left_semi")
    rows = cut_lineage(merged(stored, usable, taken).select(*HISTORY.fieldNames()))
    overwrite_partitions(rows, path, ["server_name"])


def read_history(spark: SparkSession, path: str, on: dt.date | None = None) -> DataFrame:
    """The stored history, or what held on one date."""
    rows = read_table_or_empty(spark, path, HISTORY).select(*KEY, "valid_from", "valid_to", *VALUES)
    if on is None:
        return rows
    day = F.lit(on).cast("date")
    return rows.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
