"""Removes rows by key without moving the texts, if the keys are few enough; stores results of loops."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginwatch.session import cut_lineage, new_work_dir

# Narrow keys: 500,000 of them take some 20 MB in each executor.
MOST_BROADCAST = 500_000


def without(rows: DataFrame, keys: DataFrame, by: list[Column]) -> DataFrame:
    """The rows whose values of ``by`` are no row of ``keys``; nulls equal nulls.

    The keys are counted first. Up to ``MOST_BROADCAST`` go to all executors, and the rows stay
    where they are; beyond that both sides are shuffled.
    """
    keys = cut_lineage(keys.toDF(*(f"without_{i}" for i in range(len(by)))))
    if keys.count() <= MOST_BROADCAST:
        keys = F.broadcast(keys)
    same = reduce(and_, (column.eqNullSafe(keys[f"without_{i}"]) for i, column in enumerate(by)))
    return rows.join(keys, same, "left_anti")


def stored(df: DataFrame) -> DataFrame:
    """``df``, written to the session's shared folder and read back.

    For loops that join their own results. A checkpoint keeps the size that Spark estimated,
    which is the product of both sides for each join and soon has so many digits that planning
    stalls. A written table has the size of its files.
    """
    path = new_work_dir(df.sparkSession, "rounds")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that a job stores on its way, all removed when its ``with`` block ends.

    They lie in a folder of their own under the session's shared folder. What the job returns
    must not read them: store it with :func:`stored`.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folder, self.number = spark, new_work_dir(spark, "scratch"), 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *failure: object) -> None:
        self._remove(self.folder)

    def _remove(self, path: str) -> None:
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)

    def store(self, df: DataFrame) -> DataFrame:
        self.number += 1
        path = f"{self.folder}/{self.number}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Stores ``df`` and removes the table stored before it, which ``df`` may read."""
        before = f"{self.folder}/{self.number}"
        after = self.store(df)
        self._remove(before)
        return after
