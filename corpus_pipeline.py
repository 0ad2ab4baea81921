"""Turns raw documents into token files for training.

Each stage reads what the one before it wrote. All but the last keep the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginwatch.llm.decontamination import drop_contaminated
from loginwatch.llm.mixing import training_order
from loginwatch.llm.near_duplicates import drop_near_duplicates
from loginwatch.llm.quality import keep_good
from loginwatch.llm.token_files import encode_documents
from loginwatch.session import new_work_dir


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often and in the order in which training takes them."""
    return training_order(docs)


def stored_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token files of the stored documents, in the order in which they are stored, and where each lies in them."""
    place = docs.metadataColumn("_metadata")
    part = F.regexp_extract(place["file_name"], r"part-(\d+)", 1).cast("bigint")
    return encode_documents(docs, [part, place["row_index"]])


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("token files", stored_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Runs all stages on the ``documents`` table under ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
