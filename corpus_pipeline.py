"""Prepares a document corpus for training: quality, boilerplate, near-duplicates, benchmark passages, packing.

Every stage takes ``(spark, docs, location)`` and returns a DataFrame; ``run`` writes each result as Parquet under the
session's shared work folder, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourdough.llm import decontamination, line_dedup, packing, quality_model, queries, simhash
from sourdough.session import fresh_folder, work_folder


def good_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = queries.train_quality_model(spark, location)
    return quality_model.accepted(docs, model, queries.METADATA, queries.PASSING_SCORE)


def without_boilerplate(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    work_folder(spark)
    return line_dedup.without_shared_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, where a null id comes last.

    Ids may be null or repeated, so each row gets a key of its own. The keyed rows are written first, because a task that
    runs again could number them differently.
    """
    folder = fresh_folder(spark, "corpus-keyed")
    docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_key")).write.parquet(folder)
    keyed = spark.read.parquet(folder)
    groups = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "row.text"))
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    members = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(keyed.select("row_key", "row.doc_id"), "row_key")
    heads = members.groupBy("component_id").agg(F.min(rank).alias("head")).select("head.row_key")
    return keyed.join(heads, "row_key", "left_semi").select("row.*")


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_passages(docs, queries.table(spark, location, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The remaining tokens, packed into sequences of at most 2048."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("quality", good_documents),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = queries.table(spark, location, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, f"corpus-{name}")
        stage(spark, docs, location).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
