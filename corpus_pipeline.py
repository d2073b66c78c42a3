"""Prepares a training corpus: from raw documents to evenly sized shards of a clean mix.

Each stage takes what the stage before it left, and ``run`` stores it in between: a stage that is
lost starts again from the last stored table. Stages are functions of (spark, docs, folder), where
``folder`` holds the other tables that a stage may need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.llm import decontamination, mixing, near_duplicates, quality, sharding
from martflow.session import new_work_dir
from martflow.sources import tables


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return quality.keep_good_documents(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, from a similarity of 80% on."""
    return near_duplicates.drop_near_duplicates(docs, percent=80)


def benchmark_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of the folder's ``benchmark`` out of documents, and drops documents that
    mostly consist of them."""
    return decontamination.remove_contamination(
        docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents of each source up to its target weight, some of them twice."""
    return mixing.mixed_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their texts, each with its shard and its place in it."""
    return sharding.shard_documents(docs, shards=40)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_removal),
    ("benchmark removal", benchmark_removal),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's ``documents`` and returns the last one's result."""
    root = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = tables.replace(stage(spark, docs, folder), f"{root}/{number}")
    return docs
