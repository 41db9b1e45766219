"""Corpus preparation: the stages that turn raw documents into sharded training data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paymart.llm.decontamination import without_leaks
from paymart.llm.jobs import read_table
from paymart.llm.mixing import mixed_documents
from paymart.llm.neardup import without_near_duplicates
from paymart.llm.sharding import shard_documents
from paymart.llm.staging import stage
from paymart.llm.toxicity import fit_from_labels, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the folder's labels finds toxic."""
    return without_toxic(docs, fit_from_labels(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its wording."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the folder's benchmark."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out each source to its weight."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put every document into one of eight equal shards, with its place in the shard."""
    return shard_documents(docs, [1.0] * 8)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mix", mix),
    ("shard", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each writes a table that the next one reads."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage_of in STAGES:
        docs = stage(stage_of(spark, docs, folder), name)
    return docs
