"""One entry point per corpus job, each of (spark, folder) over the folder's Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from paymart.llm import decontamination, embeddings, html, language, mixing, neardup, sharding, tokens, toxicity
from paymart.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.mix_report(read_table(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    return sharding.shard_report(read_table(spark, folder, "documents"))


def tokenize_documents(spark: SparkSession, folder: str, vocabulary: str = "word_bpe_49k.json", end_id: int = 2) -> DataFrame:
    """Token-id files and index of all documents, with a vocabulary file of TOKENIZER_DIR."""
    definition = Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text()
    return tokens.token_report(read_table(spark, folder, "documents"), scratch_path(spark, "tokens"), definition, end_id)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    return html.page_texts(read_table(spark, folder, "pages"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return neardup.near_duplicates(read_table(spark, folder, "documents"), shingle=3, percent=85)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.toxicity_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    return language.language_report(read_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return embeddings.near_duplicate_vectors(read_table(spark, folder, "embeddings"))
