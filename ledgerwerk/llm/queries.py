"""One function ``(spark, folder)`` per corpus query, reading the tables of ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerwerk.llm import (
    contamination, exact_dedup, language_model, mixing, near_join, personal_data, pieces, ranked_search, secrets, token_counts, toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels."""
    return toxicity.toxicity_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document."""
    return language_model.document_scores(_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text."""
    return exact_dedup.dedup_report(_table(spark, folder, "documents"), stored=True)


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near duplicates."""
    return near_join.near_report(_table(spark, folder, "documents"), stored=True)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return contamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary."""
    return token_counts.document_token_counts(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def piece_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's pieces and of the text that they decode to."""
    return pieces.piece_digests(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return ranked_search.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    return mixing.mix_report(_table(spark, folder, "documents"))
