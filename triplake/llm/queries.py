"""Each job over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from triplake.llm import (
    decontamination,
    embedding_dedup,
    importance_resampling,
    language_id,
    line_dedup,
    minhash_dedup,
    packing,
    quality_rules,
    secret_scan,
    token_counts,
    toxicity,
    warc,
)
from triplake.session import prepare


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word runs."""
    found = minhash_dedup.near_duplicates(_table(spark, data_dir, "documents"), percent=85)
    return found.drop("content")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document."""
    return decontamination.contamination(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return packing.pack_documents(
        _table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length of each document in tokens."""
    return token_counts.token_counts(
        _table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back."""
    return warc.archive_pages(_table(spark, data_dir, "pages"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document."""
    return secret_scan.secret_digest(_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier line repeats."""
    found = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "text", "n_removed")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document."""
    return language_id.languages(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document."""
    return toxicity.toxicity(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they resemble the benchmark."""
    ranked = importance_resampling.resample(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth keeping, with the counts behind it."""
    return quality_rules.judge(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
