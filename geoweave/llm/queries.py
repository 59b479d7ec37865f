"""The operators over a folder of tables, as functions of (spark, tables_dir).

``documents`` holds doc_id, text, lang and source; ``labels`` holds doc_id, quality and
toxic; ``benchmark`` holds item_id and text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import (
    decontamination,
    fingerprint_groups as fingerprints,
    language_id,
    language_model,
    line_dedup,
    mixing,
    near_duplicates,
    quality_rules,
    span_dedup,
    token_files,
    toxicity,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The vocabulary file for token output, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is to a model of the corpus, beside its score by word counts alone."""
    return language_model.scored_documents(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix with set source shares takes of every document."""
    return mixing.mixed_documents(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is to be toxic."""
    return toxicity.scored_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicate texts that every document belongs to, and its links there."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in newly written token files."""
    return token_files.encoded_documents(_table(spark, tables_dir, "documents"), tokenizer_path())


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and of which items."""
    hits = decontamination.benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return hits.withColumn("items_sha256", F.sha2(F.array_join("item_ids", ","), 256)).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document loses to earlier documents, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes every document loses to earlier documents, and a digest of what stays."""
    kept = span_dedup.remove_repeated_spans(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    judged = quality_rules.judged_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document and its share of the text."""
    found = language_id.identified_documents(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, and the group of documents it reaches over small differences."""
    return fingerprints.fingerprint_groups(_table(spark, tables_dir, "documents"))
