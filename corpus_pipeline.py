"""From raw documents to token files for training, in five stages.

Each stage is a function of (spark, docs, tables_dir) that returns the documents it
keeps; the last returns what the token files hold. ``run`` writes the result of each
stage as Parquet below the session's checkpoint folder and feeds it to the next, so a
stage that fails can start again from its predecessor's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from geoweave.llm.queries import tokenizer_path
from geoweave.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.learn(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near-duplicate texts."""
    found = near_duplicates.near_duplicates(docs)
    return docs.join(found.where("doc_id != class_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark passages to a telling degree."""
    hits = decontamination.benchmark_hits(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(hits.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target mix of sources takes them."""
    return mixing.mixed_rows(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mix; returns the place, length and checksum of every document in them."""
    return token_files.encoded_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
