"""From raw documents to training input: five stages, each over all that the one before it kept.

Every stage takes (spark, docs, location) and returns a DataFrame; ``run`` writes each result to
the shared folder before the next stage reads it, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.benchmark_overlap import contained_items
from crease.llm.language import language, learn_languages
from crease.llm.near_copies import near_copy_groups
from crease.llm.personal_data import without_personal_data
from crease.llm.pieces import encoded
from crease.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents in none of the labelled languages, and those without letters or text."""
    return docs.where(language(F.col("text"), learn_languages(docs))["accepted"])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near copies.

    Rows that share a doc_id are one document and stay or go together; rows without one stay.
    """
    kept = near_copy_groups(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(kept.hint("shuffle_hash"), "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that contain a test item of the benchmark table."""
    benchmark = spark.read.parquet(f"{location}/benchmark.parquet")
    # Keyed by text, as rows may share a doc_id or have none.
    digest = F.sha2("text", 256)
    found = contained_items(docs.select("text", digest.alias("digest")), benchmark, key="digest").select("digest").distinct()
    return docs.join(found, digest == found["digest"], "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace personal data in the texts by its kind in brackets; n_chars follows the new text."""
    masked = docs.withColumn("text", without_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Piece ids of each document: the training input."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return docs.select("doc_id", encoded(F.col("text"), path).alias("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark", drop_benchmark_copies),
    ("personal data", mask_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Piece ids of every document that all stages keep."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "_"))
    return docs
