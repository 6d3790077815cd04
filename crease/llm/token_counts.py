"""Token counts through a cache of digests, so that no content is ever encoded twice.

The cache is a Parquet table of (content digest, tokens) per tokenizer version. A run joins its
texts' digests to it, encodes one text for each digest it lacks, and appends those counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.storage import stored
from crease.llm.subwords import count_tokens
from crease.llm.word_hashes import in_chunks

_COUNTS = "digest binary, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file: counts of one version are never used for another."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def content_digest(text: Column) -> Column:
    """SHA-256 of the text with runs of white space as one space, which these tokenizers drop."""
    normal = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return F.unhex(F.sha2(normal, 256))


def stored_counts(spark: SparkSession, cache: str) -> DataFrame:
    """(digest, n_tokens) of the cache folder, one row per digest; empty if there is none yet."""
    try:
        kept = spark.read.schema(_COUNTS).parquet(cache)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _COUNTS)
    return kept.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def add_missing(docs: DataFrame, tokenizer: str, cache: str) -> None:
    """Encode one text of ``docs`` (key, text, digest) for each digest that the cache lacks."""
    missing = stored(
        docs.groupBy("digest")
        .agg(F.min("key").alias("key"))
        .join(stored_counts(docs.sparkSession, cache), "digest", "left_anti"),
        "missing_token_counts",
    )
    if missing.isEmpty():
        return

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in in_chunks(batch["text"]):
                digests = batch["digest"].iloc[first : first + len(texts)]
                yield pd.DataFrame({"digest": digests.to_numpy(), "n_tokens": count_tokens(tokenizer, texts)})

    # The size of the stored list is known, so Spark only moves the texts if it is long.
    chosen = docs.join(missing, ["digest", "key"], "left_semi")
    chosen.select("digest", "text").mapInPandas(encode, _COUNTS).write.mode("append").parquet(cache)


def token_counts(docs: DataFrame, tokenizer: str, cache: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every whole text: ``key``, n_bytes (UTF-8) and n_tokens, one row per input row.

    ``tokenizer`` is the path of a tokenizers file that drops white space, readable on every
    executor. ``cache`` is a shared folder, kept from run to run. Null texts count as empty and
    have no tokens; null keys are kept.
    """
    folder = f"{cache.rstrip('/')}/{tokenizer_version(tokenizer)}"
    digested = docs.select(
        F.col(key).alias("id"),
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        content_digest(F.col(text)).alias("digest"),
    )
    add_missing(digested.drop("id"), tokenizer, folder)
    counts = stored_counts(docs.sparkSession, folder)
    return digested.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "digest").join(
        counts, "digest"
    ).select(F.col("id").alias(key), "n_bytes", "n_tokens")
