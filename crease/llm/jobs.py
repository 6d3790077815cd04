"""One ready-made job per operator over a folder of corpus tables.

``location`` holds ``documents``, ``pages``, ``embeddings`` and ``benchmark`` as ``<name>.parquet``;
``tokenizers`` is the folder of the tokenizer files, by default the one that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.benchmark_overlap import contained_items
from crease.llm.language import language, learn_languages
from crease.llm.lexical_search import ranked_search
from crease.llm.main_text import main_text
from crease.llm.near_copies import near_copy_groups
from crease.llm.nearest import nearest
from crease.llm.personal_data import BASE_KINDS, personal_data
from crease.llm.phrases import collocations
from crease.llm.pieces import encoded_and_decoded
from crease.llm.repeated_passages import without_repeats
from crease.llm.secret_scan import BASE_KINDS as SECRET_KINDS
from crease.llm.secret_scan import learn_secrets, secrets
from crease.llm.storage import stored
from crease.llm.token_counts import token_counts
from crease.llm.token_files import read_token_files, write_token_files
from crease.sources.sinks import run_folder, shared_folder

CONTEXT_TOKENS = 2048
"""Documents with more tokens than this do not fit one training sequence."""


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _digested(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    base = F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(F.filter("found", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(_span_list(base), 256).alias("base_sha256"),
        _span_list(F.col("found")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in every document: counts per main kind, a digest of those spans as
    ``kind:start:end``, and the list of all spans."""
    found = _table(spark, location, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    return _digested(found, BASE_KINDS)


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Secrets in every document: counts per known form, a digest of those spans as ``kind:start:end``,
    and the list of all spans. The model that finds the others learns from the same documents."""
    docs = _table(spark, location, "documents")
    return _digested(docs.select("doc_id", secrets(F.col("text"), learn_secrets(docs)).alias("found")), SECRET_KINDS)


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every web page and its length."""
    texts = _table(spark, location, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))


def document_token_counts(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence. Counts
    are kept in the shared folder for later runs."""
    counts = token_counts(
        _table(spark, location, "documents"), _tokenizer(tokenizers, "word_bpe_49k.json"),
        f"{shared_folder(spark)}/token_counts",
    )
    return counts.select("*", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document, by a model that never sees the held-out quarter: those whose
    key has a CRC-32 that leaves 2 divided by 4, and those without a key."""
    docs = _table(spark, location, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))
    model = learn_languages(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """Words of every document, how many go with passages of 20 words that started earlier, and a
    digest of the rest."""
    kept = without_repeats(_table(spark, location, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_pieces(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of every document and the text decoded from them."""
    path = _tokenizer(tokenizers, "piece_bpe_32k.model")
    found = _table(spark, location, "documents").select("doc_id", encoded_and_decoded(F.col("text"), path).alias("found"))
    return found.select("doc_id", F.size("found.ids").cast("long").alias("n_pieces"), "found.ids", "found.text")


def document_token_ids(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """The corpus written as token files and read back: where each document starts, its tokens
    with the end id, and their checksum."""
    folder = run_folder(spark, "token_files")
    written = write_token_files(
        _table(spark, location, "documents"), _tokenizer(tokenizers, "byte_bpe_50k.json"), folder
    )
    files = stored(written, "token_file_index")
    return read_token_files(files, folder).select(
        F.col("key").alias("doc_id"), F.col("before").alias("start"), "n_tokens", "ids_crc32"
    )


def nearest_embeddings(spark: SparkSession, location: str, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of every ``every``-th vector."""
    vectors = _table(spark, location, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0), k)


def benchmark_items_in_documents(spark: SparkSession, location: str) -> DataFrame:
    """(document, test item) pairs where the document contains the item, and how much of it."""
    return contained_items(_table(spark, location, "documents"), _table(spark, location, "benchmark"))


def near_copy_components(spark: SparkSession, location: str) -> DataFrame:
    """The group of near copies of every document, by 3-word shingles at 85 % similarity; each
    group keeps its smallest key."""
    groups = near_copy_groups(_table(spark, location, "documents"), width=3, percent=85)
    return groups.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(_table(spark, location, "documents"))


def documents_for_items(spark: SparkSession, location: str) -> DataFrame:
    """The documents that match each test item best by their words."""
    return ranked_search(_table(spark, location, "documents"), _table(spark, location, "benchmark"))
