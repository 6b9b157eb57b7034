"""The text operators applied to whole tables, as functions of (spark, folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcount.llm import (language_model, mixing, near_duplicates, packing, page_text,
                           personal_data, quality, repeated_passages, token_files, toxicity,
                           vector_duplicates)
from reelcount.session import checkpoint_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(parts: int, part: int) -> Column:
    """Whether a document belongs to one of ``parts`` folds, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 80% or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle=4)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5 : 2 : 1 in turn, takes of each document."""
    return mixing.mixed(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    return toxicity.toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"),
                             _fold(3, 1))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans found by
    pattern, and all spans."""
    found = personal_data.personal_spans(_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.concat("base", "added")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return quality.quality_verdicts(_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 2048 tokens."""
    return packing.packed(_table(spark, folder, "documents"), tokenizer_file())


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every web page."""
    return page_text.main_text(_table(spark, folder, "pages"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    return language_model.scored(_table(spark, folder, "documents"), _fold(5, 1))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 400 bytes found elsewhere too."""
    found = repeated_passages.without_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as files of token ids below the checkpoint folder and read back."""
    out = f"{checkpoint_dir(spark)}/token-ids-{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, folder, "documents"), out, tokenizer_file())
    return token_files.read_token_files(spark, out).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
