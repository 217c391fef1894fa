"""The text operators applied to whole tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import (
    contamination,
    fingerprints,
    language,
    packing,
    pages,
    periods,
    pseudonyms,
    quality,
    search,
    sharding,
    token_counts,
    vectors,
)

SHARD_BYTES = 16 << 20
MODEL_TOKENS = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    texts = pages.extract_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, at most 16 MB of text each."""
    return sharding.assign_shards(_table(spark, folder, "documents"), SHARD_BYTES)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = fingerprints.near_duplicates(_table(spark, folder, "documents"))
    mark = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", mark.alias("fingerprint"), "component_id")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item it comes from."""
    return contamination.overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.pack(_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by linked pseudonyms.

    The environment variable PSEUDONYM_SECRET has to hold the secret: whoever knows it
    can turn pseudonyms back."""
    return pseudonyms.pseudonymize(_table(spark, folder, "documents"), os.environ["PSEUDONYM_SECRET"])


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-likelihood under a language model of the corpus."""
    return language.log_likelihood(_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether they exceed a model's window."""
    counted = token_counts.prefix_counts(_table(spark, folder, "documents"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > MODEL_TOKENS).alias("over_limit"))


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """Per document: its number of periodic runs, the one with most repeats, and
    digests of all runs and of the text without the repeats."""
    found = periods.periodic_runs(docs)
    # Runs come in order, so the first of equal exponents stays.
    best = F.expr(
        "aggregate(runs, element_at(runs, 1), (b, r) -> if(r.length * b.period > b.length * r.period, r, b))"
    )
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.when(F.size("runs") > 0, best).alias("best"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("kept_text", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
