"""The corpus operators applied to the tables in a folder of Parquet files.

Each function takes (spark, folder) and runs one operator with its production
parameters over its whole table.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm import (embedding_links, language_id, license_scan, mixing, packing, quality_model, resampling,
                          search, secret_scan, sharding, similarity_join, toxicity, whitening)
from starlane.sources.tables import read_table


def pack_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, with a checksum of their ids, and their places in training sequences of at most 1024 tokens."""
    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        tokens, lengths = ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
        ends = np.cumsum(lengths)
        return pa.array([zlib.crc32(tokens[start:end]) for start, end in zip(ends - lengths, ends)], pa.int64())

    packed = packing.pack_documents(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", checksum("ids").alias("ids_crc32"), "sequence_id", "offset")


def similar_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    return similarity_join.similar_components(read_table(spark, folder, "documents"))


def secret_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other secrets in every document."""
    return secret_scan.secret_report(read_table(spark, folder, "documents"))


def mix_sources_query(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document goes into a mix in which sources weigh 1, 2, 3 in turn."""
    return mixing.mix_counts(read_table(spark, folder, "documents"))


def shard_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 16 shards, and its shard if a 17th were added."""
    return sharding.shard_documents(read_table(spark, folder, "documents"))


def identify_languages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from labelled documents that are not held out."""
    return language_id.identify_languages(read_table(spark, folder, "documents"))


def license_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def embedding_links_query(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return embedding_links.link_embeddings(read_table(spark, folder, "embeddings"))


def text_quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity under a model of trusted text, and whether its language's limit keeps it."""
    return quality_model.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def search_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all documents for every document whose id is divisible by 50."""
    documents = read_table(spark, folder, "documents")
    queries = documents.where(F.col("doc_id") % 50 == 0).select(F.col("doc_id").alias("query_id"), "text")
    return search.search_documents(documents, queries)


def whiten_embeddings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four directions in which embeddings vary most, whitened."""
    return whitening.whiten_vectors(read_table(spark, folder, "embeddings"))


def resample_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark texts."""
    return resampling.resample_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
