"""The operators applied to the tables of one folder: ``documents``, ``labels``, ``benchmark``, ``embeddings``.

Each query takes ``(spark, folder)`` and reads whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (centroids, decontamination, exact_dedup, jaccard_join, mixing, personal_data, piece_encoding, quality,
               repeated_passages, secret_scan, token_shards, toxicity)

VOCABULARY = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def exact_duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it they hold."""
    return decontamination.benchmark_leaks(read_table(spark, base_dir, "documents"),
                                           read_table(spark, base_dir, "benchmark"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mixture by source weights takes."""
    docs = read_table(spark, base_dir, "documents")
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(mixing.WORD))
    drawn = mixing.draw_mixture(docs.select("doc_id", "source", words.alias("size")), size_col="size")
    return drawn.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"),
                        (F.col("mix_size") * F.size("mix_shards")).alias("taken"), F.col("mix_shards").alias("shards"))


def token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the token shards written from all texts.

    The vocabulary file is read from the folder named by the environment variable TOKENIZER_DIR.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_shards.encoded_documents(read_table(spark, base_dir, "documents"), vocabulary)


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials found in each document."""
    return secret_scan.scan_secrets(read_table(spark, base_dir, "documents"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return personal_data.scan_personal_data(read_table(spark, base_dir, "documents"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_groups(read_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    return quality.score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.score_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def text_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the passages that stand elsewhere too."""
    return repeated_passages.remove_repeated(read_table(spark, base_dir, "documents"))


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and the digest of the text they decode to.

    The model file is read from the folder named by the environment variable TOKENIZER_DIR.
    """
    model = piece_encoding.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    encoded = piece_encoding.encode_pieces(read_table(spark, base_dir, "documents"), model)
    text = piece_encoding.decoded_text(encoded, model)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(text, 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest of 16 centroids of each embedding."""
    return centroids.cluster_vectors(read_table(spark, base_dir, "embeddings"))
