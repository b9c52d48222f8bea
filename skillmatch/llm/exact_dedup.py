"""Exact duplicate texts, found without ever gathering a group of copies in one task.

Copies are combined three times, each time comparing whole texts beside their digests:
inside every map task, then among the rows of one digest and salt, then among the winners
of the salts. A text with any number of copies reaches the last step as ``SALTS`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 32
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z only; null counts as empty. Of equal
    texts the largest id stays; rows that repeat this id all stay, and null ids stay only where
    a group has no other. Returns ``id_col, keep_id, group_size, kept, text_sha256``.
    """
    texts = docs.select(F.col(id_col).alias("_id"),
                        F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER).alias("_text"))
    texts = texts.withColumn("_digest", F.unhex(F.sha2("_text", 256)))
    # Equal texts inside a task are combined before this shuffle, by Spark's partial aggregation.
    salted = (texts.groupBy("_digest", F.pmod(F.xxhash64("_id"), F.lit(SALTS)).alias("_salt"), "_text")
              .agg(F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_n")))
    groups = salted.groupBy("_digest", "_text").agg(F.max("_keep").alias("_keep"), F.sum("_n").alias("_n"))
    return (texts.select("_id", "_digest").join(groups.select("_digest", "_keep", "_n"), "_digest")
            .select(F.col("_id").alias(id_col), F.col("_keep").alias("keep_id"), F.col("_n").alias("group_size"),
                    F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"),
                    F.lower(F.hex("_digest")).alias("text_sha256")))
