"""Find benchmark items inside documents by MinHash containment, then verify them exactly.

A short item inside a long document has almost no resemblance to it, so resemblance-based
banding would miss it. Here each item keeps the lowest hashes of its word shingles, as many
as its size partition needs: a document that holds at least ``threshold`` of the item's
shingles lacks too few of them to lack all of these. Documents offer only shingles whose
hash lies under the highest kept one. Every candidate pair is then checked on all shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
# Sketch rows up to which the sketches are broadcast (at most 16 bytes each); more are shuffled.
BROADCAST_ROWS = 1_000_000


def _with(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is then computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def word_shingles(text: Column) -> Column:
    """Distinct hashes of the text's five-word shingles, lower-cased; fewer words make one shingle."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    starts = lambda h: F.sequence(F.lit(1), F.greatest(F.size(h) - (SHINGLE_WORDS - 1), F.lit(1)))
    several = lambda h: F.transform(starts(h), lambda i: F.xxhash64(F.slice(h, i, F.lit(SHINGLE_WORDS))))
    return _with(F.transform(words, lambda w: F.xxhash64(w)),
                 lambda h: F.when(F.size(h) > 0, F.array_distinct(several(h))).otherwise(F.array().cast("array<bigint>")))


def item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """``_item, _size_class, _hash``: the lowest shingle hashes of each item.

    Items are partitioned by size in powers of two; the largest size of a partition sets how
    many hashes its items keep.
    """
    size_class = F.ceil(F.log2(F.size("_shingles")))
    kept = F.floor((1 - F.lit(threshold)) * F.pow(F.lit(2), F.col("_size_class")) + 1e-9).cast("int") + 1
    return (items.filter(F.size("_shingles") > 0).withColumn("_size_class", size_class)
            .select("_item", "_size_class", F.explode(F.slice(F.array_sort("_shingles"), F.lit(1), kept)).alias("_hash")))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs ``id_col, item_col, containment`` where a document holds a benchmark item.

    Containment is the share of the item's distinct shingles found in the document, at least
    ``threshold``. Texts without words, and rows whose id is null, match nothing; of rows that
    repeat an id, the one holding most of the item counts.
    """
    items = benchmark.select(F.col(item_col).alias("_item"), word_shingles(F.col(item_text_col)).alias("_shingles")).dropna()
    sketches = item_sketches(items, threshold).cache()
    rows, ceiling = sketches.agg(F.count(F.lit(1)), F.max("_hash")).first()
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text")).dropna()
    probes = texts.select("_doc", F.explode(F.filter(word_shingles(F.col("_text")), lambda h: h <= F.lit(ceiling))).alias("_hash"))
    if rows <= BROADCAST_ROWS:
        sketches = F.broadcast(sketches)
    candidates = probes.join(sketches, "_hash").select("_doc", "_item").distinct()
    found = candidates.join(texts, "_doc").join(items, "_item")
    held = F.size(F.array_intersect(word_shingles(F.col("_text")), F.col("_shingles")))
    return (found.withColumn("_share", held / F.size("_shingles")).filter(F.col("_share") >= threshold)
            .groupBy(F.col("_doc").alias(id_col), F.col("_item").alias(item_col)).agg(F.max("_share").alias("containment")))
