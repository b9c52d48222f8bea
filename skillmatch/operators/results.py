"""Shaping ranked matches for the service's callers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import empty_list

RESPONSE_FIELDS = ("id", "full_name", "email", "major", "gpa_d", "skills_arr", "courses_arr",
                   "training", "studying_hours", "similarity")


def responses(matches: DataFrame, key: str = "request_id") -> DataFrame:
    """Result rows as returned: missing text '', missing GPA 0.0, missing lists []; no internal scores."""
    return matches.select(
        key, "rank",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("id", "full_name", "email", "major")],
        F.coalesce(F.col("gpa_d"), F.lit(0.0)).alias("gpa_d"),
        F.coalesce(F.col("skills_arr"), empty_list()).alias("skills_arr"),
        F.coalesce(F.col("courses_arr"), empty_list()).alias("courses_arr"),
        "training", "studying_hours", "similarity",
    )


def response_json(keys: DataFrame, shaped: DataFrame, key: str = "request_id") -> DataFrame:
    """One JSON array per key, best first; ``[]`` when the key has no results.

    Null ints are left out of each object. Each request holds at most ``top_n``
    results, so collecting them per request is bounded.
    """
    item = F.struct(F.col("rank"), F.struct(*[F.col(c) for c in RESPONSE_FIELDS]).alias("obj"))
    grouped = (shaped.groupBy(key).agg(F.array_sort(F.collect_list(item)).alias("_items"))
               .select(key, F.to_json(F.transform("_items", lambda x: x.getField("obj"))).alias("response")))
    return (keys.select(key).join(grouped, key, "left")
            .select(key, F.coalesce(F.col("response"), F.lit("[]")).alias("response")))


def match_counts(validated: DataFrame, matches: DataFrame, key: str = "request_id") -> DataFrame:
    """Results per received request, 0 included, with its reject reason."""
    counts = matches.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (validated.select(key, "reject_reason").join(counts, key, "left")
            .select(key, "reject_reason", F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("matches")))


def ranked_percent(matches: DataFrame, key: str = "request_id") -> DataFrame:
    """Each result's place and its similarity as a percentage with one decimal.

    Rounded half away from zero on the exact fraction: the place value is
    floor((2000 * i + u) / (2 * u)) / 10 for similarity i / u.
    """
    i = F.col("matching_count").cast("long")
    u = F.col("union_size").cast("long")
    tenths = F.floor((F.lit(2000) * i + u) / (F.lit(2) * u))
    return matches.select(key, "id", "rank", (tenths.cast("double") / 10.0).alias("similarity_pct"))
