"""Top-k ranking of scored pairs per request.

Two cuts, each a ``row_number()`` per request that Spark plans as a window group limit
(a partial top-k before the shuffle and a final one after it):

1. the ``k`` most similar candidates (similarity descending, ``_id`` ascending), before
   any eligibility filter, so an eligible profile in place k+1 is lost;
2. after the GPA, hours, ratio and similarity filters, the ``top_n`` best by blended
   score (``final_score`` descending, ``_id`` ascending).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config


def top_candidates(pairs: DataFrame, key: str = "request_id", k: int | None = config.CANDIDATES_K,
                   rank_col: str = "rank") -> DataFrame:
    """The first ``k`` pairs of each request by similarity, with their place from 1."""
    order = Window.partitionBy(key).orderBy(F.desc("similarity"), F.asc("_id"))
    ranked = pairs.withColumn(rank_col, F.row_number().over(order))
    return ranked if k is None else ranked.filter(F.col(rank_col) <= k)


def limits_met(min_ratio: float = config.MIN_MATCH_RATIO) -> dict[str, Column]:
    """Whether a pair meets the request's GPA and hours minimums and the ratio floor (all inclusive).

    A null limit passes everyone; a null profile value fails a given limit.
    """
    gpa_ok = F.col("min_gpa").isNull() | (F.col("gpa_d") >= F.col("min_gpa"))
    hours_ok = F.col("min_studying_hours").isNull() | (F.col("studying_hours") >= F.col("min_studying_hours"))
    ratio_ok = F.col("match_ratio") + F.lit(config.SCORE_EPSILON) >= F.lit(min_ratio)
    return {"gpa": F.coalesce(gpa_ok, F.lit(False)), "hours": F.coalesce(hours_ok, F.lit(False)), "ratio": ratio_ok}


def eligible(pairs: DataFrame, min_ratio: float = config.MIN_MATCH_RATIO) -> DataFrame:
    """Pairs that meet all of ``limits_met``."""
    met = limits_met(min_ratio)
    return pairs.filter(met["gpa"] & met["hours"] & met["ratio"])


def top_matches(pairs: DataFrame, key: str = "request_id", top_n: int = config.TOP_N) -> DataFrame:
    """The ``top_n`` pairs of each request by blended score, with ``rank`` from 1."""
    order = Window.partitionBy(key).orderBy(F.desc("final_score"), F.asc("_id"))
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_n)


def nearest_by_descending_floors(pairs_at, requests: DataFrame, key: str = "request_id",
                                 k: int = config.CANDIDATES_K, floors: tuple[float, ...] = (0.5, 0.25, 0.0)) -> DataFrame:
    """Each request's exact top ``k`` pairs by similarity, found floor by floor.

    ``pairs_at(requests, floor)`` returns every pair of those requests with similarity at
    least ``floor`` (``floor`` 0 meaning every pair sharing a token). When a request has
    ``k`` pairs at some floor, its top ``k`` are among them, because every pair not found
    is below the floor. Only the other requests go on to the next, lower floor.

    Each level's result (at most ``k`` rows per request) is checkpointed, so a level's
    plan never re-runs the levels before it; the session's checkpoint folder must be set.
    """
    remaining = requests
    found = []
    for i, floor in enumerate(floors):
        ranked = top_candidates(pairs_at(remaining, floor), key=key, k=k)
        if i == len(floors) - 1:
            found.append(ranked)
            break
        ranked = ranked.checkpoint(eager=True)
        full = ranked.filter(F.col("rank") == k).select(key)
        found.append(ranked.join(full, key, "left_semi"))
        remaining = remaining.join(full, key, "left_anti")
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result
