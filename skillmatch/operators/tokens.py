"""Prefixed tokens of profiles and requests.

A value normalises to its stripped, lower-cased text with ASCII white-space runs turned
into '_'. Tokens are ``skill:<n>``, ``course:<n>``, ``major:<n>`` and ``training:<level>``.
A profile's tokens are a sorted set; a request's are a list in field order that keeps
repeats, because the match ratio counts them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config
from ..functions.text import empty_list, normalize_token


def _items(items: Column, prefix: str) -> Column:
    normalized = F.transform(F.coalesce(items, empty_list()), normalize_token)
    kept = F.filter(normalized, lambda x: x.isNotNull() & (F.length(x) > 0))
    return F.transform(kept, lambda x: F.concat(F.lit(prefix), x))


def _major(major: Column) -> Column:
    n = normalize_token(major)
    return F.when(F.length(n) > 0, F.array(F.concat(F.lit(config.MAJOR_PREFIX), n))).otherwise(empty_list())


def _training(training: Column) -> Column:
    return F.when(training.isNotNull(),
                  F.array(F.concat(F.lit(config.TRAINING_PREFIX), training.cast("string")))).otherwise(empty_list())


def token_list(skills: Column, courses: Column, major: Column, training: Column) -> Column:
    """Tokens in field order: skills, courses, major, training; repeats kept."""
    return F.concat(_items(skills, config.SKILL_PREFIX), _items(courses, config.COURSE_PREFIX),
                    _major(major), _training(training))


def profile_tokens(profiles: DataFrame) -> DataFrame:
    """``_id`` and ``tokens``, the profile's distinct tokens sorted by code point (maybe empty)."""
    tokens = token_list(F.col("skills"), F.col("courses"), F.col("major"), F.col("training"))
    return profiles.select(F.col("_id").cast("long").alias("_id"),
                           F.array_sort(F.array_distinct(tokens)).alias("tokens"))


def request_tokens(requests: DataFrame, id_col: str = "request_id") -> DataFrame:
    """``id_col`` and ``tokens``, the request's token list with repeats, for scoring."""
    tokens = token_list(F.col("skills"), F.col("courses"), F.col("major"), F.col("training"))
    return requests.select(id_col, tokens.alias("tokens"))


# SQL (DuckDB dialect) stating each stored profile's token set, and the profiles without
# any token; used to test the Spark queries.
_NORMALIZED_SQL = (r"regexp_replace(lower(regexp_replace({0}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), "
                   r"'[ \t\n\x0B\f\r]+', '_', 'g')")
_FAMILY_SQL = ("list_transform(list_filter(list_transform(coalesce({col}, []), lambda x: " + _NORMALIZED_SQL.format("x")
               + "), lambda x: x IS NOT NULL AND length(x) > 0), lambda x: '{prefix}' || x)")
_TOKEN_SETS_SQL = (
    "SELECT _id, full_name, email, list_sort(list_distinct(list_concat("
    + _FAMILY_SQL.format(col="skills", prefix=config.SKILL_PREFIX) + ", "
    + _FAMILY_SQL.format(col="courses", prefix=config.COURSE_PREFIX) + ", "
    "CASE WHEN length(" + _NORMALIZED_SQL.format("major") + ") > 0 THEN ['" + config.MAJOR_PREFIX + "' || "
    + _NORMALIZED_SQL.format("major") + "] ELSE [] END, "
    "CASE WHEN training IS NOT NULL THEN ['" + config.TRAINING_PREFIX + "' || CAST(training AS VARCHAR)] ELSE [] END"
    "))) AS tokens FROM stored_profiles"
)
PROFILE_TOKENS_SQL = "SELECT _id, tokens FROM (" + _TOKEN_SETS_SQL + ")"
PROFILES_WITHOUT_TOKENS_SQL = "SELECT _id, full_name, email FROM (" + _TOKEN_SETS_SQL + ") WHERE len(tokens) = 0"
