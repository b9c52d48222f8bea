"""Named batch queries over a folder of the service's tables.

Each function takes a ``SparkSession`` and the folder holding the tables and returns a
lazy DataFrame; nothing is collected. Tables used:

* ``stored_profiles`` - the profile store before the topic was read;
* ``profile_rows`` - the profile CSV export, every cell as text;
* ``profile_messages`` - the profile topic as a stream source gives it;
* ``match_requests`` - opportunity requests as received (JSON bodies);
* ``upload_fields`` / ``upload_files`` - uploads: form fields and the posting file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.hashing import with_feature_slots
from ..operators import extraction, profiles as prof, requests as req, results, similarity, tokens
from ..operators.ranking import nearest_by_descending_floors
from ..session import checkpoint_root, run_folder
from ..sources.documents import extract_text
from ..sources.tables import read_table
from . import matching
from .publish import publish_changes


# ---------------------------------------------------------------- shared inputs

def stored(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stored_profiles")


def typed_rows(spark: SparkSession, base: str) -> DataFrame:
    return prof.type_profile_rows(read_table(spark, base, "profile_rows"))


def cleaned_messages(spark: SparkSession, base: str) -> DataFrame:
    return prof.clean_messages(prof.decode_messages(read_table(spark, base, "profile_messages")))


def validated_requests(spark: SparkSession, base: str) -> DataFrame:
    return matching.prepare_json_requests(read_table(spark, base, "match_requests"))


def valid_requests(spark: SparkSession, base: str) -> DataFrame:
    return req.valid_requests(validated_requests(spark, base))


def upload_texts(spark: SparkSession, base: str) -> DataFrame:
    files = read_table(spark, base, "upload_files")
    return extract_text(files).select("upload_id", "path", "format", "status", "text")


# ---------------------------------------------------------------- profile rows and publishing

def typed_profile_rows(spark: SparkSession, base: str) -> DataFrame:
    """Raw CSV rows typed; rows without a usable id dropped."""
    return typed_rows(spark, base)


def profile_row_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Raw CSV rows dropped or losing a value while typing, with every reason."""
    return prof.profile_row_quarantine(read_table(spark, base, "profile_rows"))


def profiles_after_cursor(spark: SparkSession, base: str, cursor: int = 0) -> DataFrame:
    """Typed rows above the publish cursor with their position in id order."""
    checkpoint_root(spark)
    return prof.profiles_after_cursor(typed_rows(spark, base), cursor)


def publish_batches(spark: SparkSession, base: str, cursor: int = 0) -> DataFrame:
    """Batches of 500 rows to publish in id order, with size and id range."""
    return prof.publish_batches(prof.rows_after(typed_rows(spark, base), cursor))


def publish_high_water_mark(spark: SparkSession, base: str, previous: int = 0) -> DataFrame:
    """The next publish cursor and the number of rows published."""
    return prof.high_water_mark(typed_rows(spark, base), previous)


def encode_profile_messages(spark: SparkSession, base: str, cursor: int = 0) -> DataFrame:
    """Topic messages for the rows above the cursor."""
    return prof.encode_messages(prof.rows_after(typed_rows(spark, base), cursor))


# ---------------------------------------------------------------- topic and store

def decode_profile_messages(spark: SparkSession, base: str) -> DataFrame:
    """Topic messages decoded into the 14 profile fields."""
    return prof.decode_messages(read_table(spark, base, "profile_messages"))


def message_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Topic messages that decoding drops, with the reason."""
    return prof.message_quarantine(read_table(spark, base, "profile_messages"))


def clean_profile_messages(spark: SparkSession, base: str) -> DataFrame:
    """Decoded messages ready for the store."""
    return cleaned_messages(spark, base)


def upsert_profile_changes(spark: SparkSession, base: str) -> DataFrame:
    """Stored profiles with every topic message applied."""
    return prof.upsert_profiles(stored(spark, base), cleaned_messages(spark, base))


def stale_message_overwrites(spark: SparkSession, base: str) -> DataFrame:
    """Messages that replaced a profile version with a later updated_at."""
    return prof.stale_overwrites(stored(spark, base), cleaned_messages(spark, base))


def load_profiles_from_csv(spark: SparkSession, base: str, cursor: int = 0) -> DataFrame:
    """The store after loading the CSV rows above the cursor directly, without the topic."""
    rows = prof.rows_after(typed_rows(spark, base), cursor)
    changes = rows.select(*[F.col(c) for c in rows.columns if c not in config.PERSONAL_COLUMNS and c != "id"],
                          F.col("id").alias("_id"), F.lit(0).cast("long").alias("offset"),
                          F.lit(0).alias("partition"))
    return prof.upsert_profiles(stored(spark, base), changes)


# ---------------------------------------------------------------- profiles for matching

def serving_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Stored profiles as the matcher reads them."""
    return prof.serving_profiles(stored(spark, base))


def profile_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Each stored profile's token set."""
    return tokens.profile_tokens(stored(spark, base))


def profiles_without_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Stored profiles that can never match."""
    s = stored(spark, base)
    return prof.profiles_without_tokens(s, tokens.profile_tokens(s))


def minhash_signatures(spark: SparkSession, base: str) -> DataFrame:
    """10-value min-hash signature of each profile's token set."""
    return similarity.minhash_signatures(tokens.profile_tokens(stored(spark, base)))


def hashed_token_features(spark: SparkSession, base: str) -> DataFrame:
    """Feature slots (of 262,144) of each profile's tokens."""
    toks = tokens.profile_tokens(stored(spark, base)).filter(F.size("tokens") > 0)
    return with_feature_slots(toks).select("_id", "slots")


# ---------------------------------------------------------------- requests

def parse_json_requests(spark: SparkSession, base: str) -> DataFrame:
    """Received bodies decoded into typed requests."""
    return req.parse_json_requests(read_table(spark, base, "match_requests"))


def normalize_requests(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed requests with stripped items and major."""
    parsed = req.parse_json_requests(read_table(spark, base, "match_requests"))
    return req.normalize_requests(parsed.filter(~F.col("malformed"))).select("request_id", *matching.REQUEST_FIELDS)


def validate_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every received request with its reject reason (null when valid)."""
    return validated_requests(spark, base).select("request_id", "reject_reason")


def request_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Each valid request's token list."""
    return tokens.request_tokens(valid_requests(spark, base))


# ---------------------------------------------------------------- pairs and matches

def pair_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every valid request against every profile sharing a token."""
    return similarity.pair_scores(tokens.profile_tokens(stored(spark, base)),
                                  tokens.request_tokens(valid_requests(spark, base))).drop("union_size")


def similarity_join(spark: SparkSession, base: str) -> DataFrame:
    """Pairs whose similarity reaches the request's own floor, or 0.70."""
    valid = valid_requests(spark, base)
    reqs = tokens.request_tokens(valid).join(
        valid.select("request_id", F.coalesce("min_similarity", F.lit(config.DEFAULT_MIN_SIMILARITY)).alias("threshold")),
        "request_id")
    pairs = similarity.similarity_join(tokens.profile_tokens(stored(spark, base)), reqs)
    return pairs.select("request_id", "_id", "similarity")


def nearest_candidates(spark: SparkSession, base: str, k: int = config.CANDIDATES_K) -> DataFrame:
    """Each valid request's k most similar token-sharing profiles, before any filter.

    Found floor by floor: first the pairs reaching 0.5, then, for requests with fewer than k
    of those, the pairs reaching 0.25, then every token-sharing pair. Requests with k close
    profiles (the common case on large tables) never enumerate their distant ones.
    """
    checkpoint_root(spark)
    profiles = tokens.profile_tokens(stored(spark, base))
    requests = tokens.request_tokens(valid_requests(spark, base))

    def pairs_at(reqs: DataFrame, floor: float) -> DataFrame:
        near = matching.nearest_profiles(profiles, reqs.withColumn("threshold", F.lit(floor)), key="request_id", k=k)
        return near.select("request_id", "_id", "similarity")

    found = nearest_by_descending_floors(pairs_at, requests, k=k)
    return found.select("request_id", "_id", F.col("rank").cast("int"), "similarity")


def match_top10(spark: SparkSession, base: str) -> DataFrame:
    """The ten best-fitting profiles for every valid request."""
    return matching.match(stored(spark, base), valid_requests(spark, base))


def match_small_k(spark: SparkSession, base: str) -> DataFrame:
    """The ranking with a candidate cut of 4."""
    return matching.match(stored(spark, base), valid_requests(spark, base), k=4)


def match_low_threshold(spark: SparkSession, base: str) -> DataFrame:
    """The ranking with a default similarity floor of 0.3."""
    return matching.match(stored(spark, base), valid_requests(spark, base), default_floor=0.3)


def match_minhash(spark: SparkSession, base: str) -> DataFrame:
    """The ranking with min-hash candidates only."""
    return matching.match(stored(spark, base), valid_requests(spark, base), method=matching.MINHASH)


def match_current_profiles(spark: SparkSession, base: str) -> DataFrame:
    """The ranking against the store with every topic message applied."""
    current = prof.upsert_profiles(stored(spark, base), cleaned_messages(spark, base))
    return matching.match(current, valid_requests(spark, base))


def match_cut_losses(spark: SparkSession, base: str) -> DataFrame:
    """Per valid request: pairs over its floor, and eligible profiles kept or lost by the 500 cut."""
    return matching.cut_losses(stored(spark, base), valid_requests(spark, base))


def match_responses(spark: SparkSession, base: str) -> DataFrame:
    """Results shaped as the service returns them."""
    return results.responses(match_top10(spark, base))


def response_json(spark: SparkSession, base: str) -> DataFrame:
    """One JSON array of results per valid request."""
    valid = valid_requests(spark, base)
    shaped = results.responses(matching.match(stored(spark, base), valid))
    return results.response_json(valid, shaped)


def match_counts(spark: SparkSession, base: str) -> DataFrame:
    """Results per received request, with its reject reason."""
    validated = validated_requests(spark, base)
    found = matching.match(stored(spark, base), req.valid_requests(validated))
    return results.match_counts(validated, found)


def ranked_matches_percent(spark: SparkSession, base: str) -> DataFrame:
    """Each result's place and similarity percentage."""
    found = matching.match(stored(spark, base), valid_requests(spark, base), internal=True)
    return results.ranked_percent(found)


def match_json_requests(spark: SparkSession, base: str) -> DataFrame:
    """The JSON route as a batch job: a status and a response per received request."""
    return matching.answer_requests(stored(spark, base), read_table(spark, base, "match_requests"))


# ---------------------------------------------------------------- uploads

def extract_upload_text(spark: SparkSession, base: str) -> DataFrame:
    """Text and status of every uploaded file."""
    return upload_texts(spark, base)


def form_requests(spark: SparkSession, base: str) -> DataFrame:
    """One typed request per upload from its form fields."""
    return req.form_requests(read_table(spark, base, "upload_fields"))


def infer_requests_from_text(spark: SparkSession, base: str) -> DataFrame:
    """The request a posting's text describes."""
    return extraction.infer_requests(upload_texts(spark, base))


def section_bullets(spark: SparkSession, base: str, header: str = "Skills") -> DataFrame:
    """Bulleted items under a section header in every posting text."""
    return extraction.section_bullets(upload_texts(spark, base), header)


def resolve_upload_requests(spark: SparkSession, base: str) -> DataFrame:
    """Each upload's request: the form's or the document's."""
    resolved = matching.resolve_uploads(read_table(spark, base, "upload_fields"), upload_texts(spark, base))
    return resolved.drop("file_status")


def upload_rejections(spark: SparkSession, base: str) -> DataFrame:
    """Uploads that cannot be matched, with reason and file status."""
    verdicts = matching.upload_verdicts(read_table(spark, base, "upload_fields"), upload_texts(spark, base))
    return (verdicts.filter(F.col("reject_reason").isNotNull())
            .select("upload_id", F.col("reject_reason").alias("reason"), F.col("file_status").alias("status")))


def match_uploads(spark: SparkSession, base: str) -> DataFrame:
    """The upload route as a batch job: a status and a response per upload."""
    return matching.answer_uploads(stored(spark, base), read_table(spark, base, "upload_fields"),
                                   upload_texts(spark, base))
