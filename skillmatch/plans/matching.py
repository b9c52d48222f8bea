"""The matching service as batch jobs over tables of requests.

``match`` ranks the best profiles for every valid request:

1. profiles: one pass computing tokens, ``gpa_d`` and hours (nothing else is carried
   through the joins);
2. requests: identical requests (client retries) are matched once, under the smallest
   id of their group, then fanned back out to every id;
3. candidates: pairs reaching the request's similarity floor, by an exact prefix-filter
   join (default), additionally required to share a min-hash value (``minhash``; the
   same answer as joining on min-hash values first, ``minhash_join``, at a fraction of
   the pairs), or from all token-sharing pairs (``all_pairs``);
   profiles with equal tokens are one candidate until the cut (``nearest_profiles``);
4. the cut to ``k`` candidates, the eligibility filters and the cut to ``top_n``;
5. names and lists joined back for the few rows that remain.

Moving the similarity floor before the cut to ``k`` does not change the result: the cut
orders by similarity, so every pair under the floor ranks after every pair above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.hashing import minhash_signature, signatures_agree
from ..operators import ranking, requests as req, results, similarity, tokens
from ..operators.extraction import infer_requests
from ..operators.profiles import gpa_value, serving_profiles
from ..schemas import REQUEST_FIELDS
from ..session import written

EXACT = "prefix"
MINHASH = "minhash"
MINHASH_JOIN = "minhash_join"
ALL_PAIRS = "all_pairs"

MATCH_OUTPUT = ("rank", "id", "full_name", "email", "major", "gpa_d", "skills_arr", "courses_arr",
                "training", "studying_hours", "similarity", "match_ratio", "final_score")


def profile_features(stored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``_id``, ``tokens``, ``gpa_d`` and ``studying_hours`` of every stored profile, in one pass.

    ``keep`` columns are passed through.
    """
    toks = tokens.token_list(F.col("skills"), F.col("courses"), F.col("major"), F.col("training"))
    return stored.select(
        F.col("_id").cast("long").alias("_id"),
        F.array_sort(F.array_distinct(toks)).alias("tokens"),
        gpa_value(F.col("gpa")).alias("gpa_d"),
        F.col("studying_hours"),
        *keep,
    )


def prepare_json_requests(received: DataFrame) -> DataFrame:
    """Parsed, normalised and validated requests with ``reject_reason``."""
    return req.validate_requests(req.normalize_requests(req.parse_json_requests(received)))


def request_content(default_floor: float = config.DEFAULT_MIN_SIMILARITY) -> Column:
    """All of a valid request that its matches depend on: tokens, ``threshold`` and limits."""
    threshold = F.coalesce(F.col("min_similarity"), F.lit(default_floor))
    return F.struct(
        tokens.token_list(F.col("skills"), F.col("courses"), F.col("major"), F.col("training")).alias("tokens"),
        threshold.alias("threshold"), F.col("min_gpa"), F.col("min_studying_hours"))


def request_groups(valid: DataFrame, key: str, default_floor: float) -> tuple[DataFrame, DataFrame]:
    """Distinct request contents with a representative key, and the key-to-representative map."""
    # Read twice, and requests are costly to parse.
    keyed = written(valid.select(key, request_content(default_floor).alias("_content")), "request-contents")
    groups = keyed.groupBy("_content").agg(F.min(key).alias("_rep"))
    members = keyed.join(groups, "_content").select(key, "_rep")
    distinct = groups.select(F.col("_rep"), "_content.*")
    return distinct, members


def nearest_profiles(profiles: DataFrame, requests: DataFrame, key: str, method: str = EXACT,
                     k: int | None = config.CANDIDATES_K) -> DataFrame:
    """The first ``k`` pairs of each request by similarity, then ``_id``, with the columns of both and the scores.

    ``profiles`` and ``requests`` have ``tokens``; requests also have a ``threshold``. Profiles with equal tokens
    are scored once, under their smallest id, and so are requests. A request's first ``k`` profiles are in its first
    ``k`` sets, since each set before another one has a profile that comes first. Of a set, only its ``k`` smallest
    ids can count, and no set counts that is less similar than ``k`` profiles.
    """
    by_set = Window.partitionBy("tokens").orderBy("_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = profiles.withColumns({"_set": F.first("_id").over(by_set), "_place": F.row_number().over(by_set)})
    held = held if k is None else held.filter(F.col("_place") <= k)
    held = held.withColumn("_held", F.count(F.lit(1)).over(Window.partitionBy("tokens")))
    # Read twice. Only a set's first profile needs to show the tokens.
    held = written(held.withColumn("tokens", F.when(F.col("_place") == 1, F.col("tokens"))), "profiles-by-tokens")
    sets = held.filter("_place = 1").select("_id", "tokens", "_held")
    requests = requests.withColumn("tokens", F.array_sort("tokens"))
    lists = requests.groupBy("tokens").agg(F.min(key).alias("_list"), F.min("threshold").alias("threshold"))
    named = requests.join(lists.select("tokens", "_list"), "tokens").drop("tokens")
    if method in (EXACT, MINHASH):
        # Min-hash candidates that reach the floor are found exactly, then kept if their signatures agree somewhere.
        signed = method == MINHASH
        if signed:
            sets = sets.withColumn("_p_sig", minhash_signature(F.col("tokens")))
            lists = lists.withColumn("_q_sig", minhash_signature(F.array_distinct("tokens")))
        pairs = similarity.similarity_join(sets, lists, key="_list", profile_columns=("_held", *["_p_sig"] * signed),
                                           request_columns=("_q_sig",) * signed, k=k, weight="_held",
                                           condition=signatures_agree(F.col("_p_sig"), F.col("_q_sig")) if signed else None)
        pairs = pairs.drop("_p_sig", "_q_sig")
    elif method == MINHASH_JOIN:
        pairs = similarity.minhash_pairs(sets, lists, key="_list", profile_columns=("_held",))
    elif method == ALL_PAIRS:
        pairs = similarity.pair_scores(sets, lists, key="_list").join(sets.select("_id", "_held"), "_id")
    else:
        raise ValueError(f"unknown method {method!r}")
    if k is not None:
        pairs = ranking.top_candidates(pairs, key="_list", k=k, rank_col="_place").drop("_place")
        reached = F.sum("_held").over(Window.partitionBy("_list").orderBy(F.desc("similarity")))
        last = F.max(F.when(F.col("_reached") >= k, F.col("similarity"))).over(Window.partitionBy("_list"))
        pairs = (pairs.withColumn("_reached", reached).withColumn("_last", last)
                 .filter(F.col("_last").isNull() | (F.col("similarity") >= F.col("_last"))).drop("_reached", "_last"))
    near = pairs.drop("_held").withColumnRenamed("_id", "_set").join(held.drop("tokens", "_place", "_held"), "_set").drop("_set")
    near = ranking.top_candidates(near, key="_list", k=k, rank_col="_cand")
    return near.join(named, "_list").drop("_list").filter(F.col("similarity") + F.lit(config.SCORE_EPSILON) >= F.col("threshold"))


def match(stored: DataFrame, valid: DataFrame, key: str = "request_id", method: str = EXACT,
          k: int | None = config.CANDIDATES_K, top_n: int = config.TOP_N,
          min_ratio: float = config.MIN_MATCH_RATIO,
          default_floor: float = config.DEFAULT_MIN_SIMILARITY, internal: bool = False) -> DataFrame:
    """Ranked matches for every valid, normalised request in ``valid``.

    Output: ``key`` and the match columns (rank, id, full_name, email, major, gpa_d,
    skills_arr, courses_arr, training, studying_hours, similarity, match_ratio,
    final_score); with ``internal`` also ``_id``, ``matching_count`` and ``union_size``.
    """
    distinct, members = request_groups(valid, key, default_floor)
    cut = nearest_profiles(profile_features(stored), distinct, key="_rep", method=method, k=k)
    best = ranking.top_matches(ranking.eligible(cut, min_ratio), key="_rep", top_n=top_n)
    best = best.select("_rep", "_id", "rank", "similarity", "match_ratio", "final_score",
                       "matching_count", "union_size")
    serving = serving_profiles(stored)
    shaped = best.join(serving, "_id")
    fanned = members.join(shaped, "_rep").drop("_rep")
    cols = [key, *MATCH_OUTPUT]
    if internal:
        cols += ["_id", "matching_count", "union_size"]
    return fanned.select(*cols)


def requests_reached(profiles: DataFrame, valid: DataFrame, key: str = "request_id",
                     default_floor: float = config.DEFAULT_MIN_SIMILARITY) -> DataFrame:
    """The keys of the valid requests whose similarity floor any of ``profiles`` reaches; ids may repeat."""
    distinct, members = request_groups(valid, key, default_floor)
    rows = profile_features(profiles).select("tokens").distinct().withColumn("_id", F.xxhash64("tokens"))
    pairs = similarity.similarity_join(rows, distinct, key="_rep")
    return members.join(pairs.select("_rep").distinct(), "_rep", "left_semi").select(key)


def cut_losses(stored: DataFrame, valid: DataFrame, key: str = "request_id",
               k: int = config.CANDIDATES_K, min_ratio: float = config.MIN_MATCH_RATIO,
               default_floor: float = config.DEFAULT_MIN_SIMILARITY) -> DataFrame:
    """Per valid request: pairs reaching its floor, and eligible ones kept or lost by the cut.

    ``candidates`` counts pairs at or above the request's similarity floor; ``eligible_kept``
    those within the first ``k`` by similarity that pass the GPA, hours and ratio filters;
    ``eligible_lost`` eligible pairs ranked after ``k``, which the ranking never sees.
    """
    profiles = profile_features(stored)
    distinct, members = request_groups(valid, key, default_floor)
    pairs = similarity.similarity_join(profiles, distinct, key="_rep", threshold="threshold",
                                       profile_columns=("gpa_d", "studying_hours"),
                                       request_columns=("min_gpa", "min_studying_hours"))
    met = ranking.limits_met(min_ratio)
    # Counted where they are found: only the nearest pairs are ranked.
    every = pairs.groupBy("_rep").agg(F.count(F.lit(1)).alias("candidates"), F.count_if(met["gpa"] & met["hours"] & met["ratio"]).alias("_eligible"))
    kept = ranking.eligible(nearest_profiles(profiles, distinct, key="_rep", k=k), min_ratio)
    per_rep = (every.join(kept.groupBy("_rep").agg(F.count(F.lit(1)).alias("eligible_kept")), "_rep", "left")
               .withColumn("eligible_lost", F.col("_eligible") - F.coalesce("eligible_kept", F.lit(0))))
    return (members.join(per_rep, "_rep", "left")
            .select(key, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                           for c in ("candidates", "eligible_kept", "eligible_lost")]))


def answer_requests(stored: DataFrame, received: DataFrame, **options) -> DataFrame:
    """The JSON route as a batch: ``request_id``, ``status`` ('ok' or the reject reason), ``response``."""
    validated = prepare_json_requests(received)
    valid = req.valid_requests(validated)
    shaped = results.responses(match(stored, valid, **options))
    bodies = results.response_json(valid, shaped)
    return (validated.select("request_id", "reject_reason").join(bodies, "request_id", "left")
            .select("request_id", F.coalesce(F.col("reject_reason"), F.lit("ok")).alias("status"),
                    F.when(F.col("reject_reason").isNull(), F.col("response")).alias("response")))


# ---------------------------------------------------------------- uploads

MISSING_FILE = "missing_file"


def resolve_uploads(fields: DataFrame, files_text: DataFrame) -> DataFrame:
    """Each upload's request from its form or its document, with ``source`` and ``file_status``."""
    form = req.form_requests(fields)
    inferred = infer_requests(files_text.select("upload_id", "text"))
    resolved = req.resolve_requests(form, inferred)
    return resolved.join(files_text.select("upload_id", F.col("status").alias("file_status")), "upload_id")


def upload_verdicts(fields: DataFrame, files_text: DataFrame) -> DataFrame:
    """One row per upload in either table: resolved request, ``source``, ``file_status``, ``reject_reason``."""
    resolved = resolve_uploads(fields, files_text)
    ids = fields.select("upload_id").union(files_text.select("upload_id")).distinct()
    joined = ids.join(resolved, "upload_id", "left")
    s, c, m, t, h = (F.col(x) for x in ("skills", "courses", "major", "training", "min_studying_hours"))
    reason = (F.when(F.col("source").isNull(), F.lit(MISSING_FILE))
              .when(~req.has_input(s, c, m, t, h), F.lit(req.NO_INPUT))
              .when(~req.makes_tokens(s, c, m, t), F.lit(req.NO_TOKENS)))
    return joined.withColumn("reject_reason", reason)


def answer_uploads(stored: DataFrame, fields: DataFrame, files_text: DataFrame, **options) -> DataFrame:
    """The upload route as a batch: upload_id, status, source, file_status, response."""
    # Read three times, and documents are costly to read.
    verdicts = written(upload_verdicts(fields, files_text), "upload-requests")
    valid = verdicts.filter(F.col("reject_reason").isNull()).select("upload_id", *REQUEST_FIELDS)
    shaped = results.responses(match(stored, valid, key="upload_id", **options), key="upload_id")
    bodies = results.response_json(valid, shaped, key="upload_id")
    return (verdicts.join(bodies, "upload_id", "left")
            .select("upload_id", F.coalesce(F.col("reject_reason"), F.lit("ok")).alias("status"),
                    "source", "file_status",
                    F.when(F.col("reject_reason").isNull(), F.col("response")).alias("response")))


# ---------------------------------------------------------------- one request

REQUEST_ROW = ("request_id bigint, skills array<string>, courses array<string>, major string, "
               "min_gpa double, min_similarity double, training int, min_studying_hours int")


def requests_from_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A request table from literal requests (dicts with the request fields and ``request_id``)."""
    ordered = [(r.get("request_id"), list(r.get("skills") or []), list(r.get("courses") or []), r.get("major") or "",
                r.get("min_gpa"), r.get("min_similarity"), r.get("training"), r.get("min_studying_hours"))
               for r in rows]
    return spark.createDataFrame(ordered, REQUEST_ROW)


def match_one(spark: SparkSession, stored: DataFrame, skills=(), courses=(), major: str = "",
              training: int | None = None, min_gpa: float | None = None,
              min_studying_hours: int | None = None, min_similarity: float | None = None,
              k: int = config.CANDIDATES_K, top_n: int = config.TOP_N, min_ratio: float = config.MIN_MATCH_RATIO,
              default_floor: float = config.DEFAULT_MIN_SIMILARITY) -> DataFrame:
    """The single-request endpoint: the ranked profiles for one request given as parameters.

    The request is normalised and validated like any other; an invalid one gives no rows.
    One scan of the store scores every profile against the request's tokens as constants, and both
    cuts keep a bounded number of rows in each task, so no profile is shuffled.
    """
    request = requests_from_rows(spark, [dict(request_id=0, skills=skills, courses=courses, major=major,
                                              training=training, min_gpa=min_gpa,
                                              min_studying_hours=min_studying_hours,
                                              min_similarity=min_similarity)])
    valid = req.valid_requests(req.validate_requests(req.normalize_requests(request)))
    asked = valid.select("*", tokens.token_list(*[F.col(c) for c in ("skills", "courses", "major", "training")]).alias("tokens")).first()
    wanted = asked["tokens"] if asked else []
    distinct = sorted(set(wanted))
    floor = asked["min_similarity"] if asked and asked["min_similarity"] is not None else default_floor
    own = tokens.token_list(*[F.col(c) for c in ("skills", "courses", "major", "training")])
    profiles = stored.filter(F.lit(bool(distinct))).withColumn("tokens", F.array_distinct(own))
    shared = F.size(F.array_intersect("tokens", F.array(*map(F.lit, distinct)).cast("array<string>")))
    scored = (profiles.withColumns({"_shared": shared, "_size": F.size("tokens")}).filter("_shared > 0")
              .select("*", *similarity.score_columns(F.col("_shared"), F.col("_size"), F.lit(len(distinct)), F.lit(max(len(wanted), 1)))))
    near = scored.filter(F.col("similarity") + F.lit(config.SCORE_EPSILON) >= floor)
    cut = near.orderBy(F.desc("similarity"), "_id").limit(k)
    limits = {"min_gpa": F.lit(min_gpa).cast("double"), "min_studying_hours": F.lit(min_studying_hours).cast("int"),
              "gpa_d": gpa_value(F.col("gpa"))}
    best = ranking.eligible(cut.withColumns(limits), min_ratio).orderBy(F.desc("final_score"), "_id").limit(top_n)
    # At most top_n rows are left to number.
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("final_score"), "_id")))
    scores = ("rank", "similarity", "match_ratio", "final_score")
    return serving_profiles(ranked, keep=scores).select(*MATCH_OUTPUT)
