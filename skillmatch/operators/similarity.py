"""Set-similarity joins between profile token sets and request token lists.

For a profile's token set P and a request's token list Q (repeats allowed):

    i           = |P ∩ set(Q)|
    similarity  = i / |P ∪ set(Q)|
    match_ratio = i / len(Q)
    final_score = 0.7 * similarity + 0.3 * match_ratio

Scores are computed from integer counts, each as one exact division, so equal
fractions give equal doubles and ties are exact.

Tokens are first given ``long`` ids by a distributed dictionary, rarest first, and each set
becomes a sorted id array, so the joins carry small arrays instead of strings. Ways to
find the pairs, all as DataFrame joins:

* ``pair_scores`` - every pair sharing a token: explode both sides and join on the token
  id (hot ids salted); a pair is kept only at its smallest shared id and its shared
  count is the size of the two arrays' intersection, so no aggregation shuffle runs.
* ``similarity_join`` - every pair with similarity at least a per-request threshold,
  exactly, by prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006; Bayardo, Ma and
  Srikant, WWW 2007): tokens are ordered by ascending profile frequency, and two sets
  that reach the threshold must share a token within short prefixes of that order, so
  only rare tokens are joined. Each pair is emitted once, at its first shared prefix
  token, and then verified on the full sets.
* ``minhash_pairs`` - pairs that agree on at least one min-hash value (Broder, 1997),
  the approximate candidate rule, scored exactly.
* ``approx_nearest`` / ``approx_nearest_mllib`` - the nearest profiles to one query by
  min-hash candidates on hashed feature slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions.hashing import (MERSENNE_PRIME, minhash_coefficients, minhash_of_values, minhash_signature,
                                 query_vector)
from ..session import written
from .skew import salted_join


def score_columns(i: Column, p_size: Column, q_size: Column, total: Column) -> list[Column]:
    """union_size, similarity, match_ratio and final_score from the counts of one pair."""
    i, p_size, q_size, total = (c.cast("long") for c in (i, p_size, q_size, total))
    union = p_size + q_size - i
    sw, rw = config.SIMILARITY_WEIGHT_TENTHS, config.RATIO_WEIGHT_TENTHS
    return [
        union.alias("union_size"),
        (i.cast("double") / union.cast("double")).alias("similarity"),
        (i.cast("double") / total.cast("double")).alias("match_ratio"),
        ((F.lit(sw) * i * total + F.lit(rw) * i * union).cast("double")
         / (F.lit(10) * union * total).cast("double")).alias("final_score"),
    ]


# Buckets of the token dictionary: ids are numbered inside hash buckets, so no task
# sees more than about vocabulary / DICTIONARY_BUCKETS tokens.
DICTIONARY_BUCKETS = 4096
# Bits of an id that hold a token's place in its bucket, and the highest frequency that ids tell apart.
PLACE_BITS = 23
HIGHEST_FREQUENCY = (1 << 28) - 1
# Joined rows that one task may make of a hot token; most are dropped by their counts alone.
HOT_OUTPUT = 10_000_000
# Thresholds for which profiles have prefixes of their own, highest first.
PREFIX_FLOORS = (0.9, 0.8, config.DEFAULT_MIN_SIMILARITY)
# Each part of the profiles in which floors are found is so many times the one before; the first has so many sets at least.
PART_STEP = 8
LEAST_PART = 4_000


def token_frequencies(profile_tokens: DataFrame) -> DataFrame:
    """Profiles per token; the global token order is by this count, then by the token."""
    return (profile_tokens.select(F.explode(F.array_distinct("tokens")).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("df")))


def token_dictionary(profile_tokens: DataFrame) -> DataFrame:
    """``token``, ``df`` (profiles holding it) and ``tid``, a long id per profile token.

    Ids hold the frequency, a hash bucket and the token's place in it, so they are unique,
    deterministic, ascend with the frequency and are computed without a global sort.
    """
    bucket = F.pmod(F.xxhash64("token"), F.lit(DICTIONARY_BUCKETS)).cast("long")
    in_bucket = Window.partitionBy("_bucket").orderBy("token")
    order = F.least("df", F.lit(HIGHEST_FREQUENCY)) * DICTIONARY_BUCKETS + F.col("_bucket")
    return (token_frequencies(profile_tokens).withColumn("_bucket", bucket)
            .withColumn("tid", F.shiftleft(order, PLACE_BITS) + F.row_number().over(in_bucket) - 1)
            .drop("_bucket"))


def encode_sets(records: DataFrame, key: str, tokens: str, dictionary: DataFrame,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Token sets as sorted id arrays, one row per record with at least one known token.

    Output: ``key``, ``_ids`` (distinct ids, rarest first), ``_size`` (distinct tokens, unknown
    ones included), ``_bits`` (64 bits, in which each id sets one) and ``carry``. Tokens missing from the dictionary cannot be shared with any
    profile, so they only count in ``_size``.
    """
    distinct = F.array_distinct(tokens)
    exploded = records.select(key, *carry, F.size(distinct).alias("_size"), F.explode(distinct).alias("token"))
    known = exploded.join(dictionary, "token")
    return known.groupBy(key).agg(
        F.array_sort(F.collect_list("tid")).alias("_ids"),
        F.first("_size").alias("_size"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64("tid"), F.lit(64)).cast("int"))).alias("_bits"),
        *[F.first(c).alias(c) for c in carry],
    )


def _most_shared() -> Column:
    """An upper bound of what two sets share, from their bits: a bit that only one of them sets is a token the other lacks."""
    lacking = lambda a, b: F.bit_count(F.col(a).bitwiseAND(F.bitwise_not(b)))
    return F.least(F.col("_p_size") - lacking("_p_bits", "_q_bits"), F.size("_q_ids") - lacking("_q_bits", "_p_bits"))


def _hot_counts(dictionary: DataFrame) -> DataFrame:
    return dictionary.select("tid", F.col("df").alias("_n"))


def pair_scores(profile_tokens: DataFrame, request_tokens: DataFrame, key: str = "request_id") -> DataFrame:
    """Every (request, profile) pair sharing at least one token, with its counts and scores.

    Both sides are encoded as sorted id arrays, exploded and joined on the token id (hot
    tokens salted). A pair meets once per shared token; only the meeting at its smallest
    shared id is kept, and the shared count is the size of the two sorted arrays'
    intersection, so no aggregation shuffle over the joined rows is needed.
    """
    dictionary = token_dictionary(profile_tokens)
    p = encode_sets(profile_tokens, "_id", "tokens", dictionary)
    q = encode_sets(request_tokens.withColumn("total_tokens", F.size("tokens")), key, "tokens", dictionary,
                    carry=("total_tokens",))
    p_rows = p.select("_id", F.col("_ids").alias("_p_ids"), F.col("_size").alias("_p_size"),
                      F.explode("_ids").alias("tid"))
    q_rows = q.select(key, F.col("_ids").alias("_q_ids"), F.col("_size").alias("_q_size"), "total_tokens",
                      F.explode("_ids").alias("tid"))
    joined = salted_join(p_rows, q_rows, ["tid"], salt_by=["_id"], small_salt_by=[key], big_counts=_hot_counts(dictionary))
    shared = F.array_intersect("_p_ids", "_q_ids")
    once = joined.filter(shared[0] == F.col("tid")).withColumn("matching_count", F.size(shared))
    return once.select(
        key, "_id", F.col("matching_count").cast("int").alias("matching_count"),
        F.col("total_tokens").cast("int").alias("total_tokens"),
        *score_columns(F.col("matching_count"), F.col("_p_size"), F.col("_q_size"), F.col("total_tokens")),
    )


# ---------------------------------------------------------------- prefix filtering

def _prefix_length(known: Column, size: Column, t: Column) -> Column:
    """How many of a set's ``known`` rarest tokens to look up at Jaccard threshold t (all when t <= 0)."""
    return F.when(t <= 0, known).otherwise(known - F.ceil(t * size - F.lit(1e-9)) + 1).cast("int")


def similarity_join(profile_tokens: DataFrame, request_tokens: DataFrame, key: str = "request_id",
                    threshold: str = "threshold", profile_columns: tuple[str, ...] = (),
                    request_columns: tuple[str, ...] = (), condition: Column | None = None,
                    k: int | None = None, weight: str | None = None) -> DataFrame:
    """Every pair whose similarity reaches the request's ``threshold`` (inclusive), exactly.

    ``profile_tokens`` has ``_id``, ``tokens`` (a set) and ``profile_columns``;
    ``request_tokens`` has ``key``, ``tokens`` (a list), ``threshold`` and
    ``request_columns``. Pairs must share a token even when the threshold is 0 or below, and
    meet ``condition`` on the carried columns if one is given.
    Output: ``key``, ``_id``, the carried columns, matching_count, total_tokens and scores.

    With ``k``, pairs may be left out that are less similar than ``k`` others of their request. A row of
    ``profile_tokens`` then counts as many times as its column ``weight`` says (once by default). The ``k``-th
    similarity among some of the profiles is a floor for those of all, so it is found in growing parts of the
    profiles, each with the floors of the part before. So a request's pairs hardly grow with the profiles.
    """
    t = F.col(threshold)
    dictionary = token_dictionary(profile_tokens)
    if k is not None:
        # Written first, a short dictionary is broadcast, and tokens are not shuffled.
        dictionary = written(dictionary, "tokens")
    p = encode_sets(profile_tokens, "_id", "tokens", dictionary, carry=profile_columns)
    q = encode_sets(request_tokens.withColumn("total_tokens", F.size("tokens")).filter(t <= 1.0), key, "tokens", dictionary,
                    carry=("total_tokens", threshold, *request_columns))
    pairs = lambda p, q: _reaching_pairs(p, q, key, threshold, profile_columns, request_columns, condition)
    if k is not None:
        p, q = written(p, "profile-sets"), written(q, "request-sets")
        sets, parts = p.count(), []
        while sets >= LEAST_PART * PART_STEP ** (len(parts) + 1):
            parts.append(PART_STEP ** (len(parts) + 1))
        for part in reversed(parts):
            some = p.filter(F.pmod(F.xxhash64("_ids"), F.lit(part)) == 0)
            q = written(_with_raised_floors(q, pairs(some, q), key, threshold, k, F.col(weight) if weight else F.lit(1)), "request-floors")
        return written(pairs(p, q), "near-pairs")
    return pairs(p, q)


def _with_raised_floors(q: DataFrame, pairs: DataFrame, key: str, threshold: str, k: int, weight: Column) -> DataFrame:
    """``q`` with the similarity of each request's ``k``-th pair as its threshold, if that is higher.

    Pairs are counted by similarity, of which a request has few different ones, instead of being sorted.
    """
    counts = pairs.groupBy(key, "similarity").agg(F.sum(weight).alias("_n"))
    reached = F.sum("_n").over(Window.partitionBy(key).orderBy(F.desc("similarity")))
    floors = counts.withColumn("_reached", reached).filter(F.col("_reached") >= k).groupBy(key).agg(F.max("similarity").alias("_floor"))
    return q.join(floors, key, "left").withColumn(threshold, F.greatest(threshold, "_floor")).drop("_floor")


def _reaching_pairs(p: DataFrame, q: DataFrame, key: str, threshold: str, profile_columns: tuple[str, ...],
                    request_columns: tuple[str, ...], condition: Column | None) -> DataFrame:
    """The pairs of ``similarity_join`` from sets encoded by ``encode_sets``.

    A request meets only the tokens that the highest of ``PREFIX_FLOORS`` within its threshold puts into a
    profile's prefix; below all of them it meets every token. Prefixes at higher floors are part of those at lower ones,
    so a profile's token is sent once, at its highest floor, and a request's token to all floors from its own up. Where two sets first meet, the tokens that follow
    in either and the bits of both limit what they share, which drops most pairs before their sets are compared.
    """
    t = F.col(threshold)
    # Floors are joined by number: Spark deals rows out a second time before it joins them on fractions.
    lowest = len(PREFIX_FLOORS)
    in_prefix = [F.when(F.col("_p_pos") < _prefix_length(F.col("_p_size"), F.col("_p_size"), F.lit(floor)), F.lit(n))
                 for n, floor in enumerate(PREFIX_FLOORS)]
    p_rows = (p.select("_id", F.col("_ids").alias("_p_ids"), F.col("_size").alias("_p_size"), F.col("_bits").alias("_p_bits"), *profile_columns,
                       F.posexplode("_ids").alias("_p_pos", "tid"))
              .withColumn("_floor", F.coalesce(*in_prefix, F.lit(lowest))))
    looked_up = _prefix_length(F.size("_ids"), F.col("_size"), t)
    within = F.coalesce(*[F.when(t >= floor, F.lit(n)) for n, floor in enumerate(PREFIX_FLOORS)], F.lit(lowest))
    q_rows = (q.filter(looked_up > 0)
              .select(key, F.col("_ids").alias("_q_ids"), F.col("_size").alias("_q_size"), F.col("_bits").alias("_q_bits"), "total_tokens", threshold, *request_columns,
                      within.alias("_within"), F.posexplode(F.slice("_ids", 1, looked_up)).alias("_q_pos", "tid"))
              .withColumn("_floor", F.explode(F.sequence(F.lit(0), "_within")))
              .drop("_within"))
    # An id begins with the number of profiles that hold the token.
    frequencies = q_rows.select("tid").distinct().withColumn("_n", F.ceil(F.shiftright("tid", PLACE_BITS) / DICTIONARY_BUCKETS))
    pairs = salted_join(p_rows, q_rows, ["_floor", "tid"], salt_by=["_id"], small_salt_by=[key], hot_on=["tid"],
                        big_counts=frequencies, hot_output=HOT_OUTPUT)

    most = F.least(F.col("_p_size") - F.col("_p_pos"), F.size("_q_ids") - F.col("_q_pos"), _most_shared())
    enough = (t <= 0) | (most * (t + 1) >= t * (F.col("_p_size") + F.col("_q_size")) - 1e-6)
    # Inside the condition, since Spark may evaluate filters in any order and comparing sets costs most.
    shared, i = F.when(enough if condition is None else enough & condition, F.array_intersect("_p_ids", "_q_ids")), F.col("matching_count")
    scored = (pairs.filter(shared[0] == F.col("tid")).withColumn("matching_count", F.size(shared))
              .select(key, "_id", *profile_columns, *request_columns,
                      i.cast("int").alias("matching_count"), F.col("total_tokens").cast("int").alias("total_tokens"),
                      *score_columns(i, F.col("_p_size"), F.col("_q_size"), F.col("total_tokens")),
                      t.alias(threshold)))
    return scored.filter(F.col("similarity") + F.lit(config.SCORE_EPSILON) >= F.col(threshold)).drop(threshold)


def overlap_join(profile_tokens: DataFrame, request_tokens: DataFrame, key: str = "request_id", least: str = "least",
                 profile_columns: tuple[str, ...] = (), request_columns: tuple[str, ...] = ()) -> DataFrame:
    """Every pair that has at least ``least`` distinct tokens in common, a column of the requests (1 at least).

    A profile with that many of a request's tokens has one of its rarest tokens, all but ``least - 1`` of them.
    Only these are looked up, so the tokens that most profiles hold rarely take part. Output as in ``similarity_join``.
    """
    dictionary = token_dictionary(profile_tokens)
    p = encode_sets(profile_tokens, "_id", "tokens", dictionary, carry=profile_columns)
    q = encode_sets(request_tokens.withColumn("total_tokens", F.size("tokens")), key, "tokens", dictionary,
                    carry=("total_tokens", least, *request_columns))
    p_rows = p.select("_id", F.col("_ids").alias("_p_ids"), F.col("_size").alias("_p_size"), F.col("_bits").alias("_p_bits"), *profile_columns,
                      F.explode("_ids").alias("tid"))
    looked_up = F.size("_ids") - F.greatest(F.col(least), F.lit(1)) + 1
    q_rows = (q.filter(looked_up > 0)
              .select(key, F.col("_ids").alias("_q_ids"), F.col("_size").alias("_q_size"), F.col("_bits").alias("_q_bits"), "total_tokens", least, *request_columns,
                      F.explode(F.slice("_ids", 1, looked_up.cast("int"))).alias("tid")))
    pairs = salted_join(p_rows, q_rows, ["tid"], salt_by=["_id"], small_salt_by=[key], big_counts=_hot_counts(dictionary))
    # The first shared token is among those looked up, as this one is.
    shared, i = F.when(_most_shared() >= F.col(least), F.array_intersect("_p_ids", "_q_ids")), F.col("matching_count")
    once = pairs.filter(shared[0] == F.col("tid")).withColumn("matching_count", F.size(shared)).filter(i >= F.col(least))
    return once.select(key, "_id", *profile_columns, *request_columns, i.cast("int").alias("matching_count"),
                       F.col("total_tokens").cast("int").alias("total_tokens"),
                       *score_columns(i, F.col("_p_size"), F.col("_q_size"), F.col("total_tokens")))


# ---------------------------------------------------------------- min-hash candidates

def minhash_signatures(profile_tokens: DataFrame, num_tables: int = config.NUM_HASH_TABLES,
                       seed: int = config.MINHASH_SEED) -> DataFrame:
    """``_id`` and ``signature`` for every profile with at least one token."""
    return (profile_tokens.filter(F.size("tokens") > 0)
            .select("_id", minhash_signature(F.col("tokens"), num_tables, seed).alias("signature")))


def minhash_pairs(profile_tokens: DataFrame, request_tokens: DataFrame, key: str = "request_id",
                  profile_columns: tuple[str, ...] = (), request_columns: tuple[str, ...] = (),
                  num_tables: int = config.NUM_HASH_TABLES, seed: int = config.MINHASH_SEED) -> DataFrame:
    """Pairs whose signatures agree in at least one position, scored exactly.

    Each pair is emitted once, at its first agreeing position, without a dedup shuffle.
    """
    p = (profile_tokens.filter(F.size("tokens") > 0)
         .withColumn("_p_sig", minhash_signature(F.col("tokens"), num_tables, seed))
         .withColumn("_p_size", F.size("tokens")))
    q = (request_tokens.filter(F.size("tokens") > 0)
         .withColumn("_qset", F.array_distinct("tokens"))
         .withColumn("_q_sig", minhash_signature(F.col("_qset"), num_tables, seed))
         .withColumn("_q_size", F.size("_qset"))
         .withColumn("total_tokens", F.size("tokens")))
    p_rows = p.select("_id", "tokens", "_p_size", "_p_sig", *profile_columns,
                      F.posexplode("_p_sig").alias("_pos", "_h"))
    q_rows = q.select(key, "_qset", "_q_size", "total_tokens", "_q_sig", *request_columns,
                      F.posexplode("_q_sig").alias("_pos", "_h"))
    pairs = salted_join(p_rows, q_rows, ["_pos", "_h"], salt_by=["_id"], small_salt_by=[key])
    agree = F.transform(F.arrays_zip("_p_sig", "_q_sig"), lambda z: z.getField("_p_sig") == z.getField("_q_sig"))
    first_agree = F.array_position(agree, True) - 1
    pairs = pairs.filter(first_agree == F.col("_pos"))
    pairs = pairs.withColumn("matching_count", F.size(F.array_intersect("tokens", "_qset")))
    return pairs.select(
        key, "_id", *profile_columns, *request_columns,
        F.col("matching_count").cast("int").alias("matching_count"),
        F.col("total_tokens").cast("int").alias("total_tokens"),
        *score_columns(F.col("matching_count"), F.col("_p_size"), F.col("_q_size"), F.col("total_tokens")),
    ).filter(F.col("matching_count") > 0)


# ---------------------------------------------------------------- nearest neighbours of one query

def approx_nearest(features: DataFrame, query_slots: list[int], k: int = config.CANDIDATES_K,
                   num_tables: int = config.NUM_HASH_TABLES, seed: int = config.MINHASH_SEED) -> DataFrame:
    """Up to ``k`` profiles nearest to one query slot set by Jaccard distance.

    ``features`` has ``_id`` and ``slots`` (distinct feature slots). Candidates are the
    profiles whose min-hash signature agrees with the query's in at least one table;
    their distance, (|P ∪ R| - |P ∩ R|) / |P ∪ R|, is exact. The k smallest distances
    (ties by ``_id``) come from one scan and a bounded top-k, with no shuffle of the table.
    """
    query = sorted(set(query_slots))
    if not query:
        return features.limit(0).select("_id", F.lit(None).cast("double").alias("distance"))
    q_sig = [min((a * x + b) % MERSENNE_PRIME for x in query) for a, b in minhash_coefficients(num_tables, seed)]
    p_sig = minhash_of_values(F.col("slots"), num_tables, seed)
    agrees = F.lit(False)
    for j, value in enumerate(q_sig):
        agrees = agrees | (p_sig[j] == F.lit(value))
    shared = F.size(F.array_intersect(F.col("slots"), F.array(*[F.lit(x) for x in query])))
    union = F.size("slots") + F.lit(len(query)) - shared
    return (features.filter(F.size("slots") > 0).filter(agrees)
            .select("_id", ((union - shared).cast("double") / union.cast("double")).alias("distance"))
            .orderBy("distance", "_id").limit(k))


def approx_nearest_mllib(profile_tokens: DataFrame, query_tokens: list[str], k: int = config.CANDIDATES_K,
                         num_tables: int = config.NUM_HASH_TABLES, seed: int = config.MINHASH_SEED,
                         num_features: int = config.NUM_FEATURES) -> DataFrame:
    """The same search with Spark ML: binary ``HashingTF`` features and ``MinHashLSH``.

    Profiles without tokens are left out (the hasher rejects empty vectors). Distances are
    MLlib's Jaccard distances on the hashed vectors; the hash functions differ from
    ``approx_nearest``, so the candidate sets may differ slightly.
    """
    from pyspark.ml.feature import HashingTF, MinHashLSH
    from pyspark.ml.linalg import Vectors

    hasher = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True)
    features = hasher.transform(profile_tokens.filter(F.size("tokens") > 0).select("_id", "tokens"))
    model = MinHashLSH(inputCol="features", outputCol="hashes", numHashTables=num_tables, seed=seed).fit(features)
    key = query_vector(query_tokens, num_features) if query_tokens else Vectors.sparse(num_features, [], [])
    found = model.approxNearestNeighbors(features, key, k, distCol="distance")
    return found.select("_id", "distance")
