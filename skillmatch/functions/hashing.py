"""Hashes of tokens: feature slots and min-hash signatures.

* Feature slots are those of Spark's own feature hashing (``HashingTF``), as the binary
  hashed feature vectors of the approximate matcher expect.
* Min-hash signatures use h_j(x) = (a_j * x + b_j) mod p with p = 2^31 - 1, where x is a
  31-bit base hash of the token (the first 8 hex digits of its MD5, modulo p) and the
  coefficients come from a seeded generator. They are plain Spark expressions.
"""

from __future__ import annotations

import random

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config

MERSENNE_PRIME = (1 << 31) - 1


def feature_hashing(num_features: int = config.NUM_FEATURES) -> HashingTF:
    """Spark's feature hashing of a token list into a binary vector."""
    return HashingTF(numFeatures=num_features, binary=True, inputCol="_tokens", outputCol="_vector")


def with_feature_slots(df: DataFrame, tokens: str = "tokens", name: str = "slots",
                       num_features: int = config.NUM_FEATURES) -> DataFrame:
    """``df`` with the distinct feature slots of each row's tokens, ascending; null lists have none."""
    hashed = feature_hashing(num_features).transform(
        df.withColumn("_tokens", F.coalesce(F.col(tokens), F.array().cast("array<string>"))))
    return hashed.withColumn(name, F.unwrap_udt("_vector").getField("indices")).drop("_tokens", "_vector")


def slot_set(tokens, num_features: int = config.NUM_FEATURES) -> list[int]:
    """Distinct feature slots of one token list, ascending."""
    hashing = feature_hashing(num_features)
    return sorted({hashing.indexOf(token) for token in tokens})


def minhash_coefficients(num_tables: int = config.NUM_HASH_TABLES,
                         seed: int = config.MINHASH_SEED) -> list[tuple[int, int]]:
    """(a, b) pairs of the hash functions, fixed by the seed: 1 <= a < p, 0 <= b < p."""
    rng = random.Random(seed)
    return [(rng.randrange(1, MERSENNE_PRIME), rng.randrange(0, MERSENNE_PRIME)) for _ in range(num_tables)]


def base_hash(token: Column) -> Column:
    """A 31-bit hash of a string token: its MD5's first 8 hex digits, modulo p."""
    return F.pmod(F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("long"), F.lit(MERSENNE_PRIME))


def minhash_signature(tokens: Column, num_tables: int = config.NUM_HASH_TABLES,
                      seed: int = config.MINHASH_SEED) -> Column:
    """``array<bigint>`` of the minimum of h_j over the tokens, for j = 1..num_tables.

    Null for an empty set. Equal sets give equal signatures, and a signature is the
    element-wise minimum of its tokens' signatures.
    """
    return minhash_of_values(F.transform(tokens, base_hash), num_tables, seed)


def minhash_of_values(values: Column, num_tables: int = config.NUM_HASH_TABLES,
                      seed: int = config.MINHASH_SEED) -> Column:
    """Min-hash signature of an array of non-negative integer values below p."""
    def table_hash(a: int, b: int):
        return lambda x: F.pmod(x.cast("long") * F.lit(a) + F.lit(b), F.lit(MERSENNE_PRIME))

    per_table = [F.array_min(F.transform(values, table_hash(a, b)))
                 for a, b in minhash_coefficients(num_tables, seed)]
    return F.when(F.size(values) > 0, F.array(*per_table))


def signatures_agree(a: Column, b: Column) -> Column:
    """True when two signatures hold the same value in at least one position."""
    return F.exists(F.arrays_zip(a.alias("a"), b.alias("b")), lambda z: z.getField("a") == z.getField("b"))


def query_vector(tokens, num_features: int = config.NUM_FEATURES):
    """The binary hashed feature vector of one token list, built on the driver."""
    from pyspark.ml.linalg import Vectors

    slots = slot_set(tokens, num_features)
    return Vectors.sparse(num_features, slots, [1.0] * len(slots))
