"""Feature slots and min-hash signatures."""

from __future__ import annotations

import random

from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from skillmatch.functions.hashing import minhash_signature, slot_set, with_feature_slots
from skillmatch.operators.similarity import approx_nearest

TOKENS = ["skill:cpr", "course:advanced_patient_care", "major:nursing", "training:3", "a", "ab", "abc",
          "abcd", "skill:énergie", "skill: x", ""]


def test_slots_equal_spark_ml_feature_hashing(spark):
    htf = HashingTF(numFeatures=1 << 18, binary=True, inputCol="t", outputCol="v")
    df = spark.createDataFrame([([t],) for t in TOKENS], "t array<string>")
    expected = [int(r.v.indices[0]) for r in htf.transform(df).collect()]
    assert [slot_set([t]) for t in TOKENS] == [[e] for e in expected]
    got = with_feature_slots(df, "t", "s").collect()
    assert [r.s[0] for r in got] == expected


def test_minhash_laws_and_bias(spark):
    rng = random.Random(7)
    vocab = [f"t{i}" for i in range(40)]
    sets = [rng.sample(vocab, rng.randint(1, 12)) for _ in range(300)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sets)], "id int, tokens array<string>")
    sig = {r.id: r.sig for r in df.select("id", minhash_signature(F.col("tokens")).alias("sig")).collect()}
    single = {t: r.sig for t, r in zip(vocab, spark.createDataFrame([([t],) for t in vocab], "tokens array<string>")
                                         .select(minhash_signature(F.col("tokens")).alias("sig")).collect())}
    for i, s in enumerate(sets):
        assert sig[i] == [min(single[t][j] for t in s) for j in range(10)]
        assert all(v >= 0 for v in sig[i])
    diffs = []
    for a in range(300):
        for b in range(a + 1, 300):
            sa, sb = set(sets[a]), set(sets[b])
            if sa & sb:
                diffs.append(sum(x == y for x, y in zip(sig[a], sig[b])) / 10 - len(sa & sb) / len(sa | sb))
    assert abs(sum(diffs) / len(diffs)) < 0.02


def test_nearest_neighbours_are_exact_for_candidates(spark):
    rng = random.Random(3)
    rows = [(i, sorted(rng.sample(range(50), rng.randint(1, 8)))) for i in range(200)]
    features = spark.createDataFrame(rows, "_id long, slots array<int>")
    query = [1, 2, 3, 4, 5]
    got = approx_nearest(features, query, k=20).collect()
    assert len(got) <= 20
    exact = sorted(((len(set(s) | set(query)) - len(set(s) & set(query))) / len(set(s) | set(query)), i)
                   for i, s in rows if set(s) & set(query))
    close = [i for d, i in exact[:20] if d <= 0.3]
    found = {r._id for r in got}
    assert all(i in found for i in close)
    for r in got:
        s = dict(rows)[r._id]
        u = len(set(s) | set(query))
        assert r.distance == (u - len(set(s) & set(query))) / u


def test_mllib_search_agrees_on_close_profiles(spark):
    from skillmatch.operators.similarity import approx_nearest_mllib

    rng = random.Random(5)
    vocab = [f"skill:t{i}" for i in range(30)]
    rows = [(i, sorted(rng.sample(vocab, rng.randint(1, 6)))) for i in range(150)]
    profiles = spark.createDataFrame(rows, "_id long, tokens array<string>")
    query = rows[0][1]
    got = {r._id: r.distance for r in approx_nearest_mllib(profiles, query, k=10).collect()}
    assert got[0] == 0.0 and len(got) <= 10
