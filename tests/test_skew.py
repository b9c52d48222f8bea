"""Skew helpers give the same rows as the plain operations."""

from __future__ import annotations

import random

from skillmatch.operators.skew import hot_key_parts, key_offsets, salted_join


def test_salted_join_equals_plain_join_when_keys_are_hot(spark):
    rng = random.Random(11)
    # One key holds most rows on both sides, as a hot token would.
    big = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}", i * 2) for i in range(300)],
                                "rid long, key string, v long")
    small = spark.createDataFrame([(j, rng.choice(["hot", "hot", "k1", "k2", "cold"])) for j in range(40)],
                                  "sid long, key string")
    for how in ("inner", "left"):
        plain = sorted(map(tuple, big.join(small, "key", how).select("rid", "key", "v", "sid").collect()),
                       key=str)
        salted = salted_join(big, small, ["key"], salt_by=["rid"], hot_rows=5, hot_output=20, how=how)
        got = sorted(map(tuple, salted.select("rid", "key", "v", "sid").collect()), key=str)
        assert got == plain, how


def test_tasks_of_a_join_do_not_shrink_with_its_inputs(spark):
    rows = spark.range(400).selectExpr("id", "id % 20 AS key")
    other = spark.range(400).selectExpr("id AS oid", "id % 20 AS key")
    joined = salted_join(rows, other, ["key"], salt_by=["id"])
    assert joined.count() == 8_000
    assert joined.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_hot_keys_are_cut_on_both_sides(spark):
    sizes = {"both": (50_000, 40_000), "big": (900_000, 2), "small": (3, 800_000), "cold": (10, 10)}
    big = spark.createDataFrame([(k, n) for k, (n, _) in sizes.items()], "key string, _n long")
    small = spark.createDataFrame([(k, m) for k, (_, m) in sizes.items()], "key string, _m long")
    parts = {r["key"]: (r["_a"], r["_b"]) for r in hot_key_parts(big, small, ["key"], 100_000, 1_000_000, 100).collect()}
    assert set(parts) == {"both", "big", "small"}
    for key, (a, b) in parts.items():
        n, m = sizes[key]
        assert n / a * m / b <= 1_000_000 and n / a <= 100_000 and m / b <= 100_000, key
    assert min(parts["both"]) > 1


def test_key_offsets_are_running_counts(spark):
    ids = [5, 5, 5, 1, 9, 1 << 21, (1 << 21) + 1, -3, -3]
    df = spark.createDataFrame([(i,) for i in ids], "id int")
    got = {r.id: (r.n, r.start) for r in key_offsets(df, "id").collect()}
    running, expected = 0, {}
    for key in sorted(set(ids)):
        n = ids.count(key)
        expected[key] = (n, running)
        running += n
    assert got == expected


def test_key_offsets_with_long_keys(spark):
    ids = [1 << 40, 1 << 40, 3, (1 << 50) + 7, -(1 << 45)]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = {r.id: (r.n, r.start) for r in key_offsets(df, "id").collect()}
    running, expected = 0, {}
    for key in sorted(set(ids)):
        expected[key] = (ids.count(key), running)
        running += ids.count(key)
    assert got == expected
