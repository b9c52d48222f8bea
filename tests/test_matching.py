"""Ranking: hand-worked cases and every join method against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skillmatch.operators import similarity, tokens
from skillmatch.plans import matching
from tests.conftest import stored_rows

SKILLS = ["CPR", "Infection Control", "Wound Care"]
COURSES = ["Advanced Patient Care", "Emergency Nursing Basics"]


def _ranking_profiles(spark):
    # Invented profiles around one nursing request: 7 tokens (3 skills, 2 courses, major, training 3).
    base = (SKILLS, COURSES)
    rows = [
        (1, "3,50", "Nursing", SKILLS, COURSES, 140, 3),
        (2, "3.01", "Nursing", SKILLS + ["Triage"], COURSES, 132, 3),
        (3, "3.2", "Nursing", SKILLS, COURSES[:1], 140, 3),
        (4, "3.2", "Nursing", SKILLS + ["A", "B", "C"], COURSES, 140, 3),
        (5, "3.2", "Nursing", SKILLS, COURSES, 140, 4),
        (6, "3.00", "Nursing", *base, 140, 3),
        (7, "3.2", "Nursing", *base, 131, 3),
        (8, "n/a", "Nursing", *base, 140, 3),
        (9, "3.2", "Nursing", SKILLS + ["A", "B", "C", "D"], COURSES, 140, 3),
    ]
    return stored_rows(spark, rows)


def _request(spark, **extra):
    row = dict(request_id=1, skills=SKILLS, courses=COURSES, major="Nursing", training=3,
               min_gpa=3.01, min_studying_hours=132)
    row.update(extra)
    return matching.requests_from_rows(spark, [row])


@pytest.mark.parametrize("method", [matching.EXACT, matching.ALL_PAIRS, matching.MINHASH])
def test_hand_worked_ranking(spark, method):
    found = matching.match(_ranking_profiles(spark), _request(spark), method=method).orderBy("rank").collect()
    assert [r.id for r in found] == ["1", "2", "3", "4", "5"]
    scores = {r.id: (r.similarity, r.match_ratio, r.final_score) for r in found}
    assert scores["1"] == (1.0, 1.0, 1.0)
    assert scores["2"][0] == pytest.approx(7 / 8) and scores["2"][2] == pytest.approx(0.9125)
    assert scores["3"][0] == pytest.approx(6 / 7) and scores["3"][1] == pytest.approx(6 / 7)
    assert scores["4"][0] == pytest.approx(0.7) and scores["4"][2] == pytest.approx(0.79)
    assert scores["5"][2] == pytest.approx(0.782143, abs=1e-6)
    assert found[0].gpa_d == 3.5


def test_small_cut_comes_before_filters(spark):
    found = matching.match(_ranking_profiles(spark), _request(spark), k=4).collect()
    assert [r.id for r in found] == ["1"]


def test_invalid_single_request_gives_nothing(spark):
    stored = _ranking_profiles(spark)
    assert matching.match_one(spark, stored, min_gpa=3.0).count() == 0
    assert matching.match_one(spark, stored, min_studying_hours=10).count() == 0
    assert matching.match_one(spark, stored, skills=["  "], courses=[]).count() == 0


def test_single_requests_equal_the_batch_in_one_scan(spark):
    stored, valid = _random_world(spark, 5)
    rows = valid.collect()
    assert len(rows) > 8
    for k in (500, 4):
        expected = {}
        for r in matching.match(stored, valid, k=k, default_floor=0.2).collect():
            expected.setdefault(r["request_id"], set()).add(str(tuple(r)[1:]))
        for r in rows:
            one = matching.match_one(spark, stored, k=k, default_floor=0.2, **{c: r[c] for c in valid.columns if c != "request_id"})
            assert {str(tuple(x)) for x in one.collect()} == expected.get(r["request_id"], set())
    plan = matching.match_one(spark, stored, skills=["c1"])._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "TakeOrderedAndProject" in plan and plan.count("Scan") == 1


def _random_world(spark, seed):
    rng = random.Random(seed)
    vocab = [f"skill {i}" for i in range(12)] + ["Common", " common ", "COMMON\tSkill"]
    majors = ["Nursing", "nursing ", "Math", "", None]
    profiles, requests = [], []
    for pid in range(1, 61):
        skills = rng.sample(vocab, rng.randint(0, 5)) + ([None, "  "] if pid % 13 == 0 else [])
        courses = rng.sample(["c1", "c2", "c3", "C1"], rng.randint(0, 2)) if pid % 7 else None
        gpa = rng.choice(["3.5", "2,9", "n/a", None, " 3.1 ", "NaN"])
        profiles.append((pid, gpa, rng.choice(majors), skills, courses, rng.choice([None, 100, 140]),
                         rng.choice([None, 1, 2, 3])))
    for rid in range(1, 16):
        skills = rng.sample(vocab, rng.randint(0, 4))
        if rid % 5 == 0:
            skills = skills + skills[:1]
        requests.append(dict(request_id=rid, skills=skills, courses=rng.sample(["c1", "c2"], rng.randint(0, 1)),
                             major=rng.choice(["Nursing", "", "math"]), training=rng.choice([None, 2, 3]),
                             min_gpa=rng.choice([None, 3.0]), min_studying_hours=rng.choice([None, 120]),
                             min_similarity=rng.choice([None, None, 0.3, 0.0, -0.2, 0.5, 1.0, 1.5])))
    stored = stored_rows(spark, profiles)
    reqs = matching.requests_from_rows(spark, requests)
    from skillmatch.operators import requests as req
    valid = req.valid_requests(req.validate_requests(req.normalize_requests(reqs)))
    return stored, valid


def _brute(spark, stored, valid, k, top_n, floor, min_ratio=0.5):
    feats = {r._id: r for r in matching.profile_features(stored).collect()}
    reqs = valid.withColumn("tokens", tokens.token_list(F.col("skills"), F.col("courses"), F.col("major"),
                                                         F.col("training"))).collect()
    out = set()
    for r in reqs:
        qs = set(r.tokens)
        t = floor if r.min_similarity is None else r.min_similarity
        pairs = []
        for pid, p in feats.items():
            i = len(set(p.tokens) & qs)
            if i == 0:
                continue
            u = len(set(p.tokens)) + len(qs) - i
            pairs.append((i / u, pid, i / len(r.tokens), 0.7 * i / u + 0.3 * i / len(r.tokens), p.gpa_d, p.studying_hours))
        pairs.sort(key=lambda x: (-x[0], x[1]))
        cut = pairs[:k] if k else pairs
        kept = [x for x in cut
                if (r.min_gpa is None or (x[4] is not None and x[4] >= r.min_gpa))
                and (r.min_studying_hours is None or (x[5] is not None and x[5] >= r.min_studying_hours))
                and x[2] >= min_ratio - 1e-12 and x[0] + 1e-12 >= t]
        kept.sort(key=lambda x: (-round(x[3], 12), x[1]))
        for rank, x in enumerate(kept[:top_n], 1):
            out.add((r.request_id, str(x[1]), rank, round(x[0], 9)))
    return out


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("k,top_n,floor", [(500, 10, 0.7), (3, 10, 0.7), (500, 2, 0.2)])
def test_methods_equal_brute_force(spark, seed, k, top_n, floor):
    stored, valid = _random_world(spark, seed)
    expected = _brute(spark, stored, valid, k, top_n, floor)
    for method in (matching.EXACT, matching.ALL_PAIRS):
        got = {(r.request_id, r.id, r.rank, round(r.similarity, 9))
               for r in matching.match(stored, valid, method=method, k=k, top_n=top_n, default_floor=floor).collect()}
        assert got == expected, method


def test_similarity_join_and_pair_scores_equal_brute_force(spark):
    stored, valid = _random_world(spark, 3)
    ptoks = tokens.profile_tokens(stored)
    rtoks = tokens.request_tokens(valid).withColumn("threshold", F.lit(0.4))
    p = {r._id: set(r.tokens) for r in ptoks.collect()}
    expected_all, expected_join = set(), set()
    for r in rtoks.collect():
        qs = set(r.tokens)
        for pid, ps in p.items():
            i = len(ps & qs)
            if i:
                sim = i / (len(ps) + len(qs) - i)
                expected_all.add((r.request_id, pid, i, len(r.tokens), round(sim, 12)))
                if sim + 1e-12 >= 0.4:
                    expected_join.add((r.request_id, pid, round(sim, 12)))
    scores = similarity.pair_scores(ptoks, rtoks)
    assert {(r.request_id, r._id, r.matching_count, r.total_tokens, round(r.similarity, 12))
            for r in scores.collect()} == expected_all
    joined = similarity.similarity_join(ptoks, rtoks)
    assert {(r.request_id, r._id, round(r.similarity, 12)) for r in joined.collect()} == expected_join


def test_minhash_candidates_are_a_subset_of_exact(spark):
    stored, valid = _random_world(spark, 4)
    exact = {(r.request_id, r.id) for r in matching.match(stored, valid, default_floor=0.2).collect()}
    approx = matching.match(stored, valid, method=matching.MINHASH, default_floor=0.2).collect()
    joined = matching.match(stored, valid, method=matching.MINHASH_JOIN, default_floor=0.2).collect()
    assert {(r.request_id, r.id, r.rank) for r in approx} == {(r.request_id, r.id, r.rank) for r in joined}
    assert sum(1 for r in approx if (r.request_id, r.id) in exact) >= 0.9 * len(approx)


def test_cut_losses_count_eligible_profiles_beyond_the_cut(spark):
    stored, valid = _random_world(spark, 6)
    k = 3
    everything = _brute(spark, stored, valid, k=None, top_n=10_000, floor=0.2)
    within_cut = _brute(spark, stored, valid, k=k, top_n=10_000, floor=0.2)
    from skillmatch.plans.matching import cut_losses
    got = {r.request_id: (r.eligible_kept, r.eligible_lost) for r in cut_losses(stored, valid, k=k, default_floor=0.2).collect()}
    for rid, (kept, lost) in got.items():
        n_all = sum(1 for x in everything if x[0] == rid)
        n_kept = sum(1 for x in within_cut if x[0] == rid)
        assert (kept, lost) == (n_kept, n_all - n_kept)
    assert set(got) == {r.request_id for r in valid.collect()}


@pytest.mark.parametrize("k", [1, 3, 7, 40])
def test_nearest_profiles_score_equal_sets_once(spark, monkeypatch, k):
    rng = random.Random(k)
    kinds = [sorted(rng.sample("abcdefgh", rng.randint(1, 5))) for _ in range(12)]
    profiles = spark.createDataFrame([(i, rng.choice(kinds)) for i in rng.sample(range(1000), 120)], "_id long, tokens array<string>")
    requests = spark.createDataFrame([(i, rng.choices("abcdefghx", k=rng.randint(1, 5)), rng.choice([0.0, 0.3, 0.5, 0.7])) for i in range(25)],
                                     "request_id long, tokens array<string>, threshold double")
    scored = []
    join = similarity.similarity_join
    monkeypatch.setattr(similarity, "similarity_join", lambda sets, *rest, **options: scored.append(sets.count()) or join(sets, *rest, **options))
    found = matching.nearest_profiles(profiles, requests, key="request_id", k=k)
    assert scored == [profiles.select("tokens").distinct().count()]
    floors = {r.request_id: r.threshold for r in requests.collect()}
    every = {}
    for r in similarity.pair_scores(profiles, requests).collect():
        every.setdefault(r.request_id, []).append((-r.similarity, r._id))
    expected = {(request, i) for request, pairs in every.items() for s, i in sorted(pairs)[:k] if -s + 1e-12 >= floors[request]}
    assert {(r.request_id, r._id) for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_floors_found_in_parts_of_the_profiles_leave_few_pairs_and_all_nearest(spark, monkeypatch):
    monkeypatch.setattr(similarity, "LEAST_PART", 20)
    monkeypatch.setattr(similarity, "PART_STEP", 3)
    rng = random.Random(5)
    profiles = spark.createDataFrame([(i, sorted(rng.sample("abcdefghijkl", rng.randint(1, 7))), rng.randint(1, 3)) for i in range(600)],
                                     "_id long, tokens array<string>, copies int")
    requests = spark.createDataFrame([(i, rng.choices("abcdefghijkl", k=rng.randint(1, 7)), rng.choice([0.0, 0.3, 0.7])) for i in range(30)],
                                     "request_id long, tokens array<string>, threshold double")
    row = lambda r: (-r.similarity, r._id, r.copies, r.matching_count, r.final_score)
    every, near = {}, {}
    for pairs, options in ((every, {}), (near, {"k": 8, "weight": "copies"})):
        for r in similarity.similarity_join(profiles, requests, profile_columns=("copies",), **options).collect():
            pairs.setdefault(r.request_id, []).append(row(r))
    assert set(near) == set(every)
    for request, pairs in every.items():
        found, held = sorted(near[request]), 0
        assert set(found) <= set(pairs)
        for place, pair in enumerate(sorted(pairs)):
            if held >= 8:
                break
            assert found[place] == pair
            held += pair[2]
    assert 3 * sum(map(len, near.values())) < sum(map(len, every.values()))


def test_ids_of_tokens_ascend_with_their_frequency(spark):
    profiles = spark.createDataFrame([(i, ["often"] + ["rare"] * (i == 3)) for i in range(9)], "_id long, tokens array<string>")
    ids = {r.token: r.tid for r in similarity.token_dictionary(profiles).collect()}
    assert ids["rare"] < ids["often"]


def test_sets_are_compared_only_where_their_bits_allow_a_match(spark):
    profiles = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["a", "x", "y"])], "_id long, tokens array<string>")
    asked = spark.createDataFrame([(7, ["a", "b", "c", "d"], 0.7, 3)], "request_id long, tokens array<string>, threshold double, least int")
    for join in (similarity.similarity_join, similarity.overlap_join):
        found = join(profiles, asked)
        assert [(r["_id"], r["matching_count"]) for r in found.collect()] == [(1, 3)]
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("array_intersect(") == plan.count("THEN array_intersect(") > 0


def test_sets_are_shuffled_once_for_the_similarity_join(spark):
    profiles = spark.createDataFrame([(1, ["a", "b"]), (2, ["b", "c"])], "_id long, tokens array<string>")
    requests = spark.createDataFrame([(1, ["a", "b"], 0.7)], "request_id long, tokens array<string>, threshold double")
    plan = similarity.similarity_join(profiles, requests)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line and "_floor" in line]
    assert len(exchanges) == 2


def test_tokens_and_requests_are_not_computed_again_for_the_result(spark):
    profiles = _ranking_profiles(spark)
    near = matching.nearest_profiles(matching.profile_features(profiles),
                                     matching.request_groups(_request(spark), "request_id", 0.7)[0], key="_rep")
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" in plan and "Scan ExistingRDD" not in plan and "LocalTableScan" not in plan


def test_uploads_are_read_once(spark, smallest):
    from skillmatch.plans import queries
    plan = queries.match_uploads(spark, smallest)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
