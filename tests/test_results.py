"""Shaping results: percentages, responses, JSON bodies and counts."""

from __future__ import annotations

import json

from skillmatch.operators import results


def test_percentages_round_half_away_from_zero_on_exact_fractions(spark):
    rows = [(1, "a", 1, 7, 8), (1, "b", 2, 6, 7), (1, "c", 3, 1, 16), (1, "d", 4, 2, 3), (1, "e", 5, 1, 1)]
    df = spark.createDataFrame(rows, "request_id long, id string, rank int, matching_count int, union_size long")
    got = {r.id: r.similarity_pct for r in results.ranked_percent(df).collect()}
    assert got == {"a": 87.5, "b": 85.7, "c": 6.3, "d": 66.7, "e": 100.0}


def test_responses_json_and_counts(spark):
    matches = spark.createDataFrame([
        (1, 2, "7", None, "e@example.org", None, None, None, ["x"], None, 120, 0.5, 1.0, 0.65),
        (1, 1, "3", "B", None, "Math", 3.5, ["s"], None, 2, None, 0.9, 1.0, 0.93),
    ], "request_id long, rank int, id string, full_name string, email string, major string, gpa_d double, "
       "skills_arr array<string>, courses_arr array<string>, training int, studying_hours int, similarity double, "
       "match_ratio double, final_score double")
    shaped = results.responses(matches)
    assert "final_score" not in shaped.columns and "match_ratio" not in shaped.columns
    valid = spark.createDataFrame([(1,), (2,)], "request_id long")
    bodies = {r.request_id: json.loads(r.response) for r in results.response_json(valid, shaped).collect()}
    assert bodies[2] == []
    assert [o["id"] for o in bodies[1]] == ["3", "7"]
    assert bodies[1][1] == {"id": "7", "full_name": "", "email": "e@example.org", "major": "", "gpa_d": 0.0,
                            "skills_arr": [], "courses_arr": ["x"], "studying_hours": 120, "similarity": 0.5}
    validated = spark.createDataFrame([(1, None), (2, None), (3, "bad_json")], "request_id long, reject_reason string")
    counts = {r.request_id: (r.reject_reason, r.matches) for r in results.match_counts(validated, matches).collect()}
    assert counts == {1: (None, 2), 2: (None, 0), 3: ("bad_json", 0)}
