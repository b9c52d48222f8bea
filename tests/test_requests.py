"""Requests: JSON bodies, normalising, validating, form fields and choosing a request."""

from __future__ import annotations

import datetime as dt

from skillmatch.operators import requests as req
from skillmatch.schemas import UPLOAD_FIELD


def _received(spark, bodies):
    now = dt.datetime(2025, 6, 1)
    return spark.createDataFrame([(i, now, b) for i, b in enumerate(bodies)], "request_id long, received_at timestamp, body string")


def test_parse_normalise_validate(spark):
    # Made-up request bodies, several deliberately malformed.
    bodies = [
        '{"skills": [" SQL ", "sql", "  "], "courses": [], "major": " Nursing ", "minGpa": 3.2, "training": 2.5}',
        '{"minGpa": 3.0}', '{"studyingHours": 120, "skills": []}', '{"skills": "a, b"}', '{"minGpa": "3.0"}',
        '[]', 'null', '', '{"major": "a", "major": "b", "unknown": 1}', '{"skills": ["x"',
        '{\n  "courses": ["Anatomy"]\n}', '"text"', '{"major": 12}', '{"skills": ["a", 1]}',
        '{"major": "x"} trailing',
    ]
    parsed = {r.request_id: r for r in req.parse_json_requests(_received(spark, bodies)).collect()}
    assert parsed[0].training == 2 and parsed[0].min_gpa == 3.2 and parsed[0].skills == [" SQL ", "sql", "  "]
    assert parsed[8].major == "b" and parsed[8].skills == [] and not parsed[8].malformed
    assert [i for i, r in parsed.items() if r.malformed] == [3, 4, 5, 6, 7, 9, 11, 12, 13, 14]
    assert parsed[3].skills is None
    validated = req.validate_requests(req.normalize_requests(req.parse_json_requests(_received(spark, bodies))))
    got = {r.request_id: (r.reject_reason, r.skills, r.major) for r in validated.collect()}
    assert got[0] == (None, ["SQL", "sql"], "Nursing")
    assert got[1][0] == "no_input" and got[2][0] == "no_tokens" and got[3][0] == "bad_json"
    assert got[10][0] is None and got[8][0] is None


def test_form_fields_and_resolution(spark):
    # Made-up form fields, some typed wrongly on purpose.
    fields = spark.createDataFrame([
        (1, 0, "skills", "a; b,,c\r\nd"), (1, 1, "training", "3 years"), (1, 2, "minGpa", "three"),
        (1, 3, "major", "  Math  "), (1, 4, "notes", "ignored"),
        (2, 0, "minGpa", "2.5"), (2, 1, "minGpa", "3.5"), (2, 2, "minSimilarity", " 0.4 "),
        (3, 0, "studyingHours", "120"),
    ], UPLOAD_FIELD)
    form = {r.upload_id: r for r in req.form_requests(fields).collect()}
    assert form[1].skills == ["a", "b", "c", "d"] and form[1].training is None and form[1].min_gpa is None
    assert form[1].major == "Math" and form[1].courses == []
    assert form[2].min_gpa == 3.5 and form[2].min_similarity == 0.4
    inferred = spark.createDataFrame([
        (1, ["doc"], [], "Doc", None, None, 1, None), (2, [" x "], ["y"], "Z", 2.0, None, None, 5),
        (3, ["w"], [], "", None, None, None, None), (4, [], [], "", None, None, None, None),
    ], "upload_id long, skills array<string>, courses array<string>, major string, min_gpa double, "
       "min_similarity double, training int, min_studying_hours int")
    resolved = {r.upload_id: r for r in req.resolve_requests(req.form_requests(fields), inferred).collect()}
    assert resolved[1].source == "form" and resolved[1].skills == ["a", "b", "c", "d"]
    assert resolved[2].source == "document" and resolved[2].skills == ["x"] and resolved[2].min_gpa == 3.5
    assert resolved[2].min_similarity == 0.4 and resolved[2].min_studying_hours == 5
    assert resolved[3].source == "form" and resolved[3].skills == []
    assert resolved[4].source == "document"
