"""JSON messages and request bodies are read with exact types and number text; all are made up for the test."""

from __future__ import annotations

import json

import pytest

from skillmatch.operators import profiles as prof, requests as req

OBJECTS = {
    '{"id":1,"gpa":3.450,"major":1e2,"email":-0.0}': {"gpa": "3.450", "major": "1e2", "email": "-0.0"},
    '{"id":1,"major":true,"full_name":{"a":1},"gpa":["s"],"skills":[1,2]}': {},
    '{"id":1,"full_name":"say \\"5\\" : 7, \\\\","skills":["a 1",null,"b"],"courses":[]}':
        {"full_name": 'say "5" : 7, \\', "skills": ["a 1", None, "b"], "courses": []},
    '{"id":1,"studying_hours":"4","training":2.0,"courses":["a",[1]]}': {},
    ' {"id":9,"other":{"id":[{"x":1}]},"training":-3,"id":1}\n': {"training": -3},
    '{"i\\u0064":1,"gpa":"s3","major":"\\u00e9","birth_date":"n"}': {"gpa": "s3", "major": "é", "birth_date": "n"},
}
DROPPED = {
    None: "null_value", b"\xff": "bad_utf8", "{'id':3}": "bad_json", '{"id":1} {"id":2}': "bad_json", '{"id":1},{"id":2}': "bad_json",
    '{"id":1}] [{}': "bad_json", '{"id":01}': "bad_json", '{"id":NaN}': "bad_json", '{"id":1,}': "bad_json", "": "bad_json",
    "[1] [2]": "bad_json", "[1,{}]": "not_object", "null": "not_object", '"id"': "not_object", "-5.0": "not_object", "{}": "no_id",
    '{"id":1,"id":null}': "no_id", '{"id":"1"}': "bad_id", '{"id":1.0}': "bad_id", '{"id":2147483648}': "bad_id", '{"id":[1]}': "bad_id",
}


def test_messages(spark):
    values = [*OBJECTS, *DROPPED]
    raw = [v.encode() if isinstance(v, str) else v for v in values]
    messages = spark.createDataFrame([(0, i, b"k", v) for i, v in enumerate(raw)], "partition int, offset long, key binary, value binary")
    found = {values[r["offset"]]: r.asDict() for r in prof.decode_messages(messages).collect()}
    assert found.keys() == OBJECTS.keys()
    for text, fields in OBJECTS.items():
        assert {k: v for k, v in found[text].items() if v is not None and k not in ("partition", "offset")} == {"id": 1, **fields}
    assert {values[r["offset"]]: r["reason"] for r in prof.message_quarantine(messages).collect()} == DROPPED


@pytest.mark.parametrize("body, expected", [
    ('{"major":"a","major":5}', None), ('{"major":5,"major":"a"}', {"major": "a"}), ('{"skills":["a"],"skills":[1,2]}', None),
    ('{"minGpa":"3","minGpa":3.0,"major":"x"}', {"min_gpa": 3.0, "major": "x"}), ('{"major":"x"} {"major":"y"}', None),
    ('{"skills":["a",null]}', None), ('{"minGpa":true}', None), ('{"training":-2.9,"studyingHours":1e2}', {"training": -2, "min_studying_hours": 100}),
    ('{"training":99999999999}', {}), ('{"skills":null,"major":null,"minGpa":null,"x":{"major":3}}', {}), (None, None),
])
def test_request_bodies(spark, body, expected):
    row = req.parse_json_requests(spark.createDataFrame([(1, body)], "request_id long, body string")).first().asDict()
    assert row.pop("malformed") == (expected is None)
    defaults = {} if expected is None else {"skills": [], "courses": [], "major": ""}
    assert {k: v for k, v in row.items() if v is not None} == {"request_id": 1, **defaults, **(expected or {})}


def test_long_texts(spark):
    """Long lists and strings neither overflow the stack nor lose anything."""
    body = json.dumps({"skills": ['a"1'] * 100_000, "major": "5 " * 300_000})
    row = req.parse_json_requests(spark.createDataFrame([(1, body)], "request_id long, body string")).first()
    assert row["skills"] == ['a"1'] * 100_000 and len(row["major"]) == 600_000
