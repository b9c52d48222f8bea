"""Requests inferred from posting text."""

from __future__ import annotations

import pytest

from skillmatch.operators.extraction import infer_requests, section_bullets

CASES = [
    ("Skills:\n- A\n* B\n• C\n1. D\nE", dict(skills=["A", "B", "C"])),
    ("Skills: A, B", dict(skills=[])),
    ("Required Skills:\n- A\nSkills:\n- B", dict(skills=["A"])),
    ("Skills:\n- B\nRequired Skills:\n- A", dict(skills=["A", "B"])),
    ("Skills:\n\nCourses:\n- A", dict(skills=["A"], courses=["A"])),
    ("Skills:\n- A\nMajor: X\n- B", dict(skills=["A", "B"], major="X")),
    ("Skills:\n- SQL\n- sql\n- SQL", dict(skills=["SQL", "sql"])),
    ("Major:\nTraining: 2", dict(major="Training: 2", training=2)),
    ("min gpa - 3,5", dict(min_gpa=3.0)),
    ("Training: 6 months", dict(training=6)),
    ("Studying Hours: 99999999999", dict(min_studying_hours=None)),
    ("", dict(skills=[], courses=[], major="")),
    ("Major: Nursing\nRequired Skills:\n– Wound Care\n— Triage\nRelevant Courses:\n- Anatomy\n"
     "Additional Requirements:\n- Minimum GPA: 3.01\n- Studying Hours: 132\n- Training Level: 3",
     dict(major="Nursing", skills=["Wound Care", "Triage"], courses=["Anatomy"], min_gpa=3.01,
          min_studying_hours=132, training=3)),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_inference(spark, text, expected):
    df = spark.createDataFrame([(1, text)], "upload_id long, text string")
    row = infer_requests(df).first().asDict()
    assert row["min_similarity"] is None
    for key, value in expected.items():
        assert row[key] == value, key


def test_section_bullets_only_for_texts_with_the_section(spark):
    df = spark.createDataFrame([(1, "Skills:\n- a\n- a\n"), (2, "Skills: inline"), (3, "Skills:\nplain\n")],
                               "upload_id long, text string")
    assert sorted((r.upload_id, r.items) for r in section_bullets(df).collect()) == [(1, ["a", "a"]), (3, [])]
