"""CSV reading and publishing increments with a cursor."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from skillmatch import config
from skillmatch.operators import profiles as prof
from skillmatch.schemas import RAW_PROFILE, STORED_PROFILE, TYPED_PROFILE
from skillmatch.sources.csv_files import read_profile_csv, write_profile_csv


def _raw(spark):
    # Made-up profile rows; names and addresses are invented.
    cols = RAW_PROFILE.fieldNames()
    rows = [
        dict(id="2", full_name="B", gender="F", skills='["C++", "Say \\"hi\\""]', created_at="1/2/2024"),
        dict(id="1", full_name="", gender="M", courses="[]"),
        dict(id="1", full_name="A again", address="1 Main St, Town"),
        dict(id="0", full_name="zero"), dict(id="x"),
    ]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], RAW_PROFILE)


def test_csv_round_trip(spark, tmp_path):
    raw = _raw(spark)
    path = str(tmp_path / "csv")
    write_profile_csv(raw, path)
    back = read_profile_csv(spark, path)
    expected = [tuple(None if v == "" else v for v in r) for r in raw.collect()]
    assert sorted(map(str, map(tuple, back.collect()))) == sorted(map(str, expected))


def test_changed_profiles(spark):
    """Only ids whose latest row differs from the store are published; all values are made up."""
    import datetime as dt

    day = lambda n: dt.date(2025, 1, n)
    typed = lambda i, name, date, skills=None, gender=None: {"id": i, "full_name": name, "updated_at": date, "skills": skills, "gender": gender}
    rows = [typed(1, "same", day(1)), typed(1, "older", None), typed(2, "edited", day(2)), typed(2, "stored", day(1)), typed(3, "new", None),
            typed(4, "a", day(3)), typed(4, "b", day(3)), typed(5, "x", None, ["a", None], "f"), typed(6, "x", None, ["a"]), typed(0, "no", None),
            typed(8, "Case", None)] + [typed(7, f"version {n}", day(1 + n % 28)) for n in range(28)]
    stored = [(1, "same", day(1), None), (2, "stored", day(1), None), (4, "b", day(3), None), (5, "x", None, ["a", None]), (6, "x", None, ["a", None]),
              (7, "version 27", day(28), None), (8, "case", None, None), (99, "only stored", None, None)]
    table = spark.createDataFrame([tuple(r.get(f.name) for f in TYPED_PROFILE.fields) for r in rows], TYPED_PROFILE).repartition(3)
    kept = spark.createDataFrame([tuple(dict(zip(("_id", "full_name", "updated_at", "skills"), r)).get(f.name) for f in STORED_PROFILE.fields)
                                  for r in stored], STORED_PROFILE)
    got = {(r["id"], r["change"], r["full_name"]) for r in prof.changed_profiles(table, kept).collect()}
    assert got == {(2, "edited", "edited"), (3, "new", "new"), (6, "edited", "x"), (8, "edited", "Case")}
    assert prof.changed_profiles(table.limit(0), kept).count() == 0
    assert prof.changed_profiles(table, kept.limit(0)).count() == 8


def test_csv_keeps_outer_blanks_and_finds_columns_by_name(spark, tmp_path):
    cols = RAW_PROFILE.fieldNames()
    raw = spark.createDataFrame([tuple({"id": " 7 ", "full_name": "  A\t", "email": "a@example.org "}.get(c) for c in cols)], RAW_PROFILE)
    write_profile_csv(raw, str(tmp_path / "csv"))
    assert read_profile_csv(spark, str(tmp_path / "csv")).collect() == raw.collect()
    (tmp_path / "other.csv").write_text('email,id,extra,full_name\ne@example.org,3,x,"C, D"\n')
    row = read_profile_csv(spark, str(tmp_path / "other.csv")).first()
    assert (row.id, row.full_name, row.email, row.gpa) == ("3", "C, D", "e@example.org", None)


def test_strict_numbers_and_lists(spark):
    cols = RAW_PROFILE.fieldNames()
    lists = ["[1,2]", "['a']", '["a"] junk', '["a", null, "b\\"c"]', " [] ", '["a"', '["a",]']
    raw = spark.createDataFrame([tuple({"id": "140.9999999", "skills": s}.get(c) for c in cols) for s in lists], RAW_PROFILE)
    got = prof.type_profile_rows(raw).collect()
    assert {r.id for r in got} == {140}
    assert sorted(map(str, (r.skills for r in got))) == sorted(map(str, [None, None, None, ["a", None, 'b"c'], [], None, None]))
