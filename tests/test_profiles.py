"""Profile rows, publishing, topic messages and the store."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from skillmatch.operators import profiles as prof
from skillmatch.schemas import RAW_PROFILE, STORED_PROFILE
from tests.conftest import stored_rows


def _raw(spark, rows):
    cols = RAW_PROFILE.fieldNames()
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, RAW_PROFILE)


def test_typing_rules(spark):
    # Made-up CSV cells, many deliberately malformed.
    raw = _raw(spark, [
        dict(id=" 12 ", skills='["CPR", "Wound Care", null, ""]', studying_hours="140.0", training="-2.7",
             created_at="1/5/2024", updated_at="12/31/2024 10:00"),
        dict(id="12.0", skills="a, b", studying_hours="abc", training="99999999999", created_at="2/30/2024",
             updated_at="1/5/24"),
        dict(id="abc"), dict(id=""), dict(id=None), dict(id="0"), dict(id="NaN"), dict(id="-4"),
        dict(id="7", created_at="2024-01-05", courses="[\"x\""),
    ])
    rows = {(r.id, r.studying_hours): r for r in prof.type_profile_rows(raw).collect()}
    assert sorted(r.id for r in rows.values()) == [-4, 0, 7, 12, 12]
    a = rows[(12, 140)]
    assert a.skills == ["CPR", "Wound Care", None, ""] and a.training == -2
    assert a.created_at == dt.date(2024, 1, 5) and a.updated_at == dt.date(2024, 12, 31)
    b = rows[(12, None)]
    assert b.skills is None and b.training is None and b.created_at is None and b.updated_at is None
    c = rows[(7, None)]
    assert c.created_at is None and c.courses is None


def test_quarantine_lists_every_reason(spark):
    raw = _raw(spark, [
        dict(id="x", studying_hours="abc", skills="a, b", created_at=" "),
        dict(id="3", training="2.5x", courses="", updated_at="2024-01-01"),
        dict(id="4", training="2"),
    ])
    got = {r.id: r.reasons for r in prof.profile_row_quarantine(raw).collect()}
    assert got == {"x": ["bad_id", "bad_skills", "bad_studying_hours"], "3": ["bad_training", "bad_updated_at"]}


def test_positions_and_batches(spark):
    # Ids 1..1201 plus a run of repeated ids, as typed rows.
    ids = list(range(1, 1202)) + [600] * 40
    typed = spark.createDataFrame([(i,) for i in ids], "id int")
    seq = prof.number_rows(typed, "id", "seq").collect()
    assert sorted(r.seq for r in seq) == list(range(1, len(ids) + 1))
    by_seq = sorted(seq, key=lambda r: r.seq)
    assert [r.id for r in by_seq] == sorted(ids)
    batches = sorted(prof.publish_batches(typed).collect())
    assert [(b.batch_id, b.rows) for b in batches] == [(1, 500), (2, 500), (3, 241)]
    assert batches[0].first_id == 1 and batches[-1].last_id == 1201
    plain = spark.createDataFrame([(i,) for i in range(1, 1202)], "id int")
    assert [(b.rows, b.last_id) for b in sorted(prof.publish_batches(plain).collect())] == [
        (500, 500), (500, 1000), (201, 1201)]
    mark = prof.high_water_mark(plain, 0).first()
    assert (mark.new_cursor, mark.published) == (1201, 1201)
    again = prof.high_water_mark(plain, mark.new_cursor).first()
    assert (again.new_cursor, again.published) == (1201, 0)


def test_encode_then_decode_round_trip(spark):
    raw = _raw(spark, [dict(id="5", full_name='A "quoted" name', gpa="3,5", skills='["a", null]',
                            courses="[]", studying_hours="12", created_at="3/4/2025")])
    typed = prof.type_profile_rows(raw)
    encoded = prof.encode_messages(typed)
    value = json.loads(encoded.first().value.decode())
    assert value == {"id": 5, "full_name": 'A "quoted" name', "gpa": "3,5", "skills": ["a", None], "courses": [],
                     "studying_hours": 12, "created_at": "2025-03-04"}
    envelope = encoded.select("key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                              F.lit(7).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"),
                              F.lit(0).alias("timestampType"))
    back = prof.decode_messages(envelope).first()
    assert back.id == 5 and back.skills == ["a", None] and back.created_at == "2025-03-04"


def _messages(spark, values):
    rows = [(None if v is None else (v.encode() if isinstance(v, str) else v), i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value binary, offset long")
    return df.select(F.lit(b"k").alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                     "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def test_decode_and_quarantine_partition_the_topic(spark):
    # Made-up payloads, several deliberately broken.
    values = ['{"id": 1, "gpa": 3.45, "training": 2.5, "skills": "a,b", "studying_hours": "12"}',
              None, b"\xc3\x28", "{oops", "[1]", '"text"', "{}", '{"id": null}', '{"id": "1"}',
              '{"id": 99999999999}', '{"id": 1.5}', '{"id": 2, "extra": true, "created_at": "2025-01-02T10:00"}',
              '{"id": 3, "skills": ["a"', '{"id": 4} junk', '  {"id": 5}\n']
    msgs = _messages(spark, values)
    reasons = {r.offset: r.reason for r in prof.message_quarantine(msgs).collect()}
    assert reasons == {1: "null_value", 2: "bad_utf8", 3: "bad_json", 4: "not_object", 5: "not_object",
                       6: "no_id", 7: "no_id", 8: "bad_id", 9: "bad_id", 10: "bad_id", 12: "bad_json", 13: "bad_json"}
    decoded = {r.offset: r for r in prof.decode_messages(msgs).collect()}
    assert set(decoded) == {0, 11, 14}
    first = decoded[0]
    assert first.gpa == "3.45" and first.training is None and first.skills is None and first.studying_hours is None
    clean = {r.offset: r for r in prof.clean_messages(prof.decode_messages(msgs)).collect()}
    assert clean[11].created_at == dt.date(2025, 1, 2) and clean[11]._id == 2
    assert "gender" not in prof.clean_messages(prof.decode_messages(msgs)).columns


def _change(_id, offset, partition=0, updated=None, name=None):
    return (partition, offset, name, None, None, None, None, None, None, None, None, updated, _id)


CHANGE = ("partition int, offset long, full_name string, email string, gpa string, major string, "
          "skills array<string>, courses array<string>, studying_hours int, training int, created_at date, "
          "updated_at date, _id int")


def test_upsert_latest_offset_wins_and_is_idempotent(spark):
    stored = stored_rows(spark, [(1, "3.0", "Math", ["a"], ["b"], 100, 1), (2, "3.1", "Art", [], [], 90, 2)])
    changes = spark.createDataFrame([
        _change(1, 5, updated=dt.date(2025, 1, 1), name="new"),
        _change(1, 9, updated=dt.date(2024, 1, 1), name="late"),
        _change(3, 2, name="inserted"),
    ], CHANGE)
    once = {r._id: r for r in prof.upsert_profiles(stored, changes).collect()}
    assert once[1].full_name == "late" and once[1].gpa is None
    assert once[2].full_name == "Name 2" and once[3].full_name == "inserted"
    twice = prof.upsert_profiles(stored, changes.unionByName(changes))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.values()))


def test_stale_overwrites_match_a_sequential_replay(spark):
    stored = spark.createDataFrame([(1, None, None, None, None, None, None, None, None, None, dt.date(2025, 6, 1))],
                                   STORED_PROFILE)
    days = [5, 3, 3, 9, None, 1, 2, 1]
    changes = spark.createDataFrame([_change(1, o, updated=None if d is None else dt.date(2025, 7, d))
                                     for o, d in enumerate(days)] + [_change(1, 2, updated=dt.date(2025, 7, 3))],
                                    CHANGE)
    got = sorted((r.offset, r.updated_at.day, r.previous_updated_at.day)
                 for r in prof.stale_overwrites(stored, changes).collect())
    # Offset 5 replaced a version without a date, so it is not reported.
    assert got == [(1, 3, 5), (7, 1, 2)]
