"""The named queries over the smallest real tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skillmatch.operators import tokens
from skillmatch.plans import matching, queries


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_top10_on_tables_equals_brute_force(spark, tables_root, folder):
    smallest = os.path.join(tables_root, folder)
    if not os.path.isdir(smallest):
        pytest.skip(f"no {folder} tables")
    stored = queries.stored(spark, smallest)
    valid = queries.valid_requests(spark, smallest)
    feats = {r._id: r for r in matching.profile_features(stored).collect()}
    reqs = valid.withColumn("tokens", tokens.token_list(F.col("skills"), F.col("courses"), F.col("major"),
                                                         F.col("training"))).collect()
    expected = set()
    for r in reqs:
        qs, t = set(r.tokens), 0.7 if r.min_similarity is None else r.min_similarity
        pairs = []
        for pid, p in feats.items():
            i = len(set(p.tokens) & qs)
            if i:
                u = len(p.tokens) + len(qs) - i
                pairs.append((i / u, pid, i / len(r.tokens), (7 * i * len(r.tokens) + 3 * i * u) / (10 * u * len(r.tokens)),
                              p.gpa_d, p.studying_hours))
        pairs.sort(key=lambda x: (-x[0], x[1]))
        kept = [x for x in pairs[:500]
                if (r.min_gpa is None or (x[4] is not None and x[4] >= r.min_gpa))
                and (r.min_studying_hours is None or (x[5] is not None and x[5] >= r.min_studying_hours))
                and x[2] >= 0.5 and x[0] + 1e-12 >= t]
        kept.sort(key=lambda x: (-x[3], x[1]))
        expected |= {(r.request_id, str(x[1]), n) for n, x in enumerate(kept[:10], 1)}
    got = {(r.request_id, r.id, r.rank) for r in queries.match_top10(spark, smallest).collect()}
    assert got == expected


def test_every_request_gets_one_answer(spark, smallest):
    answers = queries.match_json_requests(spark, smallest)
    received = spark.read.parquet(f"{smallest}/match_requests.parquet")
    assert answers.count() == received.count() == answers.select("request_id").distinct().count()
    assert answers.filter((F.col("status") == "ok") != F.col("response").isNotNull()).count() == 0


def test_upload_answers_cover_both_tables(spark, smallest):
    answers = queries.match_uploads(spark, smallest)
    ids = (spark.read.parquet(f"{smallest}/upload_fields.parquet").select("upload_id")
           .union(spark.read.parquet(f"{smallest}/upload_files.parquet").select("upload_id")).distinct())
    assert answers.count() == ids.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stale_overwrites_equal_a_sequential_replay(spark, tables_root, folder):
    base = os.path.join(tables_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    current = {r._id: r.updated_at for r in queries.stored(spark, base).select("_id", "updated_at").collect()}
    messages = queries.cleaned_messages(spark, base).select("_id", "partition", "offset", "updated_at").collect()
    expected = set()
    for m in sorted(messages, key=lambda r: (r._id, r.offset, r.partition)):
        previous = current.get(m._id)
        if m.updated_at is not None and previous is not None and m.updated_at < previous:
            expected.add((m._id, m.partition, m.offset, m.updated_at, previous))
        current[m._id] = m.updated_at
    got = {tuple(r) for r in queries.stale_message_overwrites(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upsert_equals_a_sequential_replay(spark, tables_root, folder):
    from skillmatch.schemas import STORED_COLUMNS

    base = os.path.join(tables_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    store = {r["_id"]: tuple(r[c] for c in STORED_COLUMNS) for r in queries.stored(spark, base).collect()}
    messages = queries.cleaned_messages(spark, base).collect()
    for m in sorted(messages, key=lambda r: (r["offset"], r["partition"])):
        store[m["_id"]] = tuple(m[c] for c in STORED_COLUMNS)
    got = {r["_id"]: tuple(r[c] for c in STORED_COLUMNS) for r in queries.upsert_profile_changes(spark, base).collect()}
    assert got == store


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_positions_follow_id_order(spark, tables_root, folder):
    base = os.path.join(tables_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    rows = queries.profiles_after_cursor(spark, base).select("id", "seq").collect()
    assert sorted(r.seq for r in rows) == list(range(1, len(rows) + 1))
    ids_by_seq = [r.id for r in sorted(rows, key=lambda r: r.seq)]
    assert ids_by_seq == sorted(ids_by_seq) and min(ids_by_seq) > 0
    assert len(rows) == queries.typed_rows(spark, base).filter(F.col("id") > 0).count()


def test_retried_bodies_get_equal_answers(spark, smallest):
    answers = queries.match_json_requests(spark, smallest)
    received = spark.read.parquet(f"{smallest}/match_requests.parquet").select("request_id", "body")
    by_body = {}
    for r in received.join(answers, "request_id").collect():
        by_body.setdefault(r.body, set()).add((r.status, r.response))
    assert all(len(v) == 1 for v in by_body.values())
