"""Named queries against their DuckDB statements over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from skillmatch.plans import queries
from skillmatch.plans.oracles import ORACLE_SQL

TABLES = ("stored_profiles", "profile_rows", "upload_fields")


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_query_equals_sql(spark, tables_root, name, scale):
    folder = os.path.join(tables_root, scale)
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = sorted((tuple(_norm(v) for v in row) for row in con.execute(ORACLE_SQL[name]).fetchall()), key=repr)
    got_df = getattr(queries, name)(spark, folder)
    got = sorted((tuple(_norm(v) for v in row) for row in got_df.collect()), key=repr)
    assert got == expected
