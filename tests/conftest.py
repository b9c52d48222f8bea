"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", str(checkpoints))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(checkpoints / "rdd"))
    yield session


@pytest.fixture(scope="session")
def tables_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, required)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def smallest(tables_root) -> str:
    return os.path.join(tables_root, "sf0.001")


def stored_rows(spark, rows):
    """A stored-profile table from (id, gpa, major, skills, courses, hours, training) tuples.

    Names and emails are made up for the tests.
    """
    from skillmatch.schemas import STORED_PROFILE
    full = [(i, f"Name {i}", f"p{i}@example.org", gpa, major, skills, courses, hours, training, None, None)
            for (i, gpa, major, skills, courses, hours, training) in rows]
    return spark.createDataFrame(full, STORED_PROFILE)
