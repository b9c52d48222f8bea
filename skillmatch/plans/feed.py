"""The whole profile feed as one job: from CSV rows to the profile store.

A run keeps the CSV rows that don't type cleanly, publishes the new ones to the topic, and streams whatever
the topic holds since the last run into the store, with the messages that can't be read kept beside it. All
that it has to remember lies in one folder: the publish cursor, the stream's checkpoint and both
quarantine tables. A second run on the same input publishes nothing and leaves the store as it is.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators.profiles import profile_row_quarantine
from ..sources.messages import Topic, read_messages
from ..sources.tables import path_exists
from ..streaming.ingest import ingest
from .publish import publish_increment


def sync_feed(raw_rows: DataFrame, topic: Topic, store, folder: str, drop_columns: tuple[str, ...] = ()) -> None:
    """Publish new rows of ``raw_rows`` to ``topic`` and ingest the topic into ``store``.

    ``folder`` keeps the job's state from run to run. If a run fails, the next one goes on where it stopped:
    the cursor moves only after all messages are written, and the stream repeats an unfinished batch.
    """
    spark = raw_rows.sparkSession
    run = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    profile_row_quarantine(raw_rows).write.mode("errorifexists").parquet(os.path.join(folder, "rejected-rows", f"run={run}"))
    publish_increment(spark, raw_rows, topic, os.path.join(folder, "cursor"), drop_columns)
    ingest(read_messages(spark, topic), store, os.path.join(folder, "checkpoint"), os.path.join(folder, "counts"),
           rejects_dir=os.path.join(folder, "rejected-messages")).awaitTermination()


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV rows that the runs so far couldn't type cleanly, with the reasons; ``run`` starts with its time."""
    return spark.read.parquet(os.path.join(folder, "rejected-rows"))


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message that couldn't be decoded so far, with the reason."""
    path = os.path.join(folder, "rejected-messages")
    columns = "partition int, offset long, key binary, value binary, reason string"
    if not path_exists(spark, path):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(path).drop("batch_id")
