"""Publishing new CSV profile rows to the profile topic, with a saved cursor.

The cursor is the highest id already published. A run types the CSV rows, selects those
above the cursor, encodes them as messages in id order (numbered into batches of 500),
writes them from the executors, and only then saves the new cursor. If the write fails
the cursor stays, and the next run sends those rows again (at-least-once delivery).

Cursor commits are small Parquet files, one per run, under the cursor folder; the
current cursor is the one of the latest commit. Nothing is overwritten.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import profiles as prof
from ..operators.skew import number_rows
from ..sources.messages import Topic, write_messages
from ..sources.tables import path_exists


def read_cursor(spark: SparkSession, cursor_dir: str) -> int:
    """The saved cursor, or 0 when none is saved."""
    if not path_exists(spark, cursor_dir):
        return 0
    latest = spark.read.parquet(cursor_dir).orderBy(F.desc("committed_at"), F.desc("commit_id")).first()
    return 0 if latest is None else int(latest["cursor"])


def save_cursor(spark: SparkSession, cursor_dir: str, cursor: int) -> None:
    """Commit a new cursor value as its own file."""
    commit = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    (spark.createDataFrame([(cursor, int(time.time() * 1000), commit)], "cursor int, committed_at long, commit_id string")
     .coalesce(1).write.mode("errorifexists").parquet(os.path.join(cursor_dir, f"commit={commit}")))


def publish_increment(spark: SparkSession, raw_rows: DataFrame, topic: Topic, cursor_dir: str,
                      drop_columns: tuple[str, ...] = (), batch_size: int = config.PUBLISH_BATCH_SIZE) -> DataFrame:
    """Publish rows above the saved cursor and advance it after the write; returns the messages.

    ``drop_columns`` removes columns before encoding (for example the personal ones, so
    they never leave). Returned rows: ``id``, ``key``, ``value`` and ``new_cursor``.
    """
    cursor = read_cursor(spark, cursor_dir)
    typed = prof.type_profile_rows(raw_rows)
    selected = prof.profiles_after_cursor(typed, cursor)
    batch_id = (F.floor((F.col("seq") - 1) / F.lit(batch_size)) + 1).cast("long")
    messages = (prof.encode_messages(selected, drop_columns, keep=("seq",))
                .withColumn("batch_id", batch_id).orderBy("seq"))
    write_messages(messages, topic, position_column="seq", batch_column="batch_id")
    # Of the rows written, not of the source, which may have grown meanwhile.
    new_cursor = int(selected.agg(F.max("id")).first()[0] or cursor)
    save_cursor(spark, cursor_dir, new_cursor)
    return messages.select("id", "key", "value", F.lit(new_cursor).cast("int").alias("new_cursor"))


def publish_changes(typed: DataFrame, stored: DataFrame, topic: Topic) -> DataFrame:
    """Publish every profile whose latest typed row differs from the store; returns ``id, change, key, value``.

    Unlike the cursor, this also finds edits of ids published before. The cursor is neither used nor moved. Once
    the messages are ingested, the same call publishes nothing.
    """
    changed = number_rows(prof.changed_profiles(typed, stored), "id", "seq")
    messages = prof.encode_messages(changed, keep=("change", "seq"))
    write_messages(messages, topic, position_column="seq")
    return messages.select("id", "change", "key", "value")
