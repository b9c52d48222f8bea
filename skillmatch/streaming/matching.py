"""Always-on matching: requests and uploads answered as they arrive.

Each micro-batch answers against the profile store as it stands when the batch runs;
the store's current rows are kept persisted between batches and read again only when
the store has changed. Answers go to ``<out>/batch_id=N`` in overwrite
mode: with the checkpointed source offsets, a restart answers no request twice and
misses none, and a replayed batch rewrites the same answers.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.matching import answer_requests, answer_uploads
from ..sources.documents import extract_text
from ..sources.store import StoreSnapshots


def _write_answers(answers: DataFrame, out: str, batch_id: int) -> None:
    answers.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))


def match_requests_stream(requests: DataFrame, store, out: str, checkpoint: str,
                          trigger: dict | None = None, **options) -> StreamingQuery:
    """Start answering a stream of received requests (``request_id``, ``received_at``, ``body``)."""

    snapshots = StoreSnapshots(store)

    def answer(batch: DataFrame, batch_id: int) -> None:
        _write_answers(answer_requests(snapshots.current(), batch, **options), out, batch_id)

    writer = requests.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def match_uploads_stream(files: DataFrame, fields: Callable[[], DataFrame], store, out: str, checkpoint: str,
                         trigger: dict | None = None, decoders=None, **options) -> StreamingQuery:
    """Start answering arriving upload files (with ``upload_id``) and their form fields.

    ``fields`` is called in every micro-batch and returns the form fields as they are then;
    they are looked up by ``upload_id``.
    """

    snapshots = StoreSnapshots(store)

    def answer(batch: DataFrame, batch_id: int) -> None:
        texts = extract_text(batch, decoders).select("upload_id", "path", "format", "status", "text")
        batch_fields = fields().join(batch.select("upload_id").distinct(), "upload_id", "left_semi")
        _write_answers(answer_uploads(snapshots.current(), batch_fields, texts, **options), out, batch_id)

    writer = files.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_answers(spark: SparkSession, out: str) -> DataFrame:
    """Every answer written so far (the ``batch_id`` folders unioned)."""
    return spark.read.parquet(out).drop("batch_id")
