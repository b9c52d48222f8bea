"""Tables that a job writes between its steps."""

from __future__ import annotations

import time

import pyarrow as pa
from pyspark.sql import functions as F

from skillmatch.llm.storage import WRITE_SETTINGS, saved


def test_shuffle_files_go_when_a_table_is_written(spark):
    files = lambda: {f.getName() for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()) if f.getName().startswith("shuffle_")}
    before, settings = files(), {name: spark.conf.get(name) for name in WRITE_SETTINGS}
    rows = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    table = saved(rows, "counts")
    end = time.time() + 20
    while files() - before and time.time() < end:
        time.sleep(0.2)
    assert not files() - before
    assert table.count() == 10
    assert {name: spark.conf.get(name) for name in WRITE_SETTINGS} == settings


def test_python_gets_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 60, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    assert saved(texts.mapInArrow(sizes, "size long"), "sizes").agg(F.max("size")).first()[0] < 8_000_000
