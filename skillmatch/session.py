"""Session helpers: where jobs keep checkpoints and intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Shuffle files go when a table is written, not when the program's last reference to it is collected.
WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session may run without the setting: it then gets a fresh folder
    under the system's temp directory. On a cluster the setting is required, because a
    machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="skillmatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of the job ``name`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, settings: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` under ``WRITE_SETTINGS`` and ``settings``, and read it back."""
    spark, settings = df.sparkSession, WRITE_SETTINGS | (settings or {})
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in a new folder under the checkpoint root, so that later steps don't compute it again."""
    return write_table(df, run_folder(df.sparkSession, name))
