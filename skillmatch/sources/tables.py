"""Reading the service's tables from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``: ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of the folder, with the schema stored in its Parquet files."""
    return spark.read.parquet(table_path(base_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can read."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made for itself and no longer reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, path: str, schema, **options: str) -> DataFrame:
    """A Parquet table as a file stream; a single-file table is watched through its folder."""
    reader = spark.readStream.schema(schema).options(**options)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)
