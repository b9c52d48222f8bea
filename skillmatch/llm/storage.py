"""Tables that a job writes and reads again, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder, write_table

# Batches for Python are short, since rows hold whole texts or pairs of them. Both Spark and Python hold a batch.
WRITE_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
                  "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared checkpoint folder and read it back."""
    return Scratch(df.sparkSession).saved(df, name)


class Scratch:
    """Written tables that a job needs only until its result is written itself."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.made: list[str] = []

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        path = run_folder(self.spark, name)
        self.made.append(path)
        return write_table(df, path, WRITE_SETTINGS)

    def clear(self) -> None:
        """Delete the tables that this object wrote."""
        while self.made:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.made.pop())
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
