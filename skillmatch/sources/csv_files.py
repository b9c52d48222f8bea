"""The profile CSV: a header line, ``"`` as both quote and escape, every cell as text.

A quoted cell may hold a JSON array with doubled quotes. No type is inferred; empty
cells come back as null. ``multiline`` lets quoted cells span lines (needs a full-file
parse per file, so it is off by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import RAW_PROFILE


def read_profile_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Raw profile rows from CSV files under ``path`` (all 14 columns as strings).

    Columns are found by their names in the header, whatever their order; a column that the
    header lacks is null, and others are left out.
    """
    raw = (spark.read.option("header", "true").option("quote", '"').option("escape", '"')
           .option("multiLine", str(multiline).lower()).option("mode", "PERMISSIVE").csv(path))
    present = {name.strip().lower(): name for name in raw.columns}
    return raw.select(*[(F.nullif(F.col(f"`{present[c]}`"), F.lit("")) if c in present else F.lit(None).cast("string")).alias(c)
                        for c in RAW_PROFILE.fieldNames()])


def write_profile_csv(rows: DataFrame, path: str) -> None:
    """Write raw profile rows as CSV: header, every non-null cell quoted, inner quotes doubled.

    White space at the ends of a cell is kept.
    """
    (rows.select(*RAW_PROFILE.fieldNames()).write.mode("errorifexists")
     .option("header", "true").option("quoteAll", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", None).option("emptyValue", '""').csv(path))
