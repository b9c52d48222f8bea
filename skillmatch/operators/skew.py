"""Skew-safe building blocks: ordered positions and salted joins.

A single key may hold a large share of all rows (one profile edited over and over,
one token carried by most profiles). These helpers never put a whole key, or the
whole table, into one task:

* ``key_offsets`` gives every distinct key its start position in key order by
  summing counts inside fixed key ranges and adding each range's offset.
* ``number_rows`` numbers rows 1..N in key order; rows sharing a key are spread
  over sub-groups so a hot key is numbered by many tasks.
* ``salted_join`` splits hot join keys over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Width of one key range when summing counts in key order: 2^20 keys for 32-bit keys
# (at most 4,096 ranges) and 2^44 for 64-bit keys (at most 2^20 ranges), so the table
# of range totals that is broadcast has a proven size bound either way.
KEY_RANGE_BITS = 20
LONG_KEY_RANGE_BITS = 44
# Sub-groups a key's rows are spread over when numbering them.
SUB_GROUPS = 4096


def key_offsets(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct integral ``key``: ``key``, ``n`` rows, ``start`` rows before it.

    Counts are aggregated map-side first, so a hot key costs one row per task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return _offsets_from_counts(counts, key)


def _offsets_from_counts(counts: DataFrame, key: str) -> DataFrame:
    narrow = isinstance(counts.schema[key].dataType, (T.IntegerType, T.ShortType, T.ByteType))
    bits = KEY_RANGE_BITS if narrow else LONG_KEY_RANGE_BITS
    chunk = F.shiftright(F.col(key).cast("long"), bits).alias("_chunk")
    counts = counts.withColumn("_chunk", chunk)
    within = Window.partitionBy("_chunk").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before_in_chunk", F.coalesce(F.sum("n").over(within), F.lit(0)))
    totals = counts.groupBy("_chunk").agg(F.sum("n").alias("_chunk_n"))
    # Range totals: at most 4,096 rows for 32-bit keys, 2^20 for 64-bit keys.
    running = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_chunk_start", F.coalesce(F.sum("_chunk_n").over(running), F.lit(0)))
    return (counts.join(F.broadcast(totals.select("_chunk", "_chunk_start")), "_chunk")
            .select(key, "n", (F.col("_chunk_start") + F.col("_before_in_chunk")).cast("long").alias("start")))


def number_rows(df: DataFrame, key: str, seq_col: str = "seq") -> DataFrame:
    """Add ``seq_col``, positions 1..N in ascending ``key`` order (integral key, nulls excluded).

    Rows with equal keys take consecutive positions in an arbitrary order. The input is
    checkpointed once with a row tag so that every branch below sees the same rows; the
    session's checkpoint directory must be set.
    """
    tagged = (df.withColumn("_row", F.monotonically_increasing_id())
              .withColumn("_sub", F.pmod(F.xxhash64("_row"), F.lit(SUB_GROUPS)).cast("int"))
              .checkpoint(eager=True))
    subs = tagged.groupBy(key, "_sub").agg(F.count(F.lit(1)).alias("n"))
    by_sub = Window.partitionBy(key).orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    subs = subs.withColumn("_sub_start", F.coalesce(F.sum("n").over(by_sub), F.lit(0)))
    keys = _offsets_from_counts(subs.groupBy(key).agg(F.sum("n").alias("n")), key)
    sub_start = (subs.join(keys.select(key, "start"), key)
                 .select(key, "_sub", (F.col("start") + F.col("_sub_start")).alias("_base")))
    in_sub = Window.partitionBy(key, "_sub").orderBy("_row")
    return (tagged.join(sub_start, [key, "_sub"])
            .withColumn(seq_col, (F.col("_base") + F.row_number().over(in_sub)).cast("long"))
            .drop("_row", "_sub", "_base"))


def hot_key_parts(big_counts: DataFrame, small_counts: DataFrame, on: list[str], hot_rows: int, hot_output: int,
                  max_hot_keys: int, split_small: bool = True) -> DataFrame:
    """``on``, ``_a``, ``_b``: into how many parts a hot key's rows are cut on either side of a join.

    ``big_counts`` has ``_n`` and ``small_counts`` has ``_m`` rows per key. Each of the ``_a * _b``
    meetings of two parts makes about ``hot_output`` rows at most. Part numbers follow the ratio of the
    sides, which copies the fewest rows.
    """
    n, m = F.col("_n"), F.col("_m")
    load = big_counts.join(small_counts, on).withColumn("_out", n.cast("double") * m)
    meetings = F.ceil(F.col("_out") / hot_output)
    even = F.ceil(F.sqrt(meetings * n / m)) if split_small else meetings
    load = load.withColumn("_a", F.least(n, F.greatest(even, F.ceil(n / hot_rows))))
    small_parts = F.least(m, F.greatest(F.ceil(meetings / F.col("_a")), F.ceil(m / hot_rows))) if split_small else F.lit(1)
    return (load.filter((n > hot_rows) | (m > hot_rows) | (F.col("_out") > hot_output))
            .orderBy(F.desc("_out")).limit(max_hot_keys)
            .select(*on, F.col("_a").cast("int").alias("_a"), small_parts.cast("int").alias("_b")))


def salted_join(big: DataFrame, small: DataFrame, on: list[str], salt_by: list[str], small_salt_by: list[str] | None = None,
                hot_on: list[str] | None = None, big_counts: DataFrame | None = None,
                hot_rows: int = 100_000, hot_output: int = 1_000_000, max_hot_keys: int = 100_000,
                how: str = "inner") -> DataFrame:
    """Join ``big`` and ``small`` on ``on`` (inner or left), spreading hot keys over tasks.

    Hotness is judged on ``hot_on`` (a subset of ``on``, default ``on``): a key is hot when
    it has more than ``hot_rows`` rows on a side or would produce more than ``hot_output``
    joined rows. Its rows are cut into parts on both sides, by hashes of ``salt_by`` and
    ``small_salt_by`` (default: all columns), and every part meets every part of the other side;
    a left join cuts ``big`` only. ``big_counts`` (``hot_on`` and ``_n``, an upper bound of
    ``big``'s rows per key) saves a pass over ``big``. The hot-key table only steers the work,
    never the result, and is broadcast with its bound of ``max_hot_keys``: a key beyond the
    hottest ones makes less than one ``max_hot_keys``-th of all joined rows.
    """
    hot_on = hot_on or on
    if big_counts is None:
        big_counts = big.groupBy(*hot_on).agg(F.count(F.lit(1)).alias("_n"))
    small_counts = small.groupBy(*hot_on).agg(F.count(F.lit(1)).alias("_m"))
    hot = F.broadcast(hot_key_parts(big_counts, small_counts, hot_on, hot_rows, hot_output, max_hot_keys, how == "inner"))
    a, b = F.coalesce("_a", F.lit(1)), F.coalesce("_b", F.lit(1))
    part = lambda columns, parts: F.pmod(F.xxhash64(*columns), parts)
    # A merge join deals both sides out by key and salt, once. With the small side broadcast instead,
    # the big side's few tasks would make all joined rows.
    big_s = (big.join(hot, hot_on, "left")
             .withColumn("_part", F.explode(F.sequence(F.lit(0), b - 1)))
             .withColumn("_salt", part(salt_by, a) * b + F.col("_part"))
             .drop("_a", "_b", "_part"))
    small_s = (small.join(hot, hot_on, "left")
               .withColumn("_part", F.explode(F.sequence(F.lit(0), a - 1)))
               .withColumn("_salt", F.col("_part") * b + part(small_salt_by or small.columns, b))
               .drop("_a", "_b", "_part"))
    # The rows that a task makes say little about the bytes it reads, so small partitions must not be merged.
    tasks = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = [side.repartition(tasks, *on, "_salt") for side in (big_s, small_s)]
    return dealt[0].join(dealt[1].hint("merge"), on + ["_salt"], how).drop("_salt")
