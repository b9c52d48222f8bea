"""Mix sources to target weights, in exact block quotas spread over output shards.

Every source is cut into blocks by a hash of its documents' ids. A source whose target
exceeds its size is taken whole one or more times, and the rest of its target is filled with
blocks in order, the last one document by document. The drawn blocks are then dealt to the
output shards by a splitting tree: each node halves its blocks at random, so that every
source's share of a half follows the multivariate hypergeometric distribution and all quotas
stay exact. No task sees more than a block's documents or the bounded list of blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import saved

# Blocks over all sources; each source has at least one.
BLOCKS = 8192
# Halvings of the splitting tree: 2^4 output shards.
LEVELS = 4
MAX_REPEATS = 3
WEIGHT_CYCLE = 3
WORD = "[^\\x20\\x09-\\x0D]+"


def _draw(*parts) -> F.Column:
    """A repeatable random 64-bit number for the given columns and constants."""
    return F.xxhash64(*[p if isinstance(p, F.Column) else F.lit(p) for p in parts])


def source_targets(sized: DataFrame) -> DataFrame:
    """Words to take from each source, from rows of ``_source, _size``.

    Sources in code point order (null last) weigh 1, 2, 3, 1, ... and share all words by weight;
    none gets more than three times its own words, and what exceeds that is shared again.
    """
    totals = sized.groupBy("_source").agg(F.sum("_size").alias("_total"))
    ordered = Window.orderBy(F.col("_source").asc_nulls_last())
    totals = totals.withColumn("_weight", 1 + (F.row_number().over(ordered) - 1) % WEIGHT_CYCLE)
    # In ascending order of cap per weight, a source is capped if the level that the words left
    # for it and its followers allow reaches its cap; the first uncapped source sets the level.
    cap = F.col("_total") * MAX_REPEATS
    by_cap = Window.orderBy(cap / F.col("_weight"), F.col("_source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("_total").over(Window.partitionBy()) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    weights = F.sum("_weight").over(Window.partitionBy()) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    leveled = totals.withColumn("_level", left / weights)
    leveled = leveled.withColumn("_capped", F.col("_level") * F.col("_weight") >= cap)
    first = F.min(F.when(~F.col("_capped"), F.struct((cap / F.col("_weight")).alias("at"), F.col("_level").alias("level"))))
    level = first.over(Window.partitionBy())["level"]
    return leveled.select("_source", "_total", F.when(F.col("_capped"), cap.cast("double"))
                          .otherwise(level * F.col("_weight")).alias("_target"))


def draw_mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 size_col: str | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with ``mix_size, mix_source_size, mix_target, mix_shards``.

    ``mix_shards`` lists the output shard of each copy the mixture takes of the row (none to
    three). Sizes are words of ``text_col``, or ``size_col`` where given; null texts have none,
    and null sources form one source. Columns of these four names are replaced. Equal inputs and
    seeds give equal draws.
    """
    size = F.col(size_col) if size_col else F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col(source_col).alias("_source"),
                       F.col(id_col).alias("_id"), size.cast("long").alias("_size"))
    thin = saved(rows.select("_source", "_id", "_size"), "mixing-sizes")
    targets = source_targets(thin)
    everything = F.sum("_total").over(Window.partitionBy())
    targets = targets.withColumn("_blocks", 1 + F.floor(BLOCKS * F.col("_total") / F.greatest(everything, F.lit(1))))
    targets = targets.withColumnRenamed("_source", "_of")

    def in_blocks(df: DataFrame) -> DataFrame:
        return (df.join(targets, F.col("_source").eqNullSafe(F.col("_of"))).drop("_of")
                .withColumn("_block", F.pmod(_draw(F.col("_id"), seed), F.col("_blocks"))))

    blocks = in_blocks(thin).groupBy("_source", "_block", "_total", "_target").agg(F.sum("_size").alias("_words"))
    before = Window.partitionBy("_source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.when(F.col("_total") > 0, F.floor(F.col("_target") / F.col("_total"))).otherwise(0)
    blocks = (blocks.withColumn("_passes", passes)
              .withColumn("_rest", F.col("_target") - F.col("_passes") * F.col("_total")
                          - F.coalesce(F.sum("_words").over(before), F.lit(0))))
    # One entry per drawn block: the whole passes, and one more where words are left for it.
    draws = F.col("_passes") + F.when(F.col("_rest") > 0, 1).otherwise(0)
    deals = (blocks.withColumn("_draws", draws).filter("_draws > 0")
             .withColumn("_pass", F.explode(F.sequence(F.lit(1), F.col("_draws")))).withColumn("_node", F.lit(0)))
    for level in range(LEVELS):
        key = _draw(F.col("_source"), F.col("_block"), F.col("_pass"), level, seed)
        half = (F.row_number().over(Window.partitionBy("_node").orderBy(key)) * 2
                > F.count(F.lit(1)).over(Window.partitionBy("_node")))
        deals = deals.withColumn("_node", F.col("_node") * 2 + half.cast("int"))
    dealt = (deals.groupBy("_source", "_block", "_words", "_rest", "_passes")
             .agg(F.array_sort(F.collect_list(F.struct("_pass", "_node"))).alias("_deals"))
             .select(F.col("_source").alias("_of"), F.col("_block").alias("_at"), "_words", "_rest", "_passes",
                     F.col("_deals._node").alias("_shards")))

    # Inside a block, documents come in random order; the last block stops nearest to the target.
    order = Window.partitionBy("_source", "_block").orderBy(_draw(F.col("_id"), seed, -1), "_id", "_size")
    ahead = F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size") / 2
    rest = (F.col("_rest") >= F.col("_words")) | ((F.col("_rest") > 0) & (F.col("_ahead") <= F.col("_rest")))
    copies = F.coalesce(F.col("_passes") + F.when(rest, 1).otherwise(0), F.lit(0)).cast("int")
    joined = (in_blocks(rows).withColumn("_ahead", ahead)
              .join(dealt, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("_at")), "left"))
    added = {"mix_size": F.col("_size"), "mix_source_size": F.col("_total"), "mix_target": F.col("_target"),
             "mix_shards": F.slice(F.coalesce("_shards", F.array().cast("array<int>")), F.lit(1), copies)}
    return joined.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c not in added],
                         *[column.alias(name) for name, column in added.items()])


def mixed_documents(docs: DataFrame, seed: int = 17, **columns: str) -> DataFrame:
    """The mixture itself: ``docs`` repeated as drawn, with each copy's ``mix_shard`` and ``mix_place``.

    Places are random numbers: sorted by them, the copies of a shard are shuffled. They are columns,
    so that the mixture's order outlasts writing the table.
    """
    drawn = draw_mixture(docs, seed=seed, **columns)
    kept = [c for c in docs.columns if c in drawn.columns and not c.startswith("mix_")]
    # The text tells apart rows that share an id or have none.
    place = _draw(F.col(columns.get("id_col", "doc_id")), F.col(columns.get("text_col", "text")), F.col("_copy"), seed, -2)
    return (drawn.select(*kept, F.posexplode("mix_shards").alias("_copy", "mix_shard"))
            .select(*kept, "mix_shard", place.alias("mix_place")))
