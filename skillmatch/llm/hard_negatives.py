"""Mine hard negatives: rows of another label that score a little below an anchor's positives.

Anchors are a stated query set and meet all rows in blocks: rows are dealt into even slots by their
id, anchors into groups, and every group searches the cover tree of every slot. Only each slot's
few best rows leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_package
from .cover_tree import CoverTree, Queries
from .vectors import matrix, usable, whole_numbers

# Rows searched through one tree, and queries that search it at once.
SLOT_ROWS = 8192
GROUP_QUERIES = 8192
# Every score is smaller than this.
NO_LIMIT = 1 << 60


def _first_of_each_id(rows: pa.Table) -> pa.Table:
    """Rows sharing an id are in the same slot; of these the one with the smallest label, then vector, counts."""
    ids = rows["id"].to_numpy()
    if len(np.unique(ids)) == len(ids):
        return rows
    vectors = matrix(rows["vector"].combine_chunks())
    order = np.lexsort((*vectors.T[::-1], rows["label"].to_numpy(), ids))
    return rows.take(order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0])


def _search(queries: DataFrame, rows: DataFrame, n_queries: int, n_rows: int, count: int, same_label: bool) -> DataFrame:
    """The first ``count`` rows of each query by score, then id.

    ``queries``: query (unique), id, label, vector, low, high; ``rows``: id, label, vector.
    Returned: query, id, score and place.
    """
    groups, slots = -(-n_queries // GROUP_QUERIES) or 1, -(-n_rows // SLOT_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = (queries.withColumn("_group", F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int")).withColumn("_slot", every(slots)))
    searched = rows.withColumn("_slot", F.pmod(F.xxhash64("id"), F.lit(slots)).cast("int")).withColumn("_group", every(groups))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        names, kinds = ["query", "id", "score"], [left.schema.field("query").type, pa.int64(), pa.int64()]
        if not (left.num_rows and right.num_rows):
            return pa.Table.from_arrays([pa.array([], kind) for kind in kinds], names)
        right = _first_of_each_id(right)
        a, b = (matrix(t["vector"].combine_chunks()) for t in (left, right))
        width = max(a.shape[1], b.shape[1])
        a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
        tree = CoverTree(b, right["id"].to_numpy(), right["label"].to_numpy())
        wanted = Queries(a, left["id"].to_numpy(), left["label"].to_numpy(), left["low"].to_numpy(), left["high"].to_numpy(), same_label)
        q, r, scores = tree.best(wanted, count)
        return pa.Table.from_arrays([left["query"].combine_chunks().take(pa.array(q)), pa.array(tree.ids[r]),
                                     pa.array(scores.astype(np.int64))], names)

    found = asked.groupBy("_group", "_slot").cogroup(searched.groupBy("_group", "_slot")).applyInArrow(
        best, f"query {queries.schema['query'].dataType.simpleString()}, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95,
                        scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its ``positives``, the first ``negatives`` rows of another label in a window of scores.

    A score is the inner product with the anchor over components ``floor(scale * x)``. An anchor's
    positives are its best-scoring other rows of the same label. A negative's score is from ``lowest`` to
    ``highest`` percent of the positive's. Ties go to the smaller id. Rows without id, label or
    vector and rows with a missing or non-finite component take no part; shorter vectors
    count as filled up with zeros; of rows sharing an id one counts. An anchor without positives, and a positive
    without negatives in its window, gives no row.
    """
    ship_package()
    kept = (rows.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                    whole_numbers(F.col(vector_col), scale).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("_anchor")))
    n_rows, n_anchors = kept.agg(F.count(F.lit(1)), F.count_if("_anchor")).first()
    searched = kept.drop("_anchor")
    anchors = (kept.filter("_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("_row"))
               .select(F.col("id").alias("query"), "id", "_row.*"))
    best = _search(anchors.withColumns({"low": F.lit(-NO_LIMIT), "high": F.lit(NO_LIMIT)}), searched, n_anchors, n_rows, positives, True)
    # The whole scores at the window's ends, by exact division of multiples of 100.
    above, below = F.col("score") * lowest, F.col("score") * highest
    low = (above + F.pmod(-above, F.lit(100))) / 100
    high = (below - F.pmod(below, F.lit(100))) / 100
    pairs = best.select(F.col("query").alias("_anchor"), F.col("id").alias("_positive"), "score",
                        low.cast("long").alias("low"), high.cast("long").alias("high"))
    asked = (pairs.join(anchors.withColumnRenamed("query", "_anchor"), "_anchor")
             .select(F.struct("_anchor", "_positive", "score").alias("query"), "id", "label", "vector", "low", "high"))
    found = _search(asked.filter("low <= high"), searched, n_anchors * positives, n_rows, negatives, False)
    return found.select(F.col("query._anchor").alias("anchor_id"), F.col("query._positive").alias("positive_id"),
                        F.col("place").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                        F.col("query.score").alias("positive_score"), F.col("score").alias("negative_score"))
