"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved

JUMPS = 2


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component`` for every linked node; a component is named by its smallest node.

    In each round every component hooks onto its smallest neighbour, chains are shortened, and
    links inside a component are dropped. Links and labels stay in written tables; the number of
    rounds grows with the logarithm of the longest chain.
    """
    links = links.select(F.col(left).alias("a"), F.col(right).alias("b")).filter("a <> b")
    both = lambda df: df.union(df.select("b", "a")).distinct()
    links = saved(both(links), "links")
    labels = links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    while not links.isEmpty():
        hooks = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        for _ in range(JUMPS):
            ahead = hooks.select(F.col("a").alias("to"), F.col("to").alias("next"))
            hooks = hooks.join(ahead, "to").select("a", F.col("next").alias("to"))
        hooks = saved(hooks, "component-hooks")
        labels = saved(labels.join(hooks.withColumnsRenamed({"a": "component", "to": "root"}), "component", "left")
                       .select("node", F.coalesce("root", "component").alias("component")), "components")
        moved = (links.join(hooks, "a").select(F.col("to").alias("x"), F.col("b").alias("a"))
                 .join(hooks, "a").select(F.col("x").alias("a"), F.col("to").alias("b")))
        links = saved(moved.filter("a <> b").distinct(), "links")
    return labels
