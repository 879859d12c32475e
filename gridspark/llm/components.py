"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.common import saved


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges`` (columns ``a`` and ``b``).

    Each round gives a node the smallest label among its neighbours' and its own, then follows that label to its own label,
    so that distances halve. Each round is written to the shared work folder; nothing is collected. A node with very many
    neighbours is no bottleneck: minima are taken before the shuffle.
    """
    both = saved(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "graph-edges")
    labels = saved(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "graph-labels"
    )
    for _ in range(max_rounds):
        around = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(around.withColumnRenamed("a", "node"), "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("near")
        )
        jump = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        after = nearer.join(jump, "near").select("node", F.least("near", "far").alias("component"), "before")
        after = saved(after, "graph-labels")
        labels = after.select("node", "component")
        if after.where("component <> before").isEmpty():
            return labels
    raise RuntimeError(f"Components did not settle within {max_rounds} rounds")
