"""Connected components of a large graph as iterated Spark aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is its least node.

    Alternates two steps until every node hangs directly under the least node of its
    component: neighbours above a node move to the least value around it, then those below
    do. Minima are combined before each shuffle, so a node with very many links costs no
    more than others. Edges never grow in number and their ends only fall, so it ends.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("node"),
                                                F.least("a", "b").alias("near")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        around = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        lows = around.groupBy("node").agg(F.min("near").alias("low"))
        lows = lows.select("node", F.least("node", "low").alias("low"))
        upper = (around.where("near > node").join(lows, "node")
                 .select(F.col("near").alias("node"), F.col("low").alias("near")).distinct())
        lows = upper.groupBy("node").agg(F.min("near").alias("low"))
        lower = upper.join(lows, "node").select(F.col("near").alias("node"), F.col("low").alias("near"))
        edges = stored(lower.where("node != near")
                       .unionByName(lows.withColumnRenamed("low", "near")).distinct(), "links")
    nodes = edges.select("node", F.col("near").alias("component"))
    return nodes.unionByName(edges.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct())
