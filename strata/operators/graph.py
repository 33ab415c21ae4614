"""Connected components of a bipartite graph, as iterated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label every node of a bipartite graph with the least ``right`` value of its component.

    ``edges`` holds one row per (left, right) link. Labels start as each right node's own
    value and spread by minimum over two hops per round (right -> left -> right); each
    round also follows a label to the label of that label (pointer jumping), so long
    chains settle in about a logarithmic number of rounds. Labels only fall, so it always ends. Every round is a pair of
    joins and partial aggregations; the label table is checkpointed each round to keep
    the plan short. Returns ``(left_labels, right_labels)`` with columns
    ``(node, label)``.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct()
    links = links.checkpoint(eager=True)
    labels = links.select(F.col("r").alias("node")).distinct().withColumn("label", F.col("node"))

    def left_labels_of(right_labels: DataFrame) -> DataFrame:
        return (links.join(right_labels.withColumnRenamed("node", "r"), "r")
                .groupBy(F.col("l").alias("node")).agg(F.min("label").alias("label")))

    while True:
        lefts = left_labels_of(labels)
        hop = (links.join(lefts.withColumnRenamed("node", "l"), "l")
               .groupBy(F.col("r").alias("node")).agg(F.min("label").alias("label")))
        jumped = (hop.alias("a").join(hop.alias("b"), F.col("a.label") == F.col("b.node"), "left")
                  .select(F.col("a.node").alias("node"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
                          .alias("label")))
        jumped = jumped.checkpoint(eager=True)
        changed = (jumped.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            return left_labels_of(labels), labels
