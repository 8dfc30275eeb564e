"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.shared import kept


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all ends of ``links`` (a, b).

    Every node takes the smallest label among its neighbours, then the label of
    the node that its label names, until nothing changes; the second step makes
    the number of rounds logarithmic for long chains.
    """
    both = kept(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = kept(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")))
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        closer = labels.join(near, "node").select("node", F.least("component", "near").alias("to"), F.col("component").alias("was"))
        ahead = labels.select(F.col("node").alias("to"), F.col("component").alias("jump"))
        moved = kept(closer.join(ahead, "to").select("node", F.least("to", "jump").alias("component"), "was"))
        labels = moved.drop("was")
        if moved.filter("component <> was").isEmpty():
            return labels
