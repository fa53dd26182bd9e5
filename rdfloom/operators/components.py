"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom.context import staged


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the smallest node names a component.

    Each turn hands every node the smallest label around it and then follows labels of labels,
    so the number of turns grows with the logarithm of the longest path.  Labels are written
    after each turn.  Only minima are gathered per node, whatever its number of links.
    """
    links = staged(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = staged(links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
                    "labels")
    while True:
        around = (links.join(labels.withColumnRenamed("node", "b"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("_near")))
        nearer = (labels.join(around, "node")
                  .select("node", F.col("component").alias("_old"), F.least("component", "_near").alias("component")))
        nearer = staged(nearer, "labels")
        jump = nearer.select(F.col("node").alias("component"), F.col("component").alias("_next"))
        if nearer.where("component <> _old").isEmpty():
            return labels
        labels = staged(nearer.join(jump, "component", "left")
                        .select("node", F.coalesce("_next", "component").alias("component")), "labels")
