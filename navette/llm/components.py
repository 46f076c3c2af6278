"""Connected components over an edge table, by label passing with pointer jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navette.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (``a``, ``b`` longs).

    The component is the smallest node reachable. Each pass gives a node the
    smallest label around it, then the label of that label, so long chains
    shorten by half or more per pass. Labels are stored after each pass; only a
    count of changes comes to the driver.
    """
    both = written(
        edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(), "edges"
    )
    labels = written(both.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("low"))
        passed = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "low").alias("new")
        )
        jump = labels.select(F.col("node").alias("new"), F.col("component").alias("far"))
        step = written(
            passed.join(jump, "new", "left").select("node", "old", F.least("new", "far").alias("component")),
            "labels",
        )
        labels = step.select("node", "component")
        if step.where("old <> component").isEmpty():
            return labels
