"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from shipwright.session import stored



def components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b: long); a component is named by its least node.

    Each pass gives every node the least label among its neighbours, then the label of
    its label, so long chains shorten by more than half. Passes end when no label changes.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    while True:
        labels = stored(labels, "labels")
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        hooked = labels.join(near, labels.node == near.a).select("node", F.least("component", "near").alias("to"), "component")
        above = labels.select(F.col("node").alias("to"), F.col("component").alias("above"))
        after = stored(hooked.join(above, "to").select("node", F.least("to", "above").alias("after"), "component"), "labels")
        if after.filter("after < component").isEmpty():
            return labels
        labels = after.select("node", F.col("after").alias("component"))
