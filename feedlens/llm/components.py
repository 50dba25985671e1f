"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node of the edges ``a``, ``b``.

    Each step gives a node the smallest label among its neighbours and then the label of that
    label, which halves long chains. Steps are written to shared storage; only the number of
    changed rows reaches the driver.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct()
    both = materialize(both, "edges")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("was"), F.least("component", "near").alias("label"))
        above = labels.select(F.col("node").alias("label"), F.col("component").alias("above"))
        new = lower.join(above, "label").select("node", "was", F.least("label", "above").alias("component"))
        new = materialize(new, "labels")
        labels = new.select("node", "component")
        if new.where("was != component").isEmpty():
            return labels
