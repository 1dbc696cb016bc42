"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node that it reaches, for all nodes of ``links`` (columns ``a`` and ``b``).

    In each step a node takes the smallest label among itself and its neighbours,
    and then the label of the node which that label names, so chains shorten
    quickly. Steps go on until no label changes; each is written as a table.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        nearest = labels.join(near, "node").select("node", F.least("label", "near").alias("target"), F.col("label").alias("before"))
        jump = labels.select(F.col("node").alias("target"), F.col("label").alias("beyond"))
        moved = materialize(nearest.join(jump, "target").select("node", F.least("target", "beyond").alias("label"), "before"), "labels")
        labels = moved.select("node", "label")
        if moved.where("label != before").isEmpty():
            return labels
