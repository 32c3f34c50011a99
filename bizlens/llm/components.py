"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns a, b): node, component, where
    component is the smallest node that can be reached.

    Each round gives a node the smallest label among its neighbours and then that label's
    own label, so distances shrink geometrically. Rounds end when no label changes. Every
    round is written to the checkpoint folder, which keeps the lineage short and survives
    lost executors.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
        .distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")) \
        .select("node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        mine = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("best"))
        jump = labels.select(F.col("node").alias("best"), F.col("label").alias("further"))
        after = mine.join(jump, "best").select("node", F.least("best", "further").alias("label"),
                                               (F.least("best", "further") < F.col("label")).alias("moved")).checkpoint()
        labels = after.select("node", "label")
        if after.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "component")
