"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemaflow.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node its component: (node, component), the component named by its smallest node.

    ``links`` has two columns of one type, the ends of a link; repeated links, loops and links with
    a null end change nothing. No links give no rows. Each pass takes the smallest label among the
    neighbours and then the label of that label, so long chains halve with every pass. Labels are
    written to the shared checkpoint folder after each pass and never leave the executors.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    pairs = links.select(a.alias("node"), b.alias("other")).where("node != other")
    pairs = cut_lineage(pairs.union(pairs.select("other", "node")).distinct())
    labels = cut_lineage(pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("component")))
    while True:
        near = (
            pairs.join(labels.select(F.col("node").alias("other"), "component"), "other")
            .groupBy("node")
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("label"), "component")
        roots = lower.select(F.col("node").alias("label"), F.col("label").alias("root"))
        after = cut_lineage(
            lower.join(roots, "label").select(
                "node", F.col("root").alias("component"), (F.col("root") < F.col("component")).alias("moved")
            )
        )
        labels = after.select("node", "component")
        if after.where("moved").isEmpty():
            return labels
