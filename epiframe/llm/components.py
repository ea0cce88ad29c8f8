"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.common import cut


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every end of the links ``a``-``b``.

    Each round takes the smallest label among a node's neighbours and then that label's
    own label, so long chains shrink by half or more per round.
    """
    both = cut(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select(
        "node", F.least("node", "m").alias("component")))
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        new = cut(
            lower.join(jump, "component", "left")
            .select("node", "old", F.least("component", F.coalesce("further", "component")).alias("component"))
        )
        if new.where("old <> component").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
