"""Connected components of a link table, as iterated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Connected components of an undirected link table ``(a, b)``: node, smallest node of its group.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label. It stops when a round changes nothing; every round is checkpointed
    so the plan does not grow with the number of rounds.
    """
    labels = links.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("a"), F.min("b")).alias("label"))
    if checkpoint:
        labels = labels.checkpoint()
    while True:
        via_links = links.join(labels.withColumnRenamed("node", "a"), "a") \
            .select(F.col("b").alias("node"), "label")
        step = via_links.unionByName(labels.select("node", "label", F.col("label").alias("before")), allowMissingColumns=True) \
            .groupBy("node").agg(F.min("label").alias("label"), F.max("before").alias("before"))
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = step.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label"), "before")
        if checkpoint:
            jumped = jumped.checkpoint()
        changed = jumped.where("NOT label <=> before").limit(1).count()
        labels = jumped.drop("before")
        if changed == 0:
            return labels
