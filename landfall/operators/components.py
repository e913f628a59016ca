"""Connected components of an undirected graph by iterated minimum labels.

Each round gives every node the smallest label among itself and its
neighbours, then jumps each node to its label's own label, which halves path
lengths so rounds grow with the log of the component diameter. Labels are
checkpointed every round, keeping the plan short; the loop ends when a round
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): component is the smallest id reachable from each node.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst`` (either direction).
    Edges touching ids outside ``nodes`` are ignored.
    """
    ids = nodes.select("id").distinct()
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
            .where(F.col("src") != F.col("dst")).distinct()).checkpoint()
    labels = ids.select("id", F.col("id").alias("label")).checkpoint()
    while True:
        offers = (both.join(labels.select(F.col("id").alias("src"), "label"), "src")
                  .select(F.col("dst").alias("id"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("old")))
        best = (labels.select("id", "label", F.col("label").alias("old")).unionByName(offers)
                .groupBy("id").agg(F.min("label").alias("label"), F.min("old").alias("old")))
        parent = best.select(F.col("id").alias("label"), F.col("label").alias("grand"))
        labels = (best.join(parent, "label", "left")
                  .select("id", F.least("label", F.coalesce("grand", "label")).alias("label"), "old")).checkpoint()
        if labels.where("label != old").isEmpty():
            break
    return labels.select("id", F.col("label").alias("component"))
