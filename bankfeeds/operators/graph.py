"""Connected components of an undirected graph, as iterated DataFrame joins.

Each round every node takes the smallest label among itself and its
neighbours, then jumps to the label of its label (pointer jumping), which
shortens long chains quickly.  Rounds repeat until no label changes.  The
label table is checkpointed every round, so lineage stays short and a lost
executor only costs the current round.  Groups are never collected: a
contact shared by many accounts is one node with many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankfeeds.runtime import cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a string column ``node``; ``edges`` has ``src`` and ``dst``.
    Returns ``node, component``.
    """
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = cut_lineage(both.filter(F.col("src") != F.col("dst")).distinct())
    all_nodes = nodes.select("node").unionByName(both.select(F.col("src").alias("node"))).distinct()
    labels = cut_lineage(all_nodes.withColumn("label", F.col("node")))
    while True:
        offered = (both.join(labels.withColumnRenamed("node", "dst"), "dst")
                   .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("_offer")))
        stepped = (labels.join(offered, "node", "left")
                   .select("node", F.col("label").alias("_old"),
                           F.least("label", F.coalesce("_offer", "label")).alias("label")))
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("_jump"))
        jumped = cut_lineage(
            stepped.join(parent, "label", "left")
            .select("node", "_old", F.least("label", F.coalesce("_jump", "label")).alias("label")))
        labels = jumped.select("node", "label")
        if jumped.filter(F.col("label") != F.col("_old")).isEmpty():
            return labels.withColumnRenamed("label", "component")
