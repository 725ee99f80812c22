"""Connected components of an edge table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges(a, b)``: ``(node, component)``.

    Each round merges every node into its smallest neighbour and goes on with the
    edges between the merged nodes, so at most about half of the nodes are left
    after a round.  The tables of a round are written to the shared checkpoint
    folder, which keeps plans short and lets a lost executor reload them.  Nodes
    without an edge are not returned; an edge from a node to itself keeps it.
    """
    edges = written(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "components")
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    while edges.where("a <> b").limit(1).count():
        merged = written(edges.groupBy("a").agg(F.min("b").alias("near"))
                             .select(F.col("a").alias("old"), F.least("a", "near").alias("new")), "components")
        labels = written(labels.join(merged, F.col("component") == F.col("old"), "left")
                             .select("node", F.coalesce("new", "component").alias("component")), "components")
        ends = merged.select(F.col("old").alias("other"), F.col("new").alias("b2"))
        edges = written(edges.join(merged, F.col("a") == F.col("old")).join(ends, F.col("b") == F.col("other"))
                            .select(F.col("new").alias("a"), F.col("b2").alias("b")).where("a <> b").distinct(), "components")
    return labels
