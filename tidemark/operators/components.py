"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Edges that one task takes.  Later rounds have few edges, which would otherwise lie in a great many
# nearly empty files.
TASK_EDGES = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each round merges every node into the neighbour that comes first in a random (hashed) order
    and goes on with the edges between merged nodes.  That leaves a fraction of the nodes whatever
    the shape of the graph, so long chains take as few rounds as stars, and it ends only when no
    edge is left.  Edges with a null end or equal ends link nothing, but nodes with only such edges
    are not returned.
    """
    def plain(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where(F.col("a") != F.col("b")).distinct()

    def ordered(column: str):
        return F.struct(F.xxhash64(column).alias("order"), F.col(column).alias("node"))

    edges = plain(edges.select("a", "b").dropna()).checkpoint()
    left = edges.count()
    tasks = node_tasks = 1 + left // TASK_EDGES
    edges = edges.coalesce(tasks)
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("label", F.col("node"))
    while left:
        both = edges.union(edges.select("b", "a"))
        merged = (both.groupBy("a").agg(F.min(ordered("b")).alias("first"))
                  .select("a", F.least("first", ordered("a"))["node"].alias("into")).coalesce(tasks).checkpoint())
        labels = (labels.coalesce(node_tasks).join(merged, labels["label"] == merged["a"], "left")
                  .select("node", F.coalesce("into", "label").alias("label")).coalesce(node_tasks).checkpoint())
        to_b = merged.select(F.col("a").alias("b"), F.col("into").alias("into_b"))
        edges = edges.join(merged, "a").coalesce(tasks).join(to_b, "b").coalesce(tasks)
        edges = plain(edges.select(F.col("into").alias("a"), F.col("into_b").alias("b"))).coalesce(tasks).checkpoint()
        left = edges.count()
        tasks = 1 + left // TASK_EDGES
    names = labels.groupBy("label").agg(F.min("node").alias("component")).coalesce(node_tasks)
    return labels.join(names, "label").select("node", "component").coalesce(node_tasks)
