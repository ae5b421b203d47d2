"""Connected components of large undirected graphs with DataFrames.

Alternating *large-star* and *small-star* rounds (Kiveris et al., "Connected Components
in MapReduce and Beyond", SoCC 2014) shrink every component to a star around its
smallest node in O(log^2 n) rounds. Each round is a few aggregations and joins over the
edge list; lineage is cut every round with a reliable checkpoint, so a lost executor
only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vitalis.session import cut_lineage


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    mins = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    out = both.join(mins, "src").filter(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), F.col("m").alias("dst")
    )
    return out.filter(F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    lower = both.filter(F.col("dst") <= F.col("src"))
    mins = lower.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    to_min = lower.join(mins, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    self_min = mins.select(F.col("src"), F.col("m").alias("dst"))
    out = to_min.unionByName(self_min)
    return out.filter(F.col("src") != F.col("dst")).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node of ``edges`` (from larger to smaller) points to one node that points nowhere."""
    ends = edges.select(F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        edges.select(F.col("dst").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return nodes.filter((F.col("out") > 1) | ((F.col("out") == 1) & (F.col("into") == 1))).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component, size)`` for every node on an edge; ``component`` is the smallest
    node of its component in the column's natural (binary string) order.

    ``edges`` holds ``src`` and ``dst`` of one type; direction and duplicates are ignored,
    self-loops dropped.
    """
    e = edges.select("src", "dst").filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    )
    e = cut_lineage(e.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    while not _all_stars(e):  # every round shortens a path, so this ends
        e = cut_lineage(_small_star(_large_star(e)))
    both = _undirected(e)
    labels = both.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", F.col("size").cast("long"))
