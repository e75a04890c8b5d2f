"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillhouse.operators.skew import salted_join
from tillhouse.scratch import checkpoint


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). It flattens a chain in a logarithmic number of
    iterations and never increases the edge count. Neighbours are only aggregated to their minimum,
    so the edges of a high-degree node are not collected in a single task.
    """
    node, root = col("node"), col("root")
    ordered = pairs.select(greatest(*pairs.columns), least(*pairs.columns)).toDF(
        "node", "root"
    )
    edges = checkpoint(ordered.filter(node != root).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest parent, if it has one."""
    min_parents = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = salted_join(edges, min_parents, ["root"], "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest root, and link its other roots to that root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    new_edges = salted_join(edges, min_roots, ["node"]).select(source, "smallest")
    return new_edges.toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return degrees.filter((col("side") == 0) & (col("edges") > 1)).isEmpty()
