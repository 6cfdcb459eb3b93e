"""Connected components of any graph by alternating large-star/small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.operators.lookup import join_lookup
from tripforge.sources.workspace import ScratchTables


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Label each ``node`` in ``edges`` (``a``, ``b``) with the minimum node of its ``component``.

    The minimum node itself gets no row. The number of iterations is logarithmic in practice, the
    edge count never grows, and no step collects a node's adjacency list.
    """
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    current_edges = oriented_edges.filter("high != low")
    while True:
        current_edges = scratch.store(_small_star(_large_star(current_edges)))
        if _has_converged(current_edges):
            return current_edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = join_lookup(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges, "high"), ["high"])
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    node_flags = endpoints.groupBy("node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("inner")
    )
    return not node_flags.agg(F.bool_or("inner")).first()[0]
