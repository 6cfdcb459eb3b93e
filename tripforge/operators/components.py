"""Connected components of graphs that partition into small blocks, such as grids split by day.

Iterative joins need one pass over the data for every doubling of the longest path. When edges
are local, two passes are enough: components are computed within each block, then merged through
the few boundary nodes that adjacent blocks share.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.operators.lookup import join_lookup


def connected_components_by_block(
    edges: DataFrame, block_cols: Sequence[str]
) -> DataFrame:
    """Label each ``node`` with the minimum node ID of its ``component``, within each block.

    ``edges`` connects the integer node IDs ``a`` and ``b``. A block's distinct edges are collected
    into one row, so the caller must choose ``block_cols`` that keep the block size bounded.
    """

    @F.arrow_udf("array<bigint>")
    def label_components(blocks: pa.Array) -> pa.Array:
        """Run union-find with pointer jumping, vectorized across all blocks."""
        endpoints = np.column_stack([blocks.value_parent_indices(), blocks.flatten()])
        nodes, node_indices = np.unique(endpoints, axis=0, return_inverse=True)
        a, b = node_indices.reshape(-1, 2).T
        parent = np.arange(len(nodes))
        while (parent[a] != parent[b]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[a], parent[b]),
                np.minimum(parent[a], parent[b]),
            )
            parent = parent[parent]
        return type(blocks).from_arrays(
            blocks.offsets, nodes[parent[node_indices.ravel()], 1]
        )

    return (
        edges.groupBy(*block_cols)
        .agg(F.flatten(F.collect_set(F.array("a", "b"))).alias("node"))
        .withColumn("component", label_components("node"))
        .select(*block_cols, F.inline(F.arrays_zip("node", "component")))
        .distinct()
    )


def connected_components_across_blocks(
    edges: DataFrame, graph_cols: Sequence[str], block_col: str
) -> DataFrame:
    """Return ``node`` and ``component`` for each graph, with edges split into consecutive blocks.

    A node may have edges in at most two blocks. Only these boundary nodes are collected at the
    graph level.
    """
    nodes = (
        connected_components_by_block(edges, [*graph_cols, block_col])
        .groupBy(*graph_cols, "node")
        .agg(F.min("component").alias("a"), F.max("component").alias("b"))
    )
    merged_components = connected_components_by_block(
        nodes.filter("a != b"), graph_cols
    ).withColumnRenamed("node", "a")
    joined = join_lookup(nodes, merged_components, [*graph_cols, "a"], "left")
    return joined.select(
        *graph_cols, "node", F.coalesce("component", "a").alias("component")
    )
