"""PageRank and shortest paths over weighted edges ``source, target, weight`` between named nodes.

Both run iterative joins against edges that are prepared once, and truncate their lineage by
writing to the shared directory.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.operators.lookup import join_lookup
from tripforge.sources.workspace import cached, scratch_tables

_STEPS_PER_ROUND = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its ``weight_out``, ``weight_in`` and PageRank ``score``.

    The score is the stationary probability of a random walk that follows an edge, chosen by weight,
    with probability ``damping``. Otherwise, or at a dangling node, it jumps to a random node.
    Iteration stops once a round of steps changes the scores by less than ``tolerance`` (L1 norm).

    Iterations use numeric IDs instead of node names, which can be long. Every join is a sort-merge
    join: without hints, Spark would broadcast the edges or scores through the driver at every step.
    """
    with scratch_tables(edges.sparkSession, "pagerank") as scratch:
        edges = scratch.store(edges)
        endpoints_expr = "stack(2, source, weight, 0L, target, 0L, weight) AS (node, weight_out, weight_in)"
        weight_sums = (F.sum(name).alias(name) for name in ("weight_out", "weight_in"))
        nodes = edges.selectExpr(endpoints_expr).groupBy("node").agg(*weight_sums)
        nodes = scratch.store(nodes.withColumn("id", F.monotonically_increasing_id()))
        num_nodes, num_non_dangling = nodes.agg(
            F.count("*"), F.expr("count_if(weight_out > 0)")
        ).first()
        uniform_prob = 1 / max(num_nodes, 1)
        scores = nodes.select("id", "weight_out", F.lit(uniform_prob).alias("score"))
        propagated_mass, delta = damping * num_non_dangling * uniform_prob, 1.0

        transitions = scratch.store(_steps(edges, nodes, damping))
        while num_nodes and delta >= tolerance:
            new_scores = _propagate_scores(
                scores, transitions, jump=(1 - propagated_mass) * uniform_prob
            )
            old_scores = scores.withColumnRenamed("score", "old")
            scores = scratch.store(old_scores.join(new_scores.hint("merge"), "id"))
            total_mass, non_dangling_mass, delta = scores.selectExpr(
                "sum(score)",
                "sum(IF(weight_out > 0, score, 0))",
                "sum(abs(score - old))",
            ).first()
            scores = scores.withColumn("score", F.col("score") / total_mass).drop("old")
            propagated_mass = damping * non_dangling_mass / total_mass
        return scratch.result(
            nodes.join(scores.drop("weight_out").hint("merge"), "id").drop("id")
        )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path from each ``source`` to every other reachable ``target``.

    Weights are positive integers, one per pair of nodes. ``cost`` is the minimum total weight,
    ``hops`` the fewest edges that achieve it, and ``weight`` the direct edge's weight, if any.

    Runs Bellman-Ford for all sources at once. Each iteration extends only the paths improved by
    the previous one, and stores only its own improvements.
    """
    with scratch_tables(edges.sparkSession, "shortest-paths") as scratch:
        edges = scratch.store(edges)
        direct_edges = edges.filter("source != target")
        frontiers = [
            direct_edges.selectExpr(
                "source", "target", "bigint(weight) AS cost", "1 AS hops"
            )
        ]
        with cached(
            direct_edges.withColumnRenamed("source", "via").repartition("via")
        ) as next_hops:
            while not frontiers[-1].isEmpty():
                extended_paths = (
                    frontiers[-1]
                    .withColumnRenamed("target", "via")
                    .join(next_hops, "via")
                    .filter("source != target")
                    .selectExpr(
                        "source", "target", "cost + weight AS cost", "hops + 1 AS hops"
                    )
                )
                improved_paths = _select_best_paths(
                    [*frontiers, extended_paths]
                ).filter(F.col("hops") > len(frontiers))
                frontiers.append(scratch.store(improved_paths))
        return scratch.result(
            _select_best_paths(frontiers).join(edges, ["source", "target"], "left")
        )


def _steps(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute transition probabilities. Zero-probability self-loops keep all nodes in each step's result."""
    sources = nodes.selectExpr("node AS source", "id AS source_id", "weight_out").hint(
        "merge"
    )
    targets = nodes.selectExpr("node AS target", "id AS target_id").hint("merge")
    indexed_edges = join_lookup(
        join_lookup(edges, sources, ["source"]), targets, ["target"]
    )
    probability = (damping * F.col("weight") / F.col("weight_out")).alias("chance")
    self_loops = nodes.selectExpr("id AS source_id", "id AS target_id", "0D AS chance")
    return indexed_edges.select("source_id", "target_id", probability).union(self_loops)


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, jump: float
) -> DataFrame:
    """Propagate scores for one round, with one shuffle per step and no action in between.

    All steps reuse the round's shuffle of ``transitions``. Unlike a cache, the shuffle output is
    read by only as many tasks as its size requires.
    """
    for _ in range(_STEPS_PER_ROUND):
        scores = (
            transitions.join(
                scores.selectExpr("id AS source_id", "score").hint("merge"), "source_id"
            )
            .groupBy(F.col("target_id").alias("id"))
            .agg((F.sum(F.col("score") * F.col("chance")) + jump).alias("score"))
        )
    return scores


def _select_best_paths(path_dfs: list[DataFrame]) -> DataFrame:
    paths_by_pair = reduce(DataFrame.union, path_dfs).groupBy("source", "target")
    best_paths = paths_by_pair.agg(F.min(F.struct("cost", "hops")).alias("way"))
    return best_paths.select("source", "target", "way.*")
