"""Brute-force reference implementations of the graph algorithms."""

import itertools
from collections.abc import Hashable, Iterable, Mapping

import numpy as np


def find_component_roots(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components: dict[Hashable, frozenset] = {}
    for a, b in edges:
        merged = frozenset({a, b}).union(components.get(a, ()), components.get(b, ()))
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def pagerank(
    edges: list[tuple[str, str, int]], damping: float = 0.85
) -> dict[str, float]:
    """Compute PageRank scores by solving the linear system directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )
    return dict(zip(nodes, scores, strict=True))


def shortest_paths(
    edge_costs: Mapping[tuple[str, str], int],
) -> dict[tuple[str, str], tuple]:
    """Return (minimum cost, hop count, direct cost) for each reachable pair using Floyd-Warshall.

    Ties on cost are broken by the fewest hops.
    """
    best = {pair: (cost, 1) for pair, cost in edge_costs.items()}
    nodes = sorted({node for pair in edge_costs for node in pair})
    for via, a, b in itertools.product(nodes, repeat=3):
        if a != b and (a, via) in best and (via, b) in best:
            candidate = (
                best[a, via][0] + best[via, b][0],
                best[a, via][1] + best[via, b][1],
            )
            best[a, b] = min(candidate, best.get((a, b), candidate))
    return {
        pair: (*cost_and_hops, edge_costs.get(pair))
        for pair, cost_and_hops in best.items()
    }
