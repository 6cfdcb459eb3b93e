"""Tests for the generic operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.samples import values
from tripforge.operators import graphs
from tripforge.operators.components import connected_components_across_blocks
from tripforge.operators.lookup import join_lookup
from tripforge.operators.percentiles import exact_percentiles
from tripforge.operators.sampling import mark_exact_sample, sample_per_stratum
from tripforge.sources.tables import create_small_df

EDGES_SCHEMA = {"source": "string", "target": "string", "weight": "bigint"}


def test_join_lookup_matches_null_keys(spark):
    df = create_small_df(
        spark, {"key": "string", "n": "int"}, [("a", 1), (None, 2), ("b", 3)]
    )
    lookup_df = create_small_df(
        spark, {"key": "string", "label": "string"}, [("a", "A"), (None, "none")]
    )
    assert values(join_lookup(df, lookup_df, ["key"], "left"), "n", "label") == [
        (1, "A"),
        (2, "none"),
        (3, None),
    ]


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        "wide": [rng.gauss(0, 1) * 10 ** rng.randint(-6, 9) for _ in range(900)],
        "narrow": [100 + rng.random() / 1000 for _ in range(500)],
        "tied": [rng.choice([0.0, 1.0, 2.5]) for _ in range(400)],
        None: [7.0],
    }
    rows = [
        (key, value) for key, numbers in groups.items() for value in [*numbers, None]
    ]
    fractions = {"least": 0.0, "low": 0.25, "middle": 0.5, "high": 0.95, "most": 1.0}
    df = create_small_df(spark, {"key": "string", "x": "double"}, rows)
    actual = exact_percentiles(df, ["key"], "x", fractions).collect()
    probabilities = list(fractions.values())
    assert {key: stats for key, *stats in actual} == {
        key: pytest.approx(
            [len(numbers), *np.quantile(numbers, probabilities)], rel=1e-12
        )
        for key, numbers in groups.items()
    }


def test_connected_components_span_blocks(spark):
    rng = random.Random(3)
    edges = [(a, a + rng.randint(1, 3)) for a in range(300) if rng.random() < 0.7]
    schema = {"graph": "string", "block": "bigint", "a": "bigint", "b": "bigint"}
    edges_df = create_small_df(spark, schema, [("g", a // 10, a, b) for a, b in edges])
    components_df = connected_components_across_blocks(edges_df, ["graph"], "block")
    assert dict(
        values(components_df, "node", "component")
    ) == brute_force.find_component_roots(edges)


def test_pagerank_matches_brute_force(spark):
    edges = [("a", "b", 3), ("a", "a", 1), ("b", "c", 2), ("b", "a", 2), ("d", "c", 5)]
    ranks_df = graphs.pagerank(create_small_df(spark, EDGES_SCHEMA, edges), 0.3, 1e-7)
    expected = brute_force.pagerank(edges, damping=0.3)
    assert dict(values(ranks_df, "node", "score")) == pytest.approx(expected, abs=1e-7)
    assert values(ranks_df, "node", "weight_out", "weight_in")[:2] == [
        ("a", 4, 3),
        ("b", 4, 3),
    ]


def test_shortest_paths_match_brute_force(spark):
    rng = random.Random(4)
    pairs = rng.sample(list(itertools.permutations("abcdefghi", 2)), 20)
    edge_weights = {pair: rng.randint(1, 4) for pair in pairs}
    edges_df = create_small_df(
        spark, EDGES_SCHEMA, [(*pair, weight) for pair, weight in edge_weights.items()]
    )
    actual = graphs.shortest_paths(edges_df).collect()
    assert {
        (a, b): tuple(path_info) for a, b, *path_info in actual
    } == brute_force.shortest_paths(edge_weights)


def test_exact_sample_meets_quota_regardless_of_partitioning(spark):
    def draw_sample(seed, num_partitions):
        df = spark.range(0, 200_000, 1, num_partitions).withColumn(
            "is_rare", F.col("id") < 10
        )
        marked_df = mark_exact_sample(
            df, "id", lambda n: F.ceil(n / 7), seed, within=["is_rare"]
        )
        assert marked_df.count() == 200_000
        return values(marked_df.filter("is_chosen"), "is_rare", "id")

    baseline = draw_sample(seed=1, num_partitions=2)
    assert Counter(is_rare for is_rare, _ in baseline) == {True: 2, False: 28_570}
    assert baseline == draw_sample(seed=1, num_partitions=7)
    assert baseline != draw_sample(seed=2, num_partitions=2)


def test_stratified_sample_is_uniform_over_distinct_rows(spark):
    # Item 0 has 50 duplicates in each of the 400 strata; they must not bias the sample.
    items = itertools.product(range(400), [*range(10), *[0] * 50])
    df = create_small_df(spark, {"stratum": "int", "item": "int"}, items)
    sample_df = sample_per_stratum(
        df.selectExpr("*", "stratum AS tag"), "stratum", 3, seed=5
    )
    samples_by_stratum = defaultdict(list)
    for stratum, sample_no, stratum_size in values(
        sample_df, "stratum", "sample_no", "stratum_rows"
    ):
        samples_by_stratum[stratum].append((sample_no, stratum_size))
    assert list(samples_by_stratum.values()) == [[(1, 10), (2, 10), (3, 10)]] * 400
    assert Counter(values(sample_df, "item")) == pytest.approx(
        dict.fromkeys(range(10), 120), abs=35
    )
