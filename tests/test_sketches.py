"""Tests comparing sketch estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.comparison import run_shared_sql
from tests.samples import DAY_2, DAY_3, table, trip, values
from tripforge.plans.silver import with_features
from tripforge.plans.validation import valid_rows
from tripforge.schema import BATCH_COL
from tripforge.sketches import queries
from tripforge.sketches.distinct import DistinctTripSketches
from tripforge.sketches.distributions import FEATURES, find_frequent_routes
from tripforge.sketches.resends import ResendBloomFilters
from tripforge.sources.tables import read_table


def exact(data_dir, query):
    return [tuple(row.values()) for row in run_shared_sql(data_dir, query).to_pylist()]


def test_cumulative_distinct_count_uses_stored_sketches(spark, tmp_path):
    sketches = DistinctTripSketches(spark, str(tmp_path))
    sketches.add(table(spark, [trip("a"), trip("b"), trip("b")]))
    for _ in range(2):
        sketches.add(
            table(spark, [trip(trip_id, batch_date=DAY_2) for trip_id in "bc"])
        )
    assert values(sketches.estimates(), "valid_rows", "trips_to_date") == [
        (2, 3),
        (3, 2),
    ]


def test_approx_percentiles_are_within_rank_error(spark, medium_data):
    groups = defaultdict(list)
    features_df = with_features(valid_rows(read_table(spark, medium_data, "trips_raw")))
    for vendor, *features in features_df.select("vendor_id", *FEATURES).collect():
        for name, value in zip(FEATURES, features, strict=True):
            groups[vendor, name].append(value)

    quantiles = queries.approx_feature_quantiles(spark, medium_data).collect()
    assert len(quantiles) == 4 * len(groups)
    for vendor, feature, percentile, size, estimate in quantiles:
        sorted_values = sorted(groups[vendor, feature])
        assert size == len(sorted_values) and estimate in sorted_values
        assert (
            bisect_left(sorted_values, estimate)
            <= (percentile / 100 + 0.002) * size + 1
        )
        assert (
            bisect_right(sorted_values, estimate)
            >= (percentile / 100 - 0.002) * size - 1
        )


def test_finds_frequent_routes_when_cardinality_exceeds_sketch_capacity(spark):
    routes_df = spark.range(300_000).selectExpr(
        "IF(id % 400 = 0, '1:a', string(id)) AS pickup_zone", "':b' AS dropoff_zone"
    )
    assert find_frequent_routes(routes_df).collect() == [
        ("1:a", ":b", pytest.approx(750, abs=300), 300_000)
    ]
    assert (
        find_frequent_routes(routes_df.filter("pickup_zone = 'nowhere'")).collect()
        == []
    )


def test_resend_screen_has_no_false_negatives_and_few_false_positives(
    spark, medium_data
):
    from_clause = "FROM trips_raw WHERE trip_id IS NOT NULL AND _corrupt_record IS NULL"
    pair_counts = Counter(
        exact(medium_data, f"SELECT batch_date, trip_id {from_clause}")
    )
    first_batch_by_id = {
        trip_id: batch for batch, trip_id in sorted(pair_counts, reverse=True)
    }
    resent = {
        (batch, trip_id)
        for batch, trip_id in pair_counts
        if batch > first_batch_by_id[trip_id]
    }

    flagged_rows = queries.approx_resent_trip_screen(spark, medium_data).collect()
    flagged_counts = {
        (batch, trip_id): row_count for batch, trip_id, row_count in flagged_rows
    }
    assert (
        flagged_counts.items() <= pair_counts.items()
        and resent <= flagged_counts.keys()
    )
    assert (
        len(flagged_counts) - len(resent) <= 5 + (len(pair_counts) - len(resent)) / 100
    )
    assert min(flagged_counts)[0] > min(pair_counts)[0]


def test_new_batch_is_screened_against_stored_bloom_filters(spark, tmp_path):
    bloom_filters = ResendBloomFilters(spark, str(tmp_path), capacity=100)
    bloom_filters.remember(table(spark, [trip("a"), trip("b", batch_date=DAY_2)]))
    incoming_df = table(
        spark, [trip(trip_id, batch_date=DAY_3) for trip_id in "aacc"] + [trip("b")]
    )
    assert values(
        bloom_filters.screen(incoming_df), BATCH_COL, "trip_id", "row_count"
    ) == [(DAY_3, "a", 2)]

    larger_filters = ResendBloomFilters(spark, str(tmp_path), capacity=10**6)
    larger_filters.remember(table(spark, [trip("c", batch_date=DAY_2)]))
    assert values(larger_filters.screen(incoming_df), "trip_id") == ["a", "c"]
