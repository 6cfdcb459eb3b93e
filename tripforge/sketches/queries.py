"""Approximate queries over the trips in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripforge.plans.validation import valid_rows
from tripforge.sketches.distinct import DistinctTripSketches
from tripforge.sketches.distributions import (
    estimate_feature_percentiles,
    find_frequent_routes,
)
from tripforge.sketches.resends import ResendBloomFilters
from tripforge.sources.tables import read_table
from tripforge.sources.workspace import new_work_path


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch, rolling 7-day and cumulative distinct trips from stored sketches.

    Returns one row per batch. The standard error is below 1%, and old batches are not rescanned.
    """
    sketches = DistinctTripSketches(spark, new_work_path(spark, "trip-sketches"))
    sketches.add(valid_rows(read_table(spark, data_dir, "trips_raw")))
    return sketches.estimates()


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of fare, distance, duration and fare per mile for each vendor.

    Returns one row per vendor, feature and percentile, for tuning the validation limits.
    """
    return estimate_feature_percentiles(
        valid_rows(read_table(spark, data_dir, "trips_raw"))
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent routes without keeping a count for every rare or free-text zone.

    Returns every route with at least 0.2% of the rows, and none with less than 0.1%.
    """
    return find_frequent_routes(valid_rows(read_table(spark, data_dir, "trips_raw")))


def approx_resent_trip_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip IDs that probably appeared in an earlier batch, using stored Bloom filters.

    Returns one row per batch and candidate ID, with no false negatives and a false positive rate
    below 1%.
    """
    raw_df = read_table(spark, data_dir, "trips_raw")
    bloom_filters = ResendBloomFilters(
        spark, new_work_path(spark, "id-filters"), capacity=raw_df.count()
    )
    bloom_filters.remember(raw_df)
    return bloom_filters.screen(raw_df)
