"""Prepare very large inputs for sketch-based aggregations."""

from pyspark.sql import DataFrame

_MAX_PARTIAL_SKETCHES = 10_000


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the number of partitions without a shuffle.

    Each task builds a partial sketch per group, and a single task merges all of a group's
    sketches. With a million input splits, that merge would take far longer than the scan.
    """
    return df.coalesce(_MAX_PARTIAL_SKETCHES)
