"""Approximate percentiles and frequent routes over valid rows, in one pass and bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.operators.sketching import coalesce_for_sketching
from tripforge.plans.silver import with_features
from tripforge.schema import ROUTE_COLUMNS

FEATURES = ("fare_amount", "trip_distance", "fare_per_mile", "trip_duration_minutes")

# The relative rank error of an estimate is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# Pre-merge partial sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def estimate_feature_percentiles(
    valid_df: DataFrame, percentiles: Sequence[int] = (1, 50, 90, 99)
) -> DataFrame:
    """Estimate ``percentiles`` of each of the ``FEATURES`` per vendor, to tune validation limits."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = (
        F.percentile_approx(c, quantiles, _RANK_ACCURACY).alias(c) for c in FEATURES
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        coalesce_for_sketching(with_features(valid_df))
        .groupBy("vendor_id")
        .agg(F.count("*").alias("row_count"), *estimates)
        .unpivot(["vendor_id", "row_count"], list(FEATURES), "feature", "estimates")
        .select("*", F.explode(by_percentile).alias("percentile", "estimate"))
        .select("vendor_id", "feature", "percentile", "row_count", "estimate")
    )


def find_frequent_routes(valid_df: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Return all routes with a row share of at least ``1 / inverse_support``, none below half that.

    A frequent-items sketch tracks a fixed number of routes regardless of cardinality. Its error is
    under a fifth of the support threshold, so the cutoff is set midway between the two bounds.
    """
    max_items_tracked = 20 * inverse_support
    # Length-prefix the pickup zone so the key can be split whatever characters the zones contain.
    route_key = "concat(length(pickup_zone), ':', pickup_zone, dropoff_zone)"
    sketch_df = (
        valid_df.dropna(subset=ROUTE_COLUMNS)
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate({route_key}, {max_items_tracked})"),
            F.count("*"),
        )
        .toDF("group", "sketch", "rows")
        # Combining zero sketches fails, so group by a constant: empty input then yields no groups.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})"), F.sum("rows")
        )
        .toDF("group", "sketch", "total_rows")
    )
    zone_names = F.substr("item", F.instr("item", ":") + 1)
    pickup_length = F.substring_index("item", ":", 1).cast("int")
    return (
        sketch_df.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * inverse_support}))",
            "total_rows",
        )
        .filter(F.col("count") >= 0.75 * F.col("total_rows") / inverse_support)
        .select(
            F.left(zone_names, pickup_length).alias("pickup_zone"),
            F.substr(zone_names, pickup_length + 1).alias("dropoff_zone"),
            F.col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
