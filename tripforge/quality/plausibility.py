"""Detect implausible values and fare outliers among trips that pass validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.functions.geo import great_circle_miles
from tripforge.functions.labels import get_matching_labels
from tripforge.operators.lookup import join_lookup
from tripforge.operators.percentiles import exact_percentiles
from tripforge.plans import silver
from tripforge.schema import BATCH_COL, DROPOFF_COORD_COLUMNS, PICKUP_COORD_COLUMNS

# Flags are reported in this order. A mile in under 36 seconds is over 100 mph.
IMPLAUSIBILITY_CONDITIONS = {
    "too_long": f"duration_seconds > {silver.MAX_PLAUSIBLE_MINUTES} * 60",
    "too_fast": "36 * trip_distance > duration_seconds",
    "future_pickup": f"route_date > {BATCH_COL}",
    "no_position": "straight_miles IS NULL",
    "shorter_than_straight": "trip_distance < 0.9 * straight_miles",
    "negative_tip": "tip_amount < 0",
}


def find_implausible_trips(trips_df: DataFrame) -> DataFrame:
    """Return trips that match any of the ``IMPLAUSIBILITY_CONDITIONS``."""
    metrics = {
        "duration_seconds": silver.duration_seconds(),
        "straight_miles": great_circle_miles(
            PICKUP_COORD_COLUMNS, DROPOFF_COORD_COLUMNS
        ),
    }
    return (
        trips_df.withColumns({**metrics, "route_date": silver.route_date()})
        .filter(" OR ".join(IMPLAUSIBILITY_CONDITIONS.values()))
        .select(
            "trip_id",
            BATCH_COL,
            *metrics,
            get_matching_labels(IMPLAUSIBILITY_CONDITIONS).alias("flags"),
        )
    )


def find_fare_outliers(
    trips_df: DataFrame, min_group_size: int = 10, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return trips whose fare per mile is more than ``iqr_multiplier`` IQRs below Q1 or above Q3.

    Quartiles are computed per vendor and trip distance, rounded down to whole miles.
    """
    group_keys = ["vendor_id", "mile_band"]
    rates_df = trips_df.select(
        "trip_id",
        "vendor_id",
        F.floor("trip_distance").alias("mile_band"),
        silver.fare_per_mile().alias("fare_per_mile"),
    )
    quartiles_df = exact_percentiles(
        rates_df, group_keys, "fare_per_mile", {"q1": 0.25, "q3": 0.75}
    )
    rate = F.col("fare_per_mile")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = iqr_multiplier * (q3 - q1)
    return (
        join_lookup(
            rates_df,
            quartiles_df.filter(F.col("value_count") >= min_group_size),
            group_keys,
        )
        .drop("value_count")
        .withColumn(
            "side", F.when(rate > q3 + margin, "high").when(rate < q1 - margin, "low")
        )
        .filter("side IS NOT NULL")
    )
