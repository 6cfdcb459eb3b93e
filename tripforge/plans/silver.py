"""Silver layer: valid, deduplicated trips with derived features.

Deduplication keeps the version with the latest dropoff, breaking ties by the greatest remaining
columns in table order. Validation runs first, so an invalid resend never replaces a valid trip.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.functions.times import MINUTE, seconds_between, utc_date, utc_hour
from tripforge.operators.latest import keep_latest
from tripforge.operators.rules import Rules
from tripforge.plans.validation import STANDARD_RULES, valid_rows
from tripforge.schema import (
    BATCH_COL,
    DROPOFF_TIME_COL,
    PICKUP_TIME_COL,
    TRIP_SCHEMA,
    Schema,
)

FEATURE_SCHEMA: Schema = {
    "trip_duration_minutes": "double",
    "route_date": "date",
    "pickup_hour": "integer",
    "trip_speed_estimate": "double",
    "fare_per_mile": "double",
}
SILVER_SCHEMA: Schema = {BATCH_COL: "date", **TRIP_SCHEMA, **FEATURE_SCHEMA}

# Categorical codes that arrive in mixed case and are normalized to upper case in silver.
CATEGORY_COLUMNS = ("payment_type", "trip_type")

# Longer trips are valid, but duration analyses treat them as outliers (meters left running).
MAX_PLAUSIBLE_MINUTES = 480


def duration_seconds() -> Column:
    """Return seconds from pickup to dropoff, each truncated to the second; 0 within the same second."""
    return seconds_between(PICKUP_TIME_COL, DROPOFF_TIME_COL)


def duration_minutes() -> Column:
    """Return the trip duration in minutes."""
    return duration_seconds() / MINUTE


def has_plausible_duration() -> Column:
    """Return whether the trip lasted between one minute and eight hours, inclusive."""
    return duration_seconds().between(MINUTE, MAX_PLAUSIBLE_MINUTES * MINUTE)


def route_date() -> Column:
    """Return the UTC pickup date, regardless of when the trip ended or was ingested."""
    return utc_date(PICKUP_TIME_COL)


def pickup_hour() -> Column:
    """Return the pickup's hour of the day in UTC."""
    return utc_hour(PICKUP_TIME_COL)


def speed() -> Column:
    """Return the speed in miles per hour; null if the distance is not positive or the duration is 0."""
    return F.try_divide(_positive_distance(), duration_minutes() / 60)


def fare_per_mile() -> Column:
    """Return the fare divided by the distance; null if the distance is not positive."""
    return F.col("fare_amount") / _positive_distance()


def _positive_distance() -> Column:
    return F.expr("IF(trip_distance > 0, trip_distance, NULL)")


def with_features(trips: DataFrame) -> DataFrame:
    """Upper-case the categories and add the features, skipping any whose input columns are missing."""
    feature_specs = (
        (
            "trip_duration_minutes",
            duration_minutes,
            {PICKUP_TIME_COL, DROPOFF_TIME_COL},
        ),
        ("route_date", route_date, {PICKUP_TIME_COL}),
        ("pickup_hour", pickup_hour, {PICKUP_TIME_COL}),
        (
            "trip_speed_estimate",
            speed,
            {PICKUP_TIME_COL, DROPOFF_TIME_COL, "trip_distance"},
        ),
        ("fare_per_mile", fare_per_mile, {"fare_amount", "trip_distance"}),
    )
    available_cols = set(trips.columns)
    derived_cols = {
        name: F.upper(name) for name in CATEGORY_COLUMNS if name in available_cols
    }
    derived_cols |= {
        name: derive()
        for name, derive, input_cols in feature_specs
        if input_cols <= available_cols
    }
    return trips.withColumns(derived_cols)


def batch_trips(
    raw_df: DataFrame,
    columns: Sequence[str] | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the latest valid row for each trip in each batch, with source values unchanged.

    Pass only the required ``columns`` to reduce the data scanned and shuffled.
    """
    return keep_latest(
        valid_rows(raw_df, rules), ["trip_id", BATCH_COL], [DROPOFF_TIME_COL], columns
    )


def current_trips(
    raw_df: DataFrame,
    columns: Sequence[str] | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the latest valid row for each trip across batches; dropoff ties go to the later batch."""
    return keep_latest(
        valid_rows(raw_df, rules), ["trip_id"], [DROPOFF_TIME_COL], columns
    )


def silver_rows(
    raw_df: DataFrame,
    columns: Sequence[str] | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Build silver rows from raw rows: ``batch_trips`` with derived features."""
    return with_features(batch_trips(raw_df, columns, rules))
