"""Data quality rules that a trip row must pass to be published."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripforge.operators import rules
from tripforge.operators.rules import Rules
from tripforge.schema import (
    CORRUPT_RECORD_COL,
    DROPOFF_TIME_COL,
    PICKUP_TIME_COL,
    Schema,
)

# Fields that must be non-null in a valid trip.
REQUIRED_FIELDS = (
    "trip_id",
    PICKUP_TIME_COL,
    DROPOFF_TIME_COL,
    "fare_amount",
    "trip_distance",
)

# Diagnostic columns that follow the trip fields in a quarantined row.
REJECTION_SCHEMA: Schema = {
    CORRUPT_RECORD_COL: "string",
    rules.ERRORS_COL: "array<string>",
    rules.REASON_COL: "string",
}


@dataclass(frozen=True)
class ValidationLimits:
    """Inclusive bounds for the validation rules, with their defaults."""

    passenger_count_min: int = 1
    passenger_count_max: int = 6
    min_trip_distance: float = 0.01
    min_fare_amount: float = 0.0


def build_trip_rules(limits: ValidationLimits) -> Rules:
    """Build the ten trip rules, in the order used by rejection reasons and reports.

    A null value fails only its ``required_`` rule, so a null passenger count is allowed.
    """
    passenger_bounds = (limits.passenger_count_min, limits.passenger_count_max)
    return (
        rules.at_least("fare_non_negative", "fare_amount", limits.min_fare_amount),
        rules.at_least("positive_distance", "trip_distance", limits.min_trip_distance),
        rules.in_range("passenger_count_range", "passenger_count", *passenger_bounds),
        rules.strictly_ordered(
            "pickup_before_dropoff", PICKUP_TIME_COL, DROPOFF_TIME_COL
        ),
        *map(rules.required, REQUIRED_FIELDS),
        rules.must_be_null("schema_corruption", CORRUPT_RECORD_COL),
    )


STANDARD_RULES = build_trip_rules(ValidationLimits())


def valid_rows(
    raw_df: DataFrame, validation_rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the rows that pass every rule, including duplicates, without ``_corrupt_record``."""
    return rules.accepted(raw_df, validation_rules).drop(CORRUPT_RECORD_COL)


def invalid_rows(
    raw_df: DataFrame, validation_rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the rejected rows unchanged, with their failed rules added as an array and a string."""
    return rules.get_rejected_rows(raw_df, validation_rules)
