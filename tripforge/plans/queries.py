"""Read-only queries for inspecting individual steps of the daily pipeline on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.operators import rules
from tripforge.plans.silver import (
    CATEGORY_COLUMNS,
    FEATURE_SCHEMA,
    batch_trips,
    silver_rows,
)
from tripforge.plans.validation import STANDARD_RULES, invalid_rows, valid_rows
from tripforge.schema import BATCH_COL
from tripforge.sources.tables import read_table


def validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every row with all the rules that it fails.

    Each raw row is returned once, with ``validation_errors`` in rule order and ``is_valid``.
    """
    return rules.with_validation_results(
        read_table(spark, data_dir, "trips_raw"), STANDARD_RULES
    )


def split_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows before deduplication."""
    return valid_rows(read_table(spark, data_dir, "trips_raw"))


def split_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that would be quarantined, with their rejection reasons."""
    return invalid_rows(read_table(spark, data_dir, "trips_raw"))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rejected row and failed rule, for inspecting violations by rule."""
    violations = split_invalid(spark, data_dir).withColumn(
        "rule_name", F.explode(rules.ERRORS_COL)
    )
    return violations.drop(rules.ERRORS_COL, rules.REASON_COL)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's valid rows, invalid rows and failures per rule.

    A row is counted under every rule that it fails, so the per-rule counts can sum to more than
    the number of invalid rows.
    """
    raw_df = read_table(spark, data_dir, "trips_raw")
    return raw_df.groupBy(BATCH_COL).agg(*rules.failure_counts(STANDARD_RULES))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each trip in each batch, with source values unchanged."""
    return batch_trips(read_table(spark, data_dir, "trips_raw"))


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's five derived silver features and its upper-cased categories."""
    trips = silver_rows(read_table(spark, data_dir, "trips_raw"))
    return trips.select(BATCH_COL, "trip_id", *FEATURE_SCHEMA, *CATEGORY_COLUMNS)
