"""Data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripforge.operators.csv_lines import find_corrupt_lines
from tripforge.plans.silver import current_trips
from tripforge.plans.validation import valid_rows
from tripforge.quality import (
    duplicates,
    plausibility,
    profiling,
    rejections,
    timeliness,
)
from tripforge.quality.files import audit_files
from tripforge.quality.salvage import salvage_trips
from tripforge.quality.suggestions import suggest_rules
from tripforge.schema import (
    BATCH_COL,
    DROPOFF_TIME_COL,
    DROPOFF_COORD_COLUMNS,
    PICKUP_TIME_COL,
    PICKUP_COORD_COLUMNS,
    TRIP_SCHEMA,
)
from tripforge.sources.batch_table import get_batch_date_range, get_last_week_start
from tripforge.sources.bronze import is_record
from tripforge.sources.tables import read_table
from tripforge.sources.workspace import materialize


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every source file for corrupt lines and header changes.

    One row per file. Fields are read by position, so a ``header_status`` of reordered or different
    may mean values are in the wrong columns even if no line is corrupt.
    """
    return audit_files(read_table(spark, data_dir, "bronze_lines"))


def salvage_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid trips from corrupt lines and list the repairs applied to each.

    One row per trip; ``part_no`` distinguishes records that were concatenated on one line.
    """
    lines_df = read_table(spark, data_dir, "bronze_lines").filter(is_record())
    return salvage_trips(
        materialize(find_corrupt_lines(lines_df, TRIP_SCHEMA), "bad-records")
    )


def rule_profile_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how many rows each configured profile of validation limits would accept or reject.

    One row per profile and batch. ``newly_rejected`` and ``newly_accepted`` are relative to the
    standard limits.
    """
    profiles_df = read_table(spark, data_dir, "rule_profiles")
    return rejections.evaluate_limit_profiles(
        read_table(spark, data_dir, "trips_raw"), profiles_df
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts and fares against the quarantined, superseded and published totals.

    One row per batch, in which the three categories sum to the raw totals.
    """
    return rejections.reconcile_layers(read_table(spark, data_dir, "trips_raw"))


def vendor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the vendors in each batch by rejection rate.

    One row per batch and vendor. Rank 1 has the lowest rate, and ``top_rule`` is the rule that
    the vendor fails most often.
    """
    return rejections.build_vendor_scorecard(read_table(spark, data_dir, "trips_raw"))


def rule_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of rules that fail on the same rows.

    One row per pair. An ``overlap`` near 1 suggests a shared root cause or a redundant rule.
    """
    return rejections.compute_rule_cooccurrence(
        read_table(spark, data_dir, "trips_raw")
    )


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rejected trip has a valid version as of the latest batch.

    One row per trip ID. Its ``status`` is open, repaired, same_batch or accepted_before.
    """
    raw_df = read_table(spark, data_dir, "trips_raw")
    return rejections.track_rejection_resolution(
        raw_df, as_of=get_batch_date_range(raw_df)[1]
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 rejected rows per combination of failed rules for manual review.

    Rows are deduplicated so that a retry storm does not dominate the sample. ``stratum_rows`` is
    the number of distinct rows with that rejection reason.
    """
    return rejections.sample_rejected_rows(read_table(spark, data_dir, "trips_raw"))


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate trip IDs and the columns in which their rows differ.

    The ``kind`` is copies if all rows match, which is harmless, and conflict if deduplication has
    to choose between versions.
    """
    return duplicates.repeated_ids(read_table(spark, data_dir, "trips_raw"))


def double_billed_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trips that appear to be one ride billed under multiple IDs.

    Matching trips share vendor, route and distance, with pickup and dropoff times each within two
    minutes. One row per trip in a group; the earliest trip is flagged as the one to keep.
    """
    columns = [
        "trip_id",
        PICKUP_TIME_COL,
        DROPOFF_TIME_COL,
        "fare_amount",
        *duplicates.RIDE_MATCH_KEYS,
    ]
    trips_df = current_trips(read_table(spark, data_dir, "trips_raw"), columns)
    return duplicates.find_double_billed_trips(trips_df)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every trip column in every batch.

    One row per batch and column, computed over all raw rows: null count, exact distinct count,
    numeric min, max and mean, and maximum string length.
    """
    return profiling.profile_columns(read_table(spark, data_dir, "trips_raw"))


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor, zone, payment and trip-type values that are not in the configured lists.

    One row per column and value. ``suggested_code`` is set where only case or padding differs.
    """
    known_codes_df = read_table(spark, data_dir, "known_codes")
    return profiling.find_unknown_codes(
        read_table(spark, data_dir, "trips_raw"), known_codes_df
    )


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each batch's fare and distance distributions against the previous week.

    One row per batch and feature. A population stability index (``psi``) above about 0.2 usually
    indicates a significant shift, such as a new tariff.
    """
    return profiling.compute_drift(valid_rows(read_table(spark, data_dir, "trips_raw")))


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid trips with an implausible duration, speed, date, location, distance or tip.

    One row per flagged current trip, with all its ``flags``.
    """
    endpoint_cols = (
        PICKUP_TIME_COL,
        DROPOFF_TIME_COL,
        *PICKUP_COORD_COLUMNS,
        *DROPOFF_COORD_COLUMNS,
    )
    columns = ["trip_id", BATCH_COL, *endpoint_cols, "trip_distance", "tip_amount"]
    return plausibility.find_implausible_trips(
        current_trips(read_table(spark, data_dir, "trips_raw"), columns)
    )


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fare-per-mile outliers within each vendor and distance band.

    One row per trip more than three interquartile ranges outside its group's exact quartiles.
    """
    columns = ["trip_id", "vendor_id", "trip_distance", "fare_amount"]
    trips_df = current_trips(read_table(spark, data_dir, "trips_raw"), columns)
    return plausibility.find_fare_outliers(trips_df)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's arrival lag distribution, to show when a day's data is complete.

    One row per vendor and ``lag_days``, counting each trip at its first valid arrival.
    """
    return timeliness.compute_arrival_lags(
        valid_rows(read_table(spark, data_dir, "trips_raw"))
    )


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of two hours or more in which a vendor has no valid trip.

    One row per gap, from the last pickup before it to the first after. For a high-volume vendor,
    a gap suggests data loss.
    """
    raw_df = read_table(spark, data_dir, "trips_raw")
    return timeliness.find_feed_gaps(valid_rows(raw_df), *get_batch_date_range(raw_df))


def suggest_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer candidate rules from older batches and evaluate them on the last week of batches.

    One row per rule: a ``condition`` that can be copied into the settings, counts of the rows it
    would reject, and whether it generalizes to the holdout batches (``holds_up``).
    """
    raw_df = read_table(spark, data_dir, "trips_raw")
    return suggest_rules(
        raw_df, read_table(spark, data_dir, "known_codes"), get_last_week_start(raw_df)
    )
