"""Cross-batch jobs and reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.history import changes
from tripforge.history.current import CurrentTrips, TripSummary, daily_revenue
from tripforge.operators.lookup import join_lookup
from tripforge.plans.silver import batch_trips
from tripforge.schema import (
    BATCH_COL,
    DROPOFF_TIME_COL,
    MESSAGE_FIELDS,
    PICKUP_TIME_COL,
)
from tripforge.sources.batch_table import count_rows_by_batch, in_batches
from tripforge.sources.tables import read_table
from tripforge.sources.workspace import new_work_path


def upsert_current_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current trips from the older batches, then upsert the latest two one at a time.

    Returns one row per trip with its raw values and ``first_batch_date``, its first valid batch.
    """
    trips = CurrentTrips(spark, new_work_path(spark, "current-trips"))
    for delivery_df in _split_deliveries(
        read_table(spark, data_dir, "trips_raw"), single_batches=2
    ):
        trips.merge(delivery_df)
    return trips.as_sent()


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily vendor revenue incrementally and flag the rows changed by the latest batch.

    Returns one row per route date and vendor. Unlike in the per-batch gold table, a revised trip
    counts once. Only the date partitions affected by the latest batch are rewritten.
    """
    work_dir = new_work_path(spark, "running-revenue")
    trips = CurrentTrips(spark, f"{work_dir}/trips")
    revenue = TripSummary(trips, f"{work_dir}/revenue", daily_revenue)
    older_df, latest_df = _split_deliveries(
        read_table(spark, data_dir, "trips_raw"), single_batches=1
    )

    revenue.apply(older_df)
    before_df = revenue.table.read().withColumn("changed", F.lit(False))
    revenue.apply(latest_df)
    after_df = revenue.table.read()
    return join_lookup(after_df, before_df, after_df.columns, "left").fillna(
        {"changed": True}
    )


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published version of each trip with its effective batch dates (SCD Type 2).

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current version.
    """
    raw_df = read_table(spark, data_dir, "trips_raw")
    return changes.build_version_history(
        batch_trips(raw_df, [BATCH_COL, *MESSAGE_FIELDS])
    )


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which published trips the redelivered batches would add, remove or change.

    Returns one row per batch and trip that differs, for reviewing a redelivery before a rerun.
    """
    resent_df = read_table(spark, data_dir, "trips_resent")
    original_df = read_table(spark, data_dir, "trips_raw").filter(
        in_batches(count_rows_by_batch(resent_df))
    )
    return changes.diff_deliveries(batch_trips(original_df), batch_trips(resent_df))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each day's revenue was restated by late-arriving and revised trips.

    Returns one row per route date and batch that changed it, with the as-of totals and the delta.
    """
    fields = [BATCH_COL, "trip_id", PICKUP_TIME_COL, DROPOFF_TIME_COL, "fare_amount"]
    return changes.compute_restatements(
        batch_trips(read_table(spark, data_dir, "trips_raw"), fields)
    )


def _split_deliveries(raw_df: DataFrame, single_batches: int) -> list[DataFrame]:
    """Return one DataFrame of all older batches, then one for each of the latest ``single_batches``."""
    newest_first = list(reversed(count_rows_by_batch(raw_df)))
    recent_batches = (newest_first[i : i + 1] for i in reversed(range(single_batches)))
    return [
        raw_df.filter(in_batches(dates))
        for dates in (newest_first[single_batches:], *recent_batches)
    ]
