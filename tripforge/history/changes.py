"""Change tracking for published trips across deliveries. Inputs have one row per batch and trip.

This also bounds the window partition size: a trip has at most one row per calendar day, regardless
of how many duplicates were sent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripforge.functions.amounts import Total
from tripforge.functions.labels import get_matching_labels
from tripforge.plans.silver import route_date
from tripforge.schema import BATCH_COL, DROPOFF_TIME_COL, MESSAGE_FIELDS, TRIP_SCHEMA


def build_version_history(trips: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each trip, using batch dates for the validity intervals.

    Resending an unchanged record does not create a new version.
    """
    trip_window = Window.partitionBy("trip_id").orderBy(BATCH_COL)
    payload = F.struct(*MESSAGE_FIELDS)
    valid_to = F.lead(BATCH_COL).over(trip_window)
    return (
        trips.withColumn(
            "is_resend", payload.eqNullSafe(F.lag(payload).over(trip_window))
        )
        .filter("NOT is_resend")
        .select(
            "trip_id",
            F.row_number().over(trip_window).alias("version_no"),
            F.col(BATCH_COL).alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            "vendor_id",
            DROPOFF_TIME_COL,
            "fare_amount",
            "tip_amount",
        )
    )


def diff_deliveries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the trips added, removed or changed from ``old`` to ``new``, with the changed columns."""
    value_cols = [name for name in TRIP_SCHEMA if name != "trip_id"]
    join_keys = ["trip_id", BATCH_COL]
    before = old.select(*join_keys, F.struct(value_cols).alias("old"))
    after = new.select(*join_keys, F.struct(value_cols).alias("new"))

    added_or_removed = F.when(F.isnull("old"), "added").when(F.isnull("new"), "removed")
    changed_cols = get_matching_labels(
        {name: f"old.{name} IS DISTINCT FROM new.{name}" for name in value_cols}
    )
    return (
        before.join(after, join_keys, "full")
        .filter("old IS DISTINCT FROM new")
        .select(
            BATCH_COL,
            "trip_id",
            added_or_removed.otherwise("changed").alias("change_type"),
            F.when(added_or_removed.isNull(), changed_cols)
            .otherwise(F.array())
            .alias("changed_columns"),
            F.col("old.fare_amount").alias("old_fare"),
            F.col("new.fare_amount").alias("new_fare"),
        )
    )


def compute_restatements(trips: DataFrame) -> DataFrame:
    """Compute each route date's trip count and total fare as of every batch that changed them.

    To avoid recomputing totals for each batch, a version that becomes current emits a delta for
    itself and a retraction for its predecessor. The totals are the running sums of those deltas.
    """
    trip_window = Window.partitionBy("trip_id").orderBy(BATCH_COL)
    deltas_expr = "stack(2, day, 1, fare_amount, old_day, -1, -old_fare) AS (route_date, trips, fare)"
    batch_deltas = (
        trips.withColumn(
            "takes_lead",
            F.col(DROPOFF_TIME_COL) == F.max(DROPOFF_TIME_COL).over(trip_window),
        )
        .filter("takes_lead")
        .select(
            BATCH_COL,
            "fare_amount",
            route_date().alias("day"),
            F.lag(route_date()).over(trip_window).alias("old_day"),
            F.lag("fare_amount").over(trip_window).alias("old_fare"),
        )
        .selectExpr(BATCH_COL, deltas_expr)
        .filter("route_date IS NOT NULL")
        .groupBy("route_date", BATCH_COL)
        .agg(
            F.sum("trips").alias("count_change"),
            Total.of("fare").or_zero().alias("fare"),
        )
    )

    cumulative_window = Window.partitionBy("route_date").orderBy(BATCH_COL)
    fare_delta = Total.stored("fare")
    running_total = fare_delta.summed(cumulative_window)
    return batch_deltas.select(
        "route_date",
        BATCH_COL,
        F.sum("count_change").over(cumulative_window).alias("trip_count"),
        running_total.money().alias("total_fare"),
        "count_change",
        F.round(running_total.money() - (running_total - fare_delta).money(), 2).alias(
            "fare_change"
        ),
    ).filter("count_change != 0 OR fare_change != 0")
