"""Timeliness checks for late-arriving trips and vendor feed gaps. Both expect validated rows."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripforge.functions.times import MICROS, MINUTE, period_index
from tripforge.operators.latest import keep_latest
from tripforge.plans.silver import route_date
from tripforge.schema import BATCH_COL, DROPOFF_TIME_COL, PICKUP_TIME_COL


def compute_arrival_lags(valid_df: DataFrame) -> DataFrame:
    """Count each vendor's trips by days from pickup to first arrival, with cumulative shares."""
    ranked_df = valid_df.withColumn("earliness", -F.unix_date(BATCH_COL))
    earliest_df = keep_latest(
        ranked_df,
        ["trip_id"],
        ["earliness", DROPOFF_TIME_COL],
        [BATCH_COL, "vendor_id", PICKUP_TIME_COL],
    )
    grouped = earliest_df.groupBy(
        "vendor_id", F.datediff(BATCH_COL, route_date()).alias("lag_days")
    )

    vendor_window = Window.partitionBy("vendor_id")
    total_trips = F.sum("trip_count").over(vendor_window)
    running_total = F.sum("trip_count").over(vendor_window.orderBy("lag_days"))
    shares = {
        "share": F.col("trip_count") / total_trips,
        "cumulative_share": running_total / total_trips,
    }
    return grouped.agg(F.count("*").alias("trip_count")).withColumns(shares)


def find_feed_gaps(
    valid_df: DataFrame, start_date: date, end_date: date, min_gap_minutes: int = 120
) -> DataFrame:
    """Find gaps of at least ``min_gap_minutes`` between a vendor's pickups in the date range.

    Pickups are bucketed into periods of that length. No such gap fits inside one bucket, so the
    window only sorts each bucket's first and last pickup instead of all the vendor's trips.
    """
    vendor_window = Window.partitionBy("vendor_id").orderBy("period")
    gap_minutes = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / (
        MINUTE * MICROS
    )
    return (
        valid_df.filter(
            F.isnotnull("vendor_id") & route_date().between(start_date, end_date)
        )
        .groupBy(
            "vendor_id",
            period_index(PICKUP_TIME_COL, min_gap_minutes * MINUTE).alias("period"),
        )
        .agg(
            F.min(PICKUP_TIME_COL).alias("gap_end"),
            F.max(PICKUP_TIME_COL).alias("last_pickup"),
        )
        .withColumn("gap_start", F.lag("last_pickup").over(vendor_window))
        .select("vendor_id", "gap_start", "gap_end", gap_minutes.alias("gap_minutes"))
        .filter(F.col("gap_minutes") >= min_gap_minutes)
    )
