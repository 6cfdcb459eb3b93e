"""Revenue, route and demand reports over the current trips in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripforge.analytics import demand, revenue, routes
from tripforge.plans.silver import current_trips
from tripforge.schema import (
    DROPOFF_TIME_COL,
    PICKUP_TIME_COL,
    PICKUP_COORD_COLUMNS,
    ROUTE_COLUMNS,
)
from tripforge.sources.batch_table import get_batch_date_range
from tripforge.sources.tables import read_table


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by week, vendor and payment type with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4, 2 and 1), so 7 is the grand total.
    """
    columns = (PICKUP_TIME_COL, "vendor_id", "payment_type", *revenue.CHARGE_COLUMNS)
    return revenue.build_revenue_cube(_trips(spark, data_dir, *columns))


def vendor_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's daily fare trend and market share.

    One row per vendor and day, with a rolling seven-day total, a running total, the week-over-week
    ratio, and the vendor's share of that day's fares.
    """
    return revenue.compute_vendor_trend(
        _trips(spark, data_dir, PICKUP_TIME_COL, "vendor_id", "fare_amount")
    )


def zone_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pickup zone's trip counts pivoted by payment type, with its card tip rate.

    One row per zone. Cash tips are not metered, so the tip rate covers card trips only.
    """
    columns = ("pickup_zone", "payment_type", "fare_amount", "tip_amount")
    return revenue.compute_payment_mix(_trips(spark, data_dir, *columns))


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips by origin and destination zone.

    One row per route: trip count, mean distance and duration, total fare, share of the origin's
    trips, and trip count in the reverse direction.
    """
    columns = (
        *ROUTE_COLUMNS,
        PICKUP_TIME_COL,
        DROPOFF_TIME_COL,
        "trip_distance",
        "fare_amount",
    )
    return routes.build_flow_matrix(_trips(spark, data_dir, *columns))


def top_routes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's top ten routes by total fare."""
    return routes.get_top_routes(
        _trips(spark, data_dir, *ROUTE_COLUMNS, PICKUP_TIME_COL, "fare_amount")
    )


def zone_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip speeds by pickup zone and hour of day, as a measure of congestion.

    Speeds are exact percentiles in miles per hour. A ``relative_speed`` below 1 marks an hour whose
    median speed is lower than the zone's all-day median.
    """
    columns = ("pickup_zone", PICKUP_TIME_COL, DROPOFF_TIME_COL, "trip_distance")
    return routes.compute_speed_profile(_trips(spark, data_dir, *columns))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank over the observed trips, to show where vehicles tend to end up.

    One row per zone. Edges are weighted by trip count, and the ``score`` values sum to 1.
    """
    return routes.compute_zone_pagerank(_trips(spark, data_dir, *ROUTE_COLUMNS))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minimum travel time between zones using shortest paths over observed routes.

    One row per pair of connected zones, including pairs with too few direct trips.
    """
    return routes.find_fastest_paths(
        _trips(spark, data_dir, *ROUTE_COLUMNS, PICKUP_TIME_COL, DROPOFF_TIME_COL)
    )


def hourly_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series of pickups and dropoffs per zone over all batch dates.

    A positive ``net_inflow`` indicates a vehicle surplus, and a negative one a shortage.
    """
    days = get_batch_date_range(read_table(spark, data_dir, "trips_raw"))
    return demand.build_hourly_grid(
        _trips(spark, data_dir, *ROUTE_COLUMNS, PICKUP_TIME_COL, DROPOFF_TIME_COL),
        *days
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's peak number of concurrent trips per hour, for fleet sizing.

    One row per vendor and hour. Trips over eight hours are excluded as meters left running.
    """
    return demand.count_concurrent_trips(
        _trips(spark, data_dir, "vendor_id", PICKUP_TIME_COL, DROPOFF_TIME_COL)
    )


def pickup_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-volume grid cells into pickup hotspots, independent of zone names.

    One row per hotspot cell, with the identifier and size of its region.
    """
    return demand.find_hotspot_regions(_trips(spark, data_dir, *PICKUP_COORD_COLUMNS))


def _trips(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return current_trips(read_table(spark, data_dir, "trips_raw"), columns)
