"""Zone-to-zone analytics. A route is a directed (pickup zone, dropoff zone) pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripforge.functions.amounts import money_sum
from tripforge.operators.graphs import pagerank, shortest_paths
from tripforge.operators.lookup import join_lookup
from tripforge.operators.percentiles import exact_percentiles
from tripforge.plans import silver
from tripforge.schema import ROUTE_COLUMNS
from tripforge.sources.workspace import materialize

_ALL_HOURS = -1


def build_flow_matrix(trips: DataFrame) -> DataFrame:
    """Aggregate volume, distance, duration and fares per route, with the reverse trip count."""
    routes = (
        trips.dropna(subset=ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg(silver.duration_minutes()).alias("avg_minutes"),
            money_sum("fare_amount").alias("total_fare"),
        )
    )
    routes = materialize(routes, "routes")
    origin_totals = routes.groupBy("pickup_zone").agg(
        F.sum("trip_count").alias("origin_trips")
    )
    trip_count = F.col("trip_count")
    two_way_count = F.sum(trip_count).over(
        Window.partitionBy(F.least(*ROUTE_COLUMNS), F.greatest(*ROUTE_COLUMNS))
    )
    is_self_loop = F.col("pickup_zone") == F.col("dropoff_zone")
    return join_lookup(routes, origin_totals, ["pickup_zone"]).select(
        *routes.columns,
        (trip_count / F.col("origin_trips")).alias("origin_share"),
        F.when(is_self_loop, trip_count)
        .otherwise(two_way_count - trip_count)
        .alias("reverse_trips"),
    )


def get_top_routes(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top routes by total fare, breaking ties by most trips, then zone names."""
    rank_window = Window.partitionBy("route_date").orderBy(
        F.desc("total_fare"), F.desc("trip_count"), *ROUTE_COLUMNS
    )
    return (
        trips.dropna(subset=ROUTE_COLUMNS)
        .groupBy(silver.route_date().alias("route_date"), *ROUTE_COLUMNS)
        .agg(
            money_sum("fare_amount").alias("total_fare"),
            F.count("*").alias("trip_count"),
        )
        .withColumn("route_rank", F.row_number().over(rank_window))
        .filter(F.col("route_rank") <= top_n)
        .select("route_date", "route_rank", *ROUTE_COLUMNS, "total_fare", "trip_count")
    )


def compute_speed_profile(trips: DataFrame) -> DataFrame:
    """Compute p10, median and p90 speeds per pickup zone and hour, compared to the all-day median."""
    hours = F.explode(F.array(silver.pickup_hour(), F.lit(_ALL_HOURS))).alias(
        "pickup_hour"
    )
    speeds = trips.select("pickup_zone", silver.speed().alias("speed"), hours)
    percentiles = {"p10_speed": 0.1, "median_speed": 0.5, "p90_speed": 0.9}
    profile = exact_percentiles(
        speeds, ["pickup_zone", "pickup_hour"], "speed", percentiles
    )

    is_all_day = F.col("pickup_hour") == _ALL_HOURS
    median = F.col("median_speed")
    all_day_median = F.max(F.when(is_all_day, median)).over(
        Window.partitionBy("pickup_zone")
    )
    return profile.select(
        "pickup_zone",
        "pickup_hour",
        F.col("value_count").alias("trip_count"),
        *percentiles,
        F.try_divide(median, all_day_median).alias("relative_speed"),
    ).filter(~is_all_day)


def compute_zone_pagerank(trips: DataFrame) -> DataFrame:
    """Compute each zone's PageRank over the route graph, weighted by trip count."""
    edges = (
        trips.dropna(subset=ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .toDF("source", "target", "weight")
    )
    return pagerank(edges).toDF("zone_name", "trips_out", "trips_in", "score")


def find_fastest_paths(trips: DataFrame, min_leg_trips: int = 3) -> DataFrame:
    """Find all-pairs shortest paths between zones by travel time.

    An edge (leg) is a route between different zones with at least ``min_leg_trips`` trips of
    plausible duration. Its weight is their median duration (the lower median for an even count).
    """
    # Durations are whole seconds up to eight hours, so a route has at most 28,800 distinct values.
    duration_counts = (
        trips.filter(silver.has_plausible_duration())
        .filter("pickup_zone != dropoff_zone")
        .groupBy(*ROUTE_COLUMNS, silver.duration_seconds().alias("seconds"))
        .count()
    )
    route_window = Window.partitionBy(*ROUTE_COLUMNS)
    edges = (
        duration_counts.withColumn("trips", F.sum("count").over(route_window))
        .withColumn("as_quick", F.sum("count").over(route_window.orderBy("seconds")))
        .filter(f"trips >= {min_leg_trips} AND 2 * as_quick >= trips")
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.min("seconds"))
    )
    paths = shortest_paths(edges.toDF("source", "target", "weight"))
    return paths.toDF(
        "from_zone", "to_zone", "best_seconds", "leg_count", "direct_seconds"
    )
