"""Vehicle demand by time and location."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripforge.functions.geo import has_valid_coordinates
from tripforge.functions.times import (
    HOUR,
    MICROS,
    MINUTE,
    hour_index_range,
    period_index,
)
from tripforge.operators.components import connected_components_by_block
from tripforge.plans.silver import MAX_PLAUSIBLE_MINUTES
from tripforge.schema import DROPOFF_TIME_COL, PICKUP_TIME_COL, PICKUP_COORD_COLUMNS
from tripforge.sources.workspace import materialize

_CELLS_PER_DEGREE = 256
_MIN_HOTSPOT_TRIPS = 3
# A hotspot cell must have at least 1/N of all pickups, which caps the number of such cells at N.
_MAX_HOTSPOT_CELLS = 1000


def build_hourly_grid(trips: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute pickups, dropoffs and net inflow per pickup zone and hour, filling gaps with zeros."""
    hours = hour_index_range(start_date, end_date)
    trip_events = F.stack(
        F.lit(2),
        *("pickup_zone", period_index(PICKUP_TIME_COL, HOUR), F.lit(True)),
        *("dropoff_zone", period_index(DROPOFF_TIME_COL, HOUR), F.lit(False)),
    )
    hourly_counts = materialize(
        trips.select(trip_events.alias("zone_name", "hour", "is_pickup"))
        .filter("zone_name IS NOT NULL")
        .groupBy("zone_name", "hour")
        .agg(
            F.expr("count_if(is_pickup) AS pickups"),
            F.expr("count_if(!is_pickup) AS dropoffs"),
        ),
        "hourly-counts",
    )
    zones = hourly_counts.filter("pickups > 0").select("zone_name").distinct()
    grid = zones.selectExpr(
        "*", f"explode(sequence({hours[0]}L, {hours[-1]}L)) AS hour"
    )
    return (
        grid.join(hourly_counts, ["zone_name", "hour"], "left")
        .fillna(0)
        .selectExpr(
            "zone_name",
            "timestamp_seconds(hour * 3600) AS hour_start",
            "pickups",
            "dropoffs",
            "dropoffs - pickups AS net_inflow",
        )
    )


def count_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Compute active trips, peak concurrency and total trip minutes per vendor and hour.

    Trips are split at hour boundaries, so a sweep line can process each hour independently from
    a count of zero. The running sum is computed within each minute, then across the minutes of
    the hour, so no single task has to sort all events of a vendor's busiest hour.
    """
    hour_micros = HOUR * MICROS
    pickup = F.unix_micros(PICKUP_TIME_COL)
    dropoff = F.unix_micros(DROPOFF_TIME_COL)
    hours = F.sequence(
        pickup - F.pmod(pickup, F.lit(hour_micros)), dropoff - 1, F.lit(hour_micros)
    )
    hour = F.col("hour")
    start = F.greatest(pickup, hour) - hour
    end = F.least(dropoff - hour, F.lit(hour_micros))
    events = (
        trips.filter(dropoff - pickup <= MAX_PLAUSIBLE_MINUTES * MINUTE * MICROS)
        .withColumn("hour", F.explode(hours))
        .select("vendor_id", hour, F.stack(F.lit(2), start, F.lit(1), end, F.lit(-1)))
        .toDF("vendor_id", "hour", "offset", "change")
        .groupBy("vendor_id", "hour", "offset")
        .agg(F.sum("change").alias("change"), F.expr("count_if(change > 0) AS started"))
        .withColumn("minute", F.floor(F.col("offset") / (MINUTE * MICROS)))
    )

    minute_window = Window.partitionBy("vendor_id", "hour", "minute").orderBy("offset")
    minute_stats = (
        events.withColumn("level", F.sum("change").over(minute_window))
        .groupBy("vendor_id", "hour", "minute")
        .agg(
            F.max("level").alias("rise"),
            F.sum("change").alias("change"),
            F.sum("started").alias("started"),
            F.sum(-F.col("change") * F.col("offset")).alias("busy_micros"),
        )
    )

    hour_window = Window.partitionBy("vendor_id", "hour").orderBy("minute")
    return (
        minute_stats.withColumn(
            "carried", F.sum("change").over(hour_window) - F.col("change")
        )
        .groupBy("vendor_id", "hour")
        .agg(
            F.sum("started").alias("active_trips"),
            F.max(F.col("carried") + F.col("rise")).alias("peak_trips"),
            (F.sum("busy_micros") / (MINUTE * MICROS)).alias("busy_minutes"),
        )
        .withColumn("hour", F.timestamp_micros("hour"))
        .withColumnRenamed("hour", "hour_start")
    )


def find_hotspot_regions(trips: DataFrame) -> DataFrame:
    """Group high-volume pickup grid cells that share an edge or corner into regions.

    Each region is identified by its minimum ``(cell_x, cell_y)``. The number of hotspot cells is
    bounded regardless of trip volume, so connected components are computed in a single block.
    """
    cell_cols = ["cell_x", "cell_y"]
    cell_coords = (
        F.floor(F.col(name) * _CELLS_PER_DEGREE) for name in PICKUP_COORD_COLUMNS
    )
    cells = (
        trips.filter(has_valid_coordinates(PICKUP_COORD_COLUMNS))
        .groupBy(*cell_coords)
        .count()
    )
    cells = materialize(cells.toDF(*cell_cols, "cell_trips"), "pickup-cells")
    total_pickups = cells.agg(F.sum("cell_trips")).first()[0] or 0

    hotspots = cells.filter(
        F.col("cell_trips")
        >= max(_MIN_HOTSPOT_TRIPS, total_pickups / _MAX_HOTSPOT_CELLS)
    )
    hotspots = hotspots.withColumn(
        "node", F.row_number().over(Window.orderBy(cell_cols)).cast("bigint")
    )
    # Cells are adjacent iff they share a corner, so link each to the minimum node at each corner.
    edges = (
        hotspots.selectExpr(
            "node AS a", "cell_y", "explode(array(cell_x, cell_x + 1)) AS corner_x"
        )
        .selectExpr("a", "corner_x", "explode(array(cell_y, cell_y + 1)) AS corner_y")
        .withColumn("b", F.min("a").over(Window.partitionBy("corner_x", "corner_y")))
    )
    region_window = Window.partitionBy("component")
    min_cell = F.min(F.struct(cell_cols)).over(region_window)
    return hotspots.join(connected_components_by_block(edges, []), "node").select(
        *cell_cols,
        "cell_trips",
        min_cell["cell_x"].alias("region_x"),
        min_cell["cell_y"].alias("region_y"),
        F.count("*").over(region_window).alias("region_cells"),
        F.sum("cell_trips").over(region_window).alias("region_trips"),
    )
