"""Detect duplicate trips, both repeated trip IDs and rides billed under multiple IDs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripforge.functions.labels import get_matching_labels
from tripforge.functions.times import MICROS, period_index
from tripforge.operators.components import connected_components_across_blocks
from tripforge.operators.lookup import join_lookup
from tripforge.schema import (
    BATCH_COL,
    CORRUPT_RECORD_COL,
    DROPOFF_TIME_COL,
    MESSAGE_FIELDS,
    PICKUP_TIME_COL,
    ROUTE_COLUMNS,
)
from tripforge.sources.workspace import materialize

# Duplicate bills for a ride match exactly on these columns and approximately on timestamps.
RIDE_MATCH_KEYS = ("vendor_id", *ROUTE_COLUMNS, "trip_distance")

_GRID_COLUMNS_PER_BLOCK = 256


def repeated_ids(raw_df: DataFrame) -> DataFrame:
    """Find trip IDs with multiple well-formed rows and list any columns that conflict."""
    compare_cols = [name for name in MESSAGE_FIELDS if name != "trip_id"]
    well_formed_df = raw_df.filter(
        f"trip_id IS NOT NULL AND {CORRUPT_RECORD_COL} IS NULL"
    )
    # Duplicate IDs are rare, so find them first and compare columns only for those trips.
    duplicate_ids_df = materialize(
        well_formed_df.groupBy("trip_id")
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1"),
        "repeated-ids",
    )
    duplicates_df = join_lookup(well_formed_df, duplicate_ids_df, ["trip_id"])
    batch_counts_df = duplicates_df.groupBy("trip_id").agg(
        F.count_distinct(BATCH_COL).alias("batch_count")
    )

    # A column conflicts if it has multiple distinct values or a mix of nulls and non-nulls.
    conflict_conditions = {
        name: f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in compare_cols
    }
    versions_df = (
        duplicates_df.select("trip_id", "row_count", *compare_cols)
        .distinct()
        .groupBy("trip_id", "row_count")
        .agg(
            F.count("*").alias("version_count"),
            F.when(F.count("*") == 1, "copies").otherwise("conflict").alias("kind"),
            get_matching_labels(conflict_conditions).alias("differing_columns"),
        )
    )
    return versions_df.join(batch_counts_df, "trip_id").select(
        "trip_id",
        "row_count",
        "batch_count",
        "version_count",
        "kind",
        "differing_columns",
    )


def find_double_billed_trips(
    trips_df: DataFrame, tolerance_seconds: int = 120
) -> DataFrame:
    """Group trips that appear to be one ride billed under multiple IDs and flag the one to keep.

    Two trips match if they share the ``RIDE_MATCH_KEYS`` and their pickup and dropoff times each
    differ by at most ``tolerance_seconds``. Each group is a connected component of these matches.

    To avoid a pairwise self-join, trips are bucketed into a grid of pickup time by dropoff time,
    with a cell size equal to the tolerance. All trips in a cell match, so only edges between
    adjacent cells are needed. The cell count is bounded by the time range, not the trip count.
    """
    points_df = trips_df.dropna(subset=RIDE_MATCH_KEYS[:-1]).select(
        "trip_id",
        "fare_amount",
        F.struct(*RIDE_MATCH_KEYS).alias("ride"),
        F.unix_micros(PICKUP_TIME_COL).alias("x"),
        F.unix_micros(DROPOFF_TIME_COL).alias("y"),
        period_index(PICKUP_TIME_COL, tolerance_seconds).alias("column"),
        period_index(DROPOFF_TIME_COL, tolerance_seconds).alias("row"),
    )
    candidates_df = materialize(
        _drop_isolated_trips(points_df), "double-billing-suspects"
    )
    edges_df = _build_cell_edges(candidates_df, tolerance_seconds * MICROS)
    components_df = connected_components_across_blocks(edges_df, ["ride"], "block")

    members_df = candidates_df.withColumn(
        "node", _cell_id(F.col("column"), F.col("row"))
    )
    members_df = join_lookup(members_df, components_df, ["ride", "node"], "left")
    members_df = members_df.withColumn("component", F.coalesce("component", "node"))
    members_df = materialize(members_df, "double-billing-members")
    groups_df = members_df.groupBy("ride", "component").agg(
        F.min(F.struct("x", "trip_id"))["trip_id"].alias("kept_trip_id"),
        F.count("*").alias("group_size"),
    )
    return join_lookup(
        members_df, groups_df.filter("group_size > 1"), ["ride", "component"]
    ).selectExpr(
        "trip_id",
        "kept_trip_id",
        "group_size",
        "trip_id = kept_trip_id AS is_kept",
        "fare_amount",
    )


def _drop_isolated_trips(points_df: DataFrame) -> DataFrame:
    """Drop trips with no candidate match in the same or an adjacent grid column (the common case)."""
    hashed_df = points_df.withColumn("ride_hash", F.xxhash64("ride"))
    ride_window = Window.partitionBy("ride_hash").orderBy("column")
    column = F.col("column")
    nearest_gap = F.least(
        column - F.lag(column).over(ride_window),
        F.lead(column).over(ride_window) - column,
    )
    candidate_keys_df = (
        hashed_df.groupBy("ride_hash", "column")
        .count()
        .withColumn("nearest", nearest_gap)
        .filter("count > 1 OR nearest = 1")
    )
    return join_lookup(
        hashed_df, candidate_keys_df, ["ride_hash", "column"], "left_semi"
    ).drop("ride_hash")


def _build_cell_edges(points_df: DataFrame, tolerance_micros: int) -> DataFrame:
    """Return edges (``a``, ``b``) between adjacent cells that contain a matching pair of points.

    Each point is replicated to the three cells on its left and the one below, with its pickup
    time reduced by the tolerance. In descending pickup order, a replica's window frame then holds
    exactly those original points of the target cell whose pickup is within tolerance. Their
    minimum and maximum dropoff times determine whether any of them match.
    """
    offsets_sql = "stack(5, 0, 0, -1, -1, -1, 0, -1, 1, 0, -1) AS (step_x, step_y)"
    replicated_df = (
        points_df.groupBy("ride", "column", "row", "x")
        .agg(F.min("y").alias("low"), F.max("y").alias("high"))
        .selectExpr("*", offsets_sql)
    )
    is_original = F.expr("step_x = 0 AND step_y = 0")
    target_cell = (F.col("column") + F.col("step_x"), F.col("row") + F.col("step_y"))
    shifted_x = F.col("x") - F.when(is_original, 0).otherwise(tolerance_micros)
    sweep_window = (
        Window.partitionBy("ride", *target_cell)
        .orderBy(shifted_x.desc(), is_original.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    min_y = F.min(F.when(is_original, F.col("low"))).over(sweep_window)
    max_y = F.max(F.when(is_original, F.col("high"))).over(sweep_window)
    is_match = (min_y <= F.col("high") + tolerance_micros) & (
        max_y >= F.col("low") - tolerance_micros
    )
    return replicated_df.select(
        "ride",
        F.floor(F.col("column") / _GRID_COLUMNS_PER_BLOCK).alias("block"),
        _cell_id(F.col("column"), F.col("row")).alias("a"),
        _cell_id(*target_cell).alias("b"),
        (is_match & ~is_original).alias("is_link"),
    ).filter("is_link")


def _cell_id(column: Column, row: Column) -> Column:
    return F.shiftleft(column, 32) + (row - column)
