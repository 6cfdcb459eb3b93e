"""Forecast one week of hourly pickups per zone."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripforge.functions.times import HOUR, hour_index_range, period_index
from tripforge.schema import PICKUP_TIME_COL
from tripforge.sources.workspace import materialize

_HOURS_PER_WEEK = 7 * 24

# Per-zone adjustments to the citywide weekly profile, from coarse to fine: (keys, prior weight).
# The prior weight is the pickup count at which zone history and the coarser forecast count equally.
_SEASONALITY_LEVELS = (
    (("hour_of_day",), 30.0),
    (("hour_of_day", "is_weekend"), 60.0),
    (("slot",), 300.0),
)


def forecast_week(trips: DataFrame, history_start: date, week_start: date) -> DataFrame:
    """Return hourly ``forecast_trips`` and ``actual_trips`` per zone for the given week.

    Training uses only pickups from ``history_start`` up to, but excluding, ``week_start``. Each
    zone's baseline is its share of citywide pickups for that hour of the week, adjusted towards its
    own seasonality as its volume grows. Low-volume zones, whose counts are mostly noise, therefore
    shrink towards the citywide profile.
    """
    week_hours = hour_index_range(week_start, week_start + timedelta(days=6))
    history_hours = (week_start - history_start).days * 24
    counts = materialize(
        trips.filter("pickup_zone IS NOT NULL")
        .withColumn("hour", period_index(PICKUP_TIME_COL, HOUR) - week_hours.start)
        .filter(f"hour >= {-history_hours} AND hour < {_HOURS_PER_WEEK}")
        .groupBy("pickup_zone", F.expr(f"pmod(hour, {_HOURS_PER_WEEK}) AS slot"))
        .agg(
            F.expr("count_if(hour < 0) AS seen"),
            F.expr("count_if(hour >= 0) AS actual_trips"),
        ),
        "hourly-pickups",
    )

    city_counts = dict(counts.groupBy("slot").agg(F.sum("seen")).collect())
    total = sum(city_counts.values()) or 1
    shares_sql = ", ".join(
        f"{city_counts.get(slot, 0) / total}D" for slot in range(_HOURS_PER_WEEK)
    )
    forecast_df = (
        counts.groupBy("pickup_zone")
        .agg(F.sum("seen").alias("zone_total"))
        .filter("zone_total > 0")
        .selectExpr("*", f"posexplode(array({shares_sql})) AS (slot, share)")
        .join(counts, ["pickup_zone", "slot"], "left")
        .fillna(0)
        .selectExpr(
            "*",
            "zone_total * share AS expected",
            "slot % 24 AS hour_of_day",
            f"({week_start.weekday()} + slot DIV 24) % 7 >= 5 AS is_weekend",
        )
        .repartition("pickup_zone")
    )
    for keys, prior_weight in _SEASONALITY_LEVELS:
        window = Window.partitionBy("pickup_zone", *keys)
        seasonal_factor = (F.sum("seen").over(window) + prior_weight) / (
            F.sum("expected").over(window) + prior_weight
        )
        forecast_df = forecast_df.withColumn(
            "expected", F.col("expected") * seasonal_factor
        )

    slot_occurrences_sql = (
        f"greatest(({history_hours} + slot) DIV {_HOURS_PER_WEEK}, 1)"
    )
    return forecast_df.selectExpr(
        "pickup_zone",
        f"timestamp_seconds(({week_hours.start}L + slot) * {HOUR}) AS hour_start",
        "actual_trips",
        f"expected / {slot_occurrences_sql} AS forecast_trips",
    )
