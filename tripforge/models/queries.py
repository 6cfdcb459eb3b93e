"""Model queries over the current trips in a data directory.

Predictive models train on earlier batches and hold out the last week. Predictions are returned
alongside actual values so that accuracy can be evaluated from the result.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions.geo import has_valid_coordinates
from tripforge.models import anomalies, disputes, duration, places
from tripforge.models.forecast import forecast_week
from tripforge.models.tariffs import fit_tariffs
from tripforge.plans.silver import (
    current_trips,
    duration_minutes,
    has_plausible_duration,
)
from tripforge.schema import (
    BATCH_COL,
    DROPOFF_TIME_COL,
    DROPOFF_COORD_COLUMNS,
    PICKUP_TIME_COL,
    PICKUP_COORD_COLUMNS,
    ROUTE_COLUMNS,
)
from tripforge.sources.batch_table import get_batch_date_range, get_last_week_start
from tripforge.sources.tables import read_table
from tripforge.sources.workspace import materialize, new_work_path

_METER_COLUMNS = (
    "vendor_id",
    PICKUP_TIME_COL,
    DROPOFF_TIME_COL,
    "trip_distance",
    "fare_amount",
)


def vendor_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's base fare, rate per mile and rate per minute.

    Returns one row per vendor with enough trips. A large ``rmse`` indicates that the vendor does
    not follow a single tariff.
    """
    return fit_tariffs(
        current_trips(read_table(spark, data_dir, "trips_raw"), _METER_COLUMNS)
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of last week's trips from their distance, route and pickup time.

    The model is trained on earlier batches, saved, and reloaded for scoring. Returns one row per
    trip.
    """
    raw_df = read_table(spark, data_dir, "trips_raw")
    location_time_cols = (
        *ROUTE_COLUMNS,
        *PICKUP_COORD_COLUMNS,
        *DROPOFF_COORD_COLUMNS,
        PICKUP_TIME_COL,
        DROPOFF_TIME_COL,
    )
    trips = current_trips(
        raw_df, [BATCH_COL, "trip_id", "trip_distance", *location_time_cols]
    )
    trips = materialize(trips.filter(has_plausible_duration()), "timed-trips")
    is_held_out = _in_last_week(raw_df)
    model_path = new_work_path(spark, "duration-model")

    duration.train_duration_model(trips.filter(~is_held_out), model_path)
    scored_df = duration.predict_minutes(trips.filter(is_held_out), model_path)
    return scored_df.select(
        "trip_id", duration_minutes().alias("actual_minutes"), "predicted_minutes"
    )


def dispute_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score last week's trips for the risk of a payment dispute.

    The model is trained on earlier batches, saved, and reloaded for scoring. Returns one row per
    trip so that the riskiest fares can be reviewed first.
    """
    raw_df = read_table(spark, data_dir, "trips_raw")
    trips = current_trips(
        raw_df, [BATCH_COL, "trip_id", "payment_type", *_METER_COLUMNS]
    )
    trips = materialize(trips.filter("payment_type IS NOT NULL"), "paid-trips")
    is_held_out = _in_last_week(raw_df)
    model_path = new_work_path(spark, "dispute-model")

    disputes.train_dispute_model(trips.filter(~is_held_out), model_path)
    scored_df = disputes.score_dispute_risk(trips.filter(is_held_out), model_path)
    return scored_df.select("trip_id", disputes.is_disputed().alias("disputed"), "risk")


def missing_zone_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or unknown pickup zones from coordinates and evaluate on last week's trips.

    ``role`` is ``imputed`` for trips without a known zone, and ``held_out`` for trips whose known
    zone can be used to measure prediction accuracy.
    """
    raw_df = read_table(spark, data_dir, "trips_raw")
    trips = _materialize_geolocated_trips(raw_df, BATCH_COL, "pickup_zone")
    trips = places.with_known_zone_flag(
        trips, read_table(spark, data_dir, "known_codes")
    )
    is_held_out = _in_last_week(raw_df)

    centres = places.compute_zone_centres(trips.filter(~is_held_out))
    role = F.when(~F.col("is_listed"), "imputed").when(is_held_out, "held_out")
    zone = places.predicted_zone(centres).alias("predicted_zone")
    return trips.filter(role.isNotNull()).select(
        "trip_id", role.alias("role"), "pickup_zone", zone
    )


def pickup_location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup locations into twelve clusters to suggest vehicle staging areas.

    Returns one row per trip with valid coordinates, including its nearest cluster centre.
    """
    return places.cluster_pickups(
        _materialize_geolocated_trips(read_table(spark, data_dir, "trips_raw"))
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast last week's hourly pickups for every zone from the preceding weeks.

    Returns one row per zone and hour, with ``forecast_trips`` and ``actual_trips``.
    """
    raw_df = read_table(spark, data_dir, "trips_raw")
    first_date, last_date = get_batch_date_range(raw_df)
    trips = current_trips(raw_df, ["pickup_zone", PICKUP_TIME_COL])
    return forecast_week(
        trips, history_start=first_date, week_start=last_date - timedelta(days=6)
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every trip for fare, distance, time and location anomalies that no rule covers.

    The score is the trip's largest deviation from its peer group, identified by ``main_reason``.
    """
    trips = current_trips(read_table(spark, data_dir, "trips_raw"))
    features_df = materialize(
        anomalies.extract_anomaly_features(trips), "measured-trips"
    )
    baselines_df = materialize(anomalies.fit_peer_baselines(features_df), "trip-norms")
    return anomalies.score_trips(features_df, baselines_df)


def _in_last_week(raw_df: DataFrame) -> Column:
    return F.col(BATCH_COL) >= get_last_week_start(raw_df)


def _materialize_geolocated_trips(raw_df: DataFrame, *extra_cols: str) -> DataFrame:
    trips = current_trips(raw_df, ["trip_id", *PICKUP_COORD_COLUMNS, *extra_cols])
    return materialize(
        trips.filter(has_valid_coordinates(PICKUP_COORD_COLUMNS)), "located-trips"
    )
