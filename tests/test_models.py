"""Tests for models using held-out trips, exact solutions and degenerate inputs."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import run_shared_sql
from tests.samples import DAY_1, BASE_PICKUP_TIME, table, trip, values
from tripforge.models import anomalies, disputes, duration, places, queries
from tripforge.models.forecast import forecast_week
from tripforge.models.tariffs import fit_tariffs
from tripforge.schema import (
    BATCH_COL,
    DROPOFF_TIME_COL,
    PICKUP_TIME_COL,
    PICKUP_COORD_COLUMNS,
)
from tripforge.sources.batch_table import get_last_week_start
from tripforge.sources.tables import read_table

WEEK = timedelta(days=7)
TRIPS_SQL = """SELECT *, batch_date > (SELECT max(batch_date) - 7 FROM trips_raw) AS is_held_out
    FROM current_trips"""


@pytest.fixture(scope="module")
def trips(medium_data):
    return run_shared_sql(medium_data, TRIPS_SQL).to_pandas()


def result(query, spark, data_dir):
    return query(spark, data_dir).toArrow().to_pandas()


def test_tariff_is_null_unless_distance_and_duration_vary_independently(spark):
    distance_fns = {
        "exact": lambda n: 1.0 + n % 7,
        "lockstep": lambda n: n / 10,
        "fixed": lambda n: 0.1,
    }
    rows = [
        trip(
            "a",
            minutes=n,
            vendor_id=name,
            trip_distance=fn(n),
            fare_amount=3 + 2 * fn(n) + n / 2,
        )
        for name, fn in distance_fns.items()
        for n in range(1, 31)
    ]
    assert {
        vendor: fit for vendor, _, *fit in fit_tariffs(table(spark, rows)).collect()
    } == {
        "exact": pytest.approx([3, 2, 0.5, 0], abs=1e-6),
        "lockstep": [None] * 4,
        "fixed": [None] * 4,
    }


def test_models_trained_on_empty_data_score_unseen_and_missing_inputs(spark, tmp_path):
    null_features = dict.fromkeys(
        ("vendor_id", "pickup_zone", "dropoff_zone", *PICKUP_COORD_COLUMNS)
    )
    edge_cases_df = table(
        spark,
        [
            trip("a", **null_features),
            trip("b", trip_distance=math.nan, fare_amount=1e300),
        ],
    )
    duration.train_duration_model(edge_cases_df.limit(0), str(tmp_path / "duration"))
    minutes = values(
        duration.predict_minutes(edge_cases_df, str(tmp_path / "duration")),
        "predicted_minutes",
    )
    assert minutes == pytest.approx([15, 15])
    disputes.train_dispute_model(edge_cases_df.limit(0), str(tmp_path / "dispute"))
    risks = values(
        disputes.score_dispute_risk(edge_cases_df, str(tmp_path / "dispute")), "risk"
    )
    assert risks == pytest.approx([0.5, 0.5])


def test_imputes_zones_from_coordinates(spark, medium_data):
    result_pdf = result(queries.missing_zone_imputation, spark, medium_data)
    held_out_pdf = result_pdf[result_pdf.role == "held_out"]
    assert (held_out_pdf.predicted_zone == held_out_pdf.pickup_zone).mean() >= 0.85
    assert result_pdf.predicted_zone.notna().all()
    assert set(result_pdf[result_pdf.pickup_zone.isna()].role) == {"imputed"}


def test_assigns_each_pickup_to_nearest_of_twelve_centroids(spark, medium_data):
    result_pdf = result(queries.pickup_location_clusters, spark, medium_data)
    points = result_pdf[list(PICKUP_COORD_COLUMNS)].to_numpy()
    centroids = result_pdf.groupby("cluster_id")[
        ["centre_longitude", "centre_latitude"]
    ].first()
    assert list(centroids.index) == list(range(12))
    squared_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result_pdf.cluster_id).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.17 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(("points", "centres"), [(0, 0), (3, 3), (9, 4)])
def test_points_in_single_grid_cell_form_distinct_clusters(spark, points, centres):
    rows = [trip(str(n), pickup_latitude=40.75 + n * 1e-6) for n in range(points)] * 2
    clustered_df = places.cluster_pickups(table(spark, rows), clusters=4)
    assert set(values(clustered_df, "cluster_id")) == set(range(centres))


def test_forecast_does_not_leak_data_from_target_week(spark):
    history = [trip("a", BASE_PICKUP_TIME + weeks * WEEK) for weeks in (0, 1)] * 3
    surge = [trip("b", BASE_PICKUP_TIME + 2 * WEEK + timedelta(hours=1))] * 50
    forecast_df = forecast_week(table(spark, history + surge), DAY_1, DAY_1 + 2 * WEEK)
    nonzero_df = forecast_df.where("forecast_trips > 0 OR actual_trips > 0")
    assert values(nonzero_df, "actual_trips", "forecast_trips") == [(0, 3.0), (50, 0.0)]


def test_flags_only_injected_anomalies_and_reports_main_reason(spark):
    rng = random.Random(7)

    def make_typical_trip(trip_id, **overrides):
        fare, minutes = rng.gauss(20, 1), rng.gauss(30, 2)
        return trip(trip_id, minutes=minutes, fare_amount=fare) | overrides

    outliers = [
        make_typical_trip("fare", fare_amount=200.0),
        make_typical_trip("tip", tip_amount=90.0),
        make_typical_trip("pickup_latitude", pickup_latitude=40.77),
        trip("duration", minutes=400),
    ]
    inliers = [
        *(make_typical_trip(str(n)) for n in range(400)),
        make_typical_trip("new", vendor_id="N"),
    ]
    trips_df = table(spark, [*inliers, *outliers])
    features_df = anomalies.extract_anomaly_features(trips_df)
    scores_df = anomalies.score_trips(
        features_df, anomalies.fit_peer_baselines(features_df)
    )
    assert values(scores_df.where("is_anomaly"), "trip_id", "main_reason") == sorted(
        (row["trip_id"], row["trip_id"]) for row in outliers
    )


@pytest.mark.parametrize(
    ("query", "label", "other"),
    [
        (
            queries.trip_duration_model,
            DROPOFF_TIME_COL,
            f"{PICKUP_TIME_COL} + INTERVAL 400 MINUTES",
        ),
        (queries.dispute_risk_model, "payment_type", "'dispute'"),
    ],
)
def test_held_out_labels_do_not_leak_into_model(
    spark, small_data, tmp_path, query, label, other
):
    raw_df = read_table(spark, small_data, "trips_raw")
    # Keep only IDs with a single row so relabeling cannot move a trip across the train/test split.
    raw_df = raw_df.join(
        raw_df.groupBy("trip_id").count().where("count = 1"), "trip_id", "left_semi"
    )
    modified_label = F.when(
        F.col(BATCH_COL) >= get_last_week_start(raw_df), F.expr(other)
    )
    results = []
    for name, label_expr in {
        "true": F.col(label),
        "changed": F.coalesce(modified_label, label),
    }.items():
        raw_df.withColumn(label, label_expr).write.parquet(
            f"{tmp_path}/{name}/trips_raw.parquet"
        )
        results.append(result(query, spark, f"{tmp_path}/{name}").set_index("trip_id"))
    before_pdf = results[0]
    after_pdf = results[1].loc[results[0].index]
    assert (before_pdf.iloc[:, 0] != after_pdf.iloc[:, 0]).mean() > 0.8
    assert list(after_pdf.iloc[:, 1]) == pytest.approx(
        list(before_pdf.iloc[:, 1]), rel=1e-6
    )


def test_peer_baselines_clamp_extreme_values_to_edge_bins(spark):
    rows = [trip(str(i), tolls_amount=1e305 if i else 0.0) for i in range(5)]
    baselines_df = anomalies.fit_peer_baselines(
        anomalies.extract_anomaly_features(table(spark, rows))
    )
    assert values(baselines_df.where("aspect = 'surcharges'"), "centre") == [100_000]
