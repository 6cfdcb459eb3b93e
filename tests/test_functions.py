"""Tests for column expressions: monetary aggregates, UTC times, seeded sampling and distances."""

import math
import random
from collections import Counter
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.samples import records, table, trip, values
from tripforge.functions import amounts, draws, times
from tripforge.functions.geo import EARTH_RADIUS_MILES, great_circle_miles
from tripforge.schema import DROPOFF_COORD_COLUMNS, PICKUP_COORD_COLUMNS
from tripforge.sources.tables import create_small_df


def sum_and_mean(spark, numbers, num_partitions=1):
    df = create_small_df(spark, {"x": "double"}, zip(numbers)).repartition(
        num_partitions
    )
    return tuple(df.agg(amounts.money_sum("x"), amounts.rounded_mean("x")).first())


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        ([1.0, 1.01], (2.01, 1.01)),
        ([1.005], (1.01, 1.01)),
        ([-1.005], (-1.01, -1.01)),
        ([1e15, 0.01, -1e15], (0.01, 0.0)),
        ([2.5, None, math.nan, math.inf, -math.inf], (2.5, 2.5)),
        ([2e18, 5.0], (2e18, 1e18)),
        ([2e18, 5.25, -2e18], (5.25, 1.75)),
        ([1.7e308, 2.5], (1.7e308, 8.5e307)),
        ([10.0049996], (10.0, 10.0)),
        ([0.004999999999999999], (0.0, 0.0)),
        ([1048575.995, -0.001, 0.001], (1048576.0, 349525.33)),
        ([None, math.nan], (None, None)),
    ],
)
def test_amounts_round_half_up_and_skip_null_and_non_finite_values(
    spark, numbers, expected
):
    assert sum_and_mean(spark, numbers) == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_sums_match_decimal_arithmetic_regardless_of_partitioning(spark, partitions):
    rng = random.Random(1)
    decimals = [Decimal(rng.randint(-(10**9), 10**12)) / 1000 for _ in range(5000)]
    expected = float(sum(decimals).quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert sum_and_mean(spark, map(float, decimals), partitions)[0] == expected


@pytest.mark.usefixtures("distant_time_zone")
def test_dates_and_hours_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
        datetime(2025, 3, 3, tzinfo=UTC),
    ]
    df = create_small_df(spark, {"at": "timestamp"}, zip(timestamps))
    result_df = df.select(
        times.utc_date("at"), times.utc_hour("at"), times.hour_start("at")
    )
    assert values(result_df.toDF("day", "hour", "start"), "day", "hour", "start") == [
        (date(1969, 12, 31), 23, datetime(1969, 12, 31, 23, tzinfo=UTC)),
        (date(2025, 3, 3), 0, datetime(2025, 3, 3, tzinfo=UTC)),
    ]


def test_sampling_depends_only_on_seed_salt_and_key(spark):
    def sample_choices(seed, salt, num_partitions):
        df = spark.range(0, 3000, 1, num_partitions)
        choice = draws.uniform_choice(draws.uniform(seed, salt, "id"), ["a", "b", "c"])
        return dict(df.select("id", choice).collect())

    baseline = sample_choices(1, "vendor", num_partitions=1)
    assert baseline == sample_choices(1, "vendor", num_partitions=5)
    assert baseline != sample_choices(2, "vendor", num_partitions=1)
    assert baseline != sample_choices(1, "zone", num_partitions=1)
    assert Counter(baseline.values()) == pytest.approx(
        dict.fromkeys("abc", 1000), abs=100
    )


def test_great_circle_distance_requires_valid_coordinates(spark):
    due_north = {"dropoff_longitude": -73.98, "dropoff_latitude": 41.75}
    rows = [
        trip("a", **due_north),
        trip("b", pickup_latitude=0),
        trip("c", pickup_latitude=None),
    ]
    miles = great_circle_miles(PICKUP_COORD_COLUMNS, DROPOFF_COORD_COLUMNS).alias(
        "miles"
    )
    actual = records(
        table(spark, rows).select(F.col("trip_id"), miles).orderBy("trip_id")
    )
    miles_per_degree = pytest.approx(EARTH_RADIUS_MILES * math.pi / 180)
    assert [row["miles"] for row in actual] == [miles_per_degree, None, None]
