"""Row-level tests for validation and the silver and gold transformations."""

import math
from datetime import timedelta

import pytest

from tests.awkward import TRIPS
from tests.samples import DAY_1, DAY_2, BASE_PICKUP_TIME, records, table, trip, values
from tripforge.operators import rules
from tripforge.plans import gold, silver
from tripforge.plans.validation import (
    STANDARD_RULES,
    ValidationLimits,
    invalid_rows,
    build_trip_rules,
    valid_rows,
)
from tripforge.schema import (
    BATCH_COL,
    CORRUPT_RECORD_COL,
    DROPOFF_TIME_COL,
    PICKUP_TIME_COL,
    TRIP_SCHEMA,
)


def get_validation_errors(spark, row, checks=STANDARD_RULES):
    return rules.with_validation_results(table(spark, [row]), checks).first()[
        rules.ERRORS_COL
    ]


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({"fare_amount": 0.0, "trip_distance": 0.01, "passenger_count": 6}, []),
        ({"passenger_count": None, "minutes": 540, "fare_amount": math.nan}, []),
        ({"fare_amount": -0.01}, ["fare_non_negative"]),
        ({"trip_distance": 0.005}, ["positive_distance"]),
        ({"passenger_count": 0}, ["passenger_count_range"]),
        ({"passenger_count": 7}, ["passenger_count_range"]),
        ({"minutes": 0}, ["pickup_before_dropoff"]),
        ({"fare_amount": None}, ["required_fare_amount"]),
        ({PICKUP_TIME_COL: None}, [f"required_{PICKUP_TIME_COL}"]),
        (
            {CORRUPT_RECORD_COL: "x", "trip_distance": -1.0},
            ["positive_distance", "schema_corruption"],
        ),
    ],
)
def test_validation_reports_exactly_the_violated_rules(spark, changes, expected):
    assert get_validation_errors(spark, trip("a", **changes)) == expected


def test_reasons_are_listed_in_rule_order(spark):
    invalid_trip = trip(
        "b", minutes=-60, passenger_count=0, trip_distance=-4.0, fare_amount=-10.0
    )
    assert values(
        invalid_rows(table(spark, [trip("a"), invalid_trip])), rules.REASON_COL
    ) == [
        "fare_non_negative,positive_distance,passenger_count_range,pickup_before_dropoff"
    ]


def test_each_row_is_routed_to_exactly_one_output(spark):
    raw_df = table(spark, TRIPS)
    valid_df = valid_rows(raw_df)
    invalid_df = invalid_rows(raw_df)
    assert valid_df.columns == [BATCH_COL, *TRIP_SCHEMA]
    union_df = valid_df.unionByName(invalid_df.select(valid_df.columns))
    assert values(union_df, *valid_df.columns) == values(raw_df, *valid_df.columns)


def test_limits_and_extra_rules_are_configurable(spark):
    checks = (
        *build_trip_rules(ValidationLimits(passenger_count_max=8, min_fare_amount=2.5)),
        rules.finite_number("trip_distance"),
        rules.check("modest_tip", "tip_amount < fare_amount"),
        rules.check("known_extra", "extra >= 0", null_passes=False),
    )
    row = trip("a", passenger_count=8, fare_amount=2.0, trip_distance=math.inf)
    row |= {"tip_amount": None, "extra": None}
    expected = ["fare_non_negative", "finite_trip_distance", "known_extra"]
    assert get_validation_errors(spark, row, checks) == expected


def test_rule_name_must_be_valid_column_identifier():
    with pytest.raises(ValueError, match="identifier"):
        rules.check("no good", "true")


def test_derives_features_for_typical_trip(spark):
    (row,) = records(silver.silver_rows(table(spark, [trip("a")])))
    assert {
        name: row[name] for name in (*silver.FEATURE_SCHEMA, *silver.CATEGORY_COLUMNS)
    } == {
        "trip_duration_minutes": 30.0,
        "route_date": DAY_1,
        "pickup_hour": 8,
        "trip_speed_estimate": 10.0,
        "fare_per_mile": 4.0,
        "payment_type": "CARD",
        "trip_type": "STREET",
    }


def test_subsecond_trip_has_null_speed(spark):
    subsecond_trip = trip("a", BASE_PICKUP_TIME + timedelta(seconds=0.1), minutes=0.01)
    silver_df = silver.silver_rows(table(spark, [subsecond_trip]))
    assert values(silver_df, "trip_duration_minutes", "trip_speed_estimate") == [
        (0.0, None)
    ]


def test_adds_only_features_whose_input_columns_exist(spark):
    timestamps_df = table(spark, [trip("a")]).select(PICKUP_TIME_COL, DROPOFF_TIME_COL)
    added_columns = silver.with_features(timestamps_df).columns[2:]
    assert added_columns == ["trip_duration_minutes", "route_date", "pickup_hour"]


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_latest_valid_version_regardless_of_row_order(
    spark, partitions
):
    versions = [
        trip("a", minutes=10, fare_amount=50.0),
        trip("a", minutes=20, fare_amount=1.0),
        trip("a", minutes=20, fare_amount=2.0),
        trip("a", minutes=20, fare_amount=9.0, vendor_id=None),
        trip("a", minutes=30, fare_amount=-1.0),
        trip("a", minutes=15, fare_amount=7.0, batch_date=DAY_2),
    ]
    raw_df = table(spark, versions).repartition(partitions)
    assert values(silver.batch_trips(raw_df), BATCH_COL, "fare_amount") == [
        (DAY_1, 2.0),
        (DAY_2, 7.0),
    ]
    assert values(silver.current_trips(raw_df, ["fare_amount"]), "fare_amount") == [2.0]


def test_aggregates_trips_into_gold_tables(spark):
    overrides = {"vendor_id": None, "pickup_zone": "Downtown", "payment_type": "Cash"}
    overrides |= {"fare_amount": 15.0, "tip_amount": None, "trip_distance": 7.0}
    raw_df = table(
        spark,
        [trip("1"), trip("2", BASE_PICKUP_TIME + timedelta(hours=1), **overrides)],
    )
    aggregates = gold.aggregate_gold_tables(silver.silver_rows(raw_df))
    actual = {
        t.name: values(t.pick(aggregates), *list(t.schema)[2:])
        for t in gold.GOLD_TABLES
    }
    assert actual == {
        "daily_vendor_revenue": [("CMT", 20.0, 4.0, 1), (None, 15.0, None, 1)],
        "zone_distance_summary": [("Downtown", 7.0, 1), ("Midtown", 5.0, 1)],
        "pickup_hour_trends": [(8, 1), (9, 1)],
        "payment_type_summary": [("CARD", 20.0, 1), ("CASH", 15.0, 1)],
    }


@pytest.mark.parametrize(
    "gold_table", gold.GOLD_TABLES, ids=lambda gold_table: gold_table.name
)
def test_combined_and_standalone_gold_aggregations_match(spark, gold_table):
    trips_df = silver.silver_rows(table(spark, TRIPS))
    combined_df = gold_table.pick(gold.aggregate_gold_tables(trips_df))
    standalone_df = gold_table.summarize(trips_df)
    assert values(combined_df, *gold_table.schema) == values(
        standalone_df, *gold_table.schema
    )
