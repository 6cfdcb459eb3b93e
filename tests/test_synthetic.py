"""Tests for injecting faults, duplicates and corrupt lines into trip data."""

import math
from collections import Counter

import pytest

from tests.samples import records, table, trip, values
from tripforge.plans.silver import batch_trips, current_trips
from tripforge.schema import (
    CORRUPT_RECORD_COL,
    DROPOFF_TIME_COL,
    PICKUP_TIME_COL,
    TRIP_SCHEMA,
)
from tripforge.sources.batch_table import count_rows_by_batch
from tripforge.sources.bronze import BronzeTable
from tripforge.sources.tables import read_table
from tripforge.synthetic import queries
from tripforge.synthetic.dirt import (
    CORRUPT_LINE,
    FAULTS,
    export_dirty_batches,
    with_duplicates,
    with_faults,
)

EXPECTED_CORRUPTIONS = {
    None: lambda row: {},
    "null_passenger": lambda row: {"passenger_count": None},
    "negative_fare": lambda row: {"fare_amount": -abs(row["fare_amount"])},
    "invalid_timestamp": lambda row: {DROPOFF_TIME_COL: row[PICKUP_TIME_COL]},
    "negative_distance": lambda row: {"trip_distance": -abs(row["trip_distance"])},
    "impossible_passenger": lambda row: {"passenger_count": 12},
}


@pytest.fixture(scope="module")
def sound_trips(spark, medium_data):
    trips_df = current_trips(
        read_table(spark, medium_data, "trips_raw"), list(TRIP_SCHEMA)
    )
    return {row["trip_id"]: row for row in records(trips_df)}


def test_each_fault_corrupts_only_its_column_in_one_percent_of_trips(
    spark, medium_data, sound_trips
):
    rows = records(queries.inject_faults(spark, medium_data))
    assert len(rows) == len(sound_trips)
    fault_counts = Counter()
    for row in rows:
        fault = row.pop("fault")
        original = sound_trips[row["trip_id"]]
        assert row == original | EXPECTED_CORRUPTIONS[fault](original)
        fault_counts[fault] += 1
    for name in FAULTS:
        assert abs(fault_counts[name] - len(rows) / 100) <= 2 + math.sqrt(len(rows)) / 2


def test_exactly_two_percent_of_trips_are_duplicated(spark, medium_data, sound_trips):
    ids_by_copy_flag = {False: [], True: []}
    for row in records(queries.inject_duplicates(spark, medium_data)):
        ids_by_copy_flag[row.pop("is_copy")].append(row["trip_id"])
        assert row == sound_trips[row["trip_id"]]
    assert sorted(ids_by_copy_flag[False]) == sorted(sound_trips)
    assert (
        len(ids_by_copy_flag[True])
        == len(set(ids_by_copy_flag[True]))
        == len(sound_trips) // 50
    )


@pytest.mark.parametrize(("trips", "copies"), [(0, 0), (1, 1), (99, 1), (100, 2)])
def test_non_empty_input_gets_at_least_one_duplicate(spark, trips, copies):
    result_df = with_duplicates(
        table(spark, [trip(str(i)) for i in range(trips)]), seed=1
    )
    assert result_df.filter("is_copy").count() == copies


def test_fault_injection_depends_on_seed_not_partitioning(spark):
    trips_df = table(spark, [trip(str(i)) for i in range(500)])
    faults = values(with_faults(trips_df, seed=1), "trip_id", "fault")
    assert faults == values(
        with_faults(trips_df.repartition(3), seed=1), "trip_id", "fault"
    )
    assert faults != values(with_faults(trips_df, seed=2), "trip_id", "fault")


def test_export_is_deterministic_and_only_malformed_lines_are_corrupt(spark, tmp_path):
    bronze = BronzeTable(spark, str(tmp_path))
    trips_df = table(spark, [trip(str(i)) for i in range(4000)])
    export_dirty_batches(bronze, trips_df, seed=1)
    first_export = values(bronze.read(), *TRIP_SCHEMA, CORRUPT_RECORD_COL)
    assert Counter(row[-1] for row in first_export) == {None: 4080, CORRUPT_LINE: 2}
    export_dirty_batches(bronze, trips_df.repartition(3), seed=1)
    assert values(bronze.read(), *TRIP_SCHEMA, CORRUPT_RECORD_COL) == first_export


def test_dirty_export_reads_back_with_expected_defect_counts(spark, awkward_data):
    batch_sizes = count_rows_by_batch(
        batch_trips(read_table(spark, awkward_data, "trips_raw"))
    )
    export_stats = queries.dirty_bronze_export(spark, awkward_data).collect()
    assert {row.batch_date: row.source_trips for row in export_stats} == batch_sizes
    for (
        _,
        trip_count,
        read_count,
        corrupt_count,
        duplicate_count,
        fault_count,
    ) in export_stats:
        assert (corrupt_count, duplicate_count) == (
            max(trip_count // 2000, 1),
            max(trip_count // 50, 1),
        )
        assert read_count == trip_count + duplicate_count + corrupt_count
        assert abs(fault_count - trip_count / 20) <= 2 + math.sqrt(trip_count)
