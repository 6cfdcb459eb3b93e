"""Tests for tables that track the latest version of each trip."""

import re
from dataclasses import replace
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.awkward import TRIPS
from tests.samples import (
    DAY_1,
    DAY_2,
    DAY_3,
    BASE_PICKUP_TIME,
    get_file_mtimes,
    table,
    trip,
    values,
)
from tripforge.history.current import (
    FIRST_BATCH,
    CurrentTrips,
    TripSummary,
    daily_revenue,
)
from tripforge.plans.silver import current_trips
from tripforge.schema import BATCH_COL, TRIP_SCHEMA


@pytest.fixture
def trips(spark, tmp_path):
    return CurrentTrips(spark, str(tmp_path / "trips"))


@pytest.fixture
def revenue(trips, tmp_path):
    return TripSummary(trips, str(tmp_path / "revenue"), daily_revenue)


@pytest.fixture
def writes(monkeypatch, capsys):
    """Record the row count and wide-row shuffle columns for each write of full trip records."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path):
        if "fare_amount" in writer._df.columns:
            row_count = len(writer._df.collect())
            writer._df.explain("formatted")
            plan = capsys.readouterr().out
            exchange_ids = re.findall(
                r"\bExchange \((\d+)\)", plan.partition("== Initial Plan ==")[0]
            )
            inputs = (
                re.search(rf"\({node_id}\) Exchange\n(.*)", plan)[1]
                for node_id in exchange_ids
            )
            recorded_writes.append(
                (
                    row_count,
                    [text for text in inputs if re.search("fare_amount|max#", text)],
                )
            )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorded_writes


def make_trip_on_day(trip_id, day, **overrides):
    return trip(trip_id, BASE_PICKUP_TIME + (day - DAY_1), batch_date=day, **overrides)


def test_out_of_order_and_repeated_merges_match_full_deduplication(spark, trips):
    for rows in (TRIPS[1::2], TRIPS[::2], TRIPS[1::2]):
        trips.merge(table(spark, rows))
    expected_df = current_trips(table(spark, TRIPS))
    assert values(trips.as_sent(), BATCH_COL, *TRIP_SCHEMA) == values(
        expected_df, BATCH_COL, *TRIP_SCHEMA
    )
    moved_df = trips.as_sent().filter("trip_id = 'moved'")
    assert values(moved_df, BATCH_COL, FIRST_BATCH) == [(DAY_2, DAY_1)]


def test_ignores_invalid_rows(spark, revenue):
    revenue.apply(table(spark, [trip("a")]))
    assert (
        revenue.apply(table(spark, [trip("a", minutes=99, fare_amount=-1.0)])) == set()
    )
    assert values(revenue.table.read(), "total_fare") == [20.0]


def test_update_retracts_previous_version_and_preserves_other_partitions(
    spark, revenue
):
    revenue.apply(
        table(
            spark, [make_trip_on_day("moves", DAY_1), make_trip_on_day("stays", DAY_2)]
        )
    )
    folders_before = revenue.table.version().folders
    update_df = table(
        spark, [make_trip_on_day("moves", DAY_3, vendor_id=None, fare_amount=7.0)]
    )

    assert revenue.apply(update_df) == {str(DAY_1), str(DAY_3)}
    expected = [(DAY_2, "CMT", 20.0), (DAY_3, None, 7.0)]
    assert (
        values(revenue.table.read(), "route_date", "vendor_id", "total_fare")
        == expected
    )
    assert revenue.table.version().folders[str(DAY_2)] == folders_before[str(DAY_2)]
    revenue.apply(update_df)
    assert (
        values(revenue.table.read(), "route_date", "vendor_id", "total_fare")
        == expected
    )


def test_summary_catches_up_after_missed_refresh(spark, trips, revenue):
    trips.merge(table(spark, [make_trip_on_day("a", DAY_1)]))
    revenue.apply(table(spark, [make_trip_on_day("b", DAY_1 + timedelta(days=9))]))
    assert values(revenue.table.read(), "trip_count") == [1, 1]


def test_merge_rewrites_only_files_with_superseded_rows(spark, trips):
    trips = replace(trips, rows_per_file=10)
    batch_df = table(spark, [trip(str(i)) for i in range(50)])
    trips.merge(batch_df)
    mtimes_before = get_file_mtimes(trips.root)
    files_before = set(trips.table.read().inputFiles())

    trips.merge(batch_df)
    assert get_file_mtimes(trips.root) == mtimes_before
    trips.merge(table(spark, [trip("new"), trip("3", minutes=5)]))
    assert files_before < set(trips.table.read().inputFiles())
    trips.merge(table(spark, [trip("7", minutes=45, fare_amount=30.0)]))
    assert len(files_before - set(trips.table.read().inputFiles())) == 1
    assert values(trips.silver(), "fare_amount") == [20.0] * 50 + [30.0]
    assert trips.table.retired_folders(versions_kept=1) == []


def test_merge_writes_each_trip_once_without_shuffling_unchanged_rows(
    spark, trips, writes
):
    trips.merge(table(spark, [trip(f"old {i}") for i in range(50)]))
    writes.clear()
    incoming_rows = [trip("old 7", minutes=45), *(trip(f"new {i}") for i in range(99))]
    trips.merge(table(spark, incoming_rows))

    assert [(row_count, len(shuffles)) for row_count, shuffles in writes] == [
        (100, 2),
        (49, 0),
    ]
    assert not any("fare_per_mile" in columns for columns in writes[0][1])
    assert values(trips.silver(), "trip_duration_minutes") == [30.0] * 148 + [45.0]


def test_merge_above_broadcast_threshold_preserves_unchanged_trips(
    spark, trips, monkeypatch
):
    monkeypatch.setattr("tripforge.history.current._MOST_IDS_BROADCAST", 2)
    trips.merge(table(spark, [trip(str(i)) for i in range(20)]))
    trips.merge(table(spark, [trip(str(i), minutes=45) for i in range(5)]))
    assert values(trips.silver(), "trip_duration_minutes") == [30.0] * 15 + [45.0] * 5
    assert len(trips.silver().inputFiles()) == 2


def test_merge_handles_trip_id_hash_collisions(spark, trips, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda name: F.length(name).cast("bigint"))
    trips.merge(table(spark, [trip("a"), trip("b")]))
    trips.merge(table(spark, [trip("b", minutes=45), trip("c", minutes=60)]))
    expected = [("a", 30.0), ("b", 45.0), ("c", 60.0)]
    assert values(trips.silver(), "trip_id", "trip_duration_minutes") == expected


def test_merge_interrupted_between_writes_commits_nothing_and_can_be_retried(
    spark, trips
):
    trips.merge(table(spark, [trip("a"), trip("b")]))
    incoming_df = table(spark, [trip("b", minutes=45), trip("c", minutes=60)])
    with patch.object(CurrentTrips, "_beaten", side_effect=OSError), pytest.raises(
        OSError
    ):
        trips.merge(incoming_df)
    assert values(trips.silver(), "trip_duration_minutes") == [30.0, 30.0]
    trips.merge(incoming_df)
    assert values(trips.silver(), "trip_duration_minutes") == [30.0, 45.0, 60.0]
