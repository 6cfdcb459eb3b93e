"""Tests for retries, erasure, realignment and adoption on small lakes. All faults are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.samples import (
    DAY_1,
    DAY_2,
    DAY_3,
    HEADER,
    deliver,
    get_file_mtimes,
    line,
    table,
    trip,
    values,
)
from tripforge.jobs import daily
from tripforge.jobs.adoption import adopt_lake, open_existing_lake
from tripforge.jobs.drill import run_retry_drill
from tripforge.jobs.erasure import ErasureCounts, erase_trips
from tripforge.jobs.queries import DRILL_SETTINGS
from tripforge.jobs.realignment import align_lines, realign_files
from tripforge.plans.gold import DAILY_VENDOR_REVENUE, GOLD_TABLES
from tripforge.plans.silver import silver_rows
from tripforge.retry import RetryPolicy
from tripforge.schema import BATCH_COL, CORRUPT_RECORD_COL, TRIP_SCHEMA
from tripforge.sources.batch_table import MissingBatchError, WriteResult
from tripforge.sources.tables import TABLE_SCHEMAS, create_small_df


def snapshot_layers(lake, batches=None):
    layer_tables = [lake.quarantine, lake.silver, *map(lake.gold, GOLD_TABLES)]
    return [
        values(layer_table.read(batches), *layer_table.schema)
        for layer_table in layer_tables
    ]


def test_retry_backs_off_exponentially_and_raises_last_error(monkeypatch):
    delays, error_messages = [], iter("abcd")
    monkeypatch.setattr("time.sleep", delays.append)

    def fail():
        raise OSError(next(error_messages))

    with pytest.raises(OSError, match="d"):
        RetryPolicy(retries=3, wait_seconds=0.75).call(fail)
    assert delays == pytest.approx([0.8, 1.55, 3.05], abs=0.05)


def test_batches_fail_only_when_retries_are_exhausted(lake):
    lake = replace(lake, settings=DRILL_SETTINGS)
    baseline_lake = replace(lake, root=f"{lake.root}-calm")
    for batch in (DAY_1, DAY_2, DAY_3):
        for bronze in (lake.bronze, baseline_lake.bronze):
            deliver(f"{bronze.root}/{BATCH_COL}={batch}", [line("a"), "torn"])
    run_retry_drill(lake, {DAY_1: (3, 2), DAY_2: (4, 0), DAY_3: (0, 3)})
    daily.run_batch(baseline_lake, DAY_1)

    assert values(lake.run_log.attempts(), BATCH_COL, "status", "steps.tries") == [
        (DAY_1, "succeeded", [4, None, None, 3]),
        (DAY_2, "failed", [4]),
        (DAY_3, "failed", [1, None, None, 3]),
    ]
    assert snapshot_layers(lake, [DAY_1]) == snapshot_layers(baseline_lake)


def test_erasure_matches_fresh_run_without_erased_trips(spark, lake):
    retained_trips = [
        trip("kept"),
        trip(None),
        trip("GONE"),
        trip("kept", batch_date=DAY_3),
    ]
    erased_trips = [trip("gone", vendor_id="01"), trip("gone", batch_date=DAY_2)]
    erased_trips += [trip("gone", **{CORRUPT_RECORD_COL: "gone,"})] * 2
    daily.run_batches(
        lake, [DAY_1, DAY_2, DAY_3], table(spark, retained_trips + erased_trips)
    )
    fresh_lake = replace(lake, root=f"{lake.root}-fresh")
    daily.run_batches(fresh_lake, [DAY_1, DAY_3], table(spark, retained_trips))
    day_3_mtimes = get_file_mtimes(lake.silver.folder(DAY_3))

    requests_df = create_small_df(
        spark, {"trip_id": "string"}, zip(["gone", "gone", "unknown", None])
    )
    assert erase_trips(lake, requests_df) == {
        DAY_1: ErasureCounts(2, 1),
        DAY_2: ErasureCounts(0, 1),
    }
    assert snapshot_layers(lake) == snapshot_layers(fresh_lake)
    assert get_file_mtimes(lake.silver.folder(DAY_3)) == day_3_mtimes
    lake_mtimes = get_file_mtimes(lake.root)
    assert erase_trips(lake, requests_df) == {}
    assert get_file_mtimes(lake.root) == lake_mtimes


def test_realigns_reordered_columns_and_holds_files_with_unknown_schema(spark, lake):
    def to_rotated_line(fields):
        return ",".join([*fields[3:], *fields[:3]])

    fields = line("moved", passenger_count="2.0").split(",")
    fields[10], fields[-1] = '"Bay, ""old"" pier"', ""
    unclosed_quote_line = to_rotated_line(line("open", trip_type='"x').split(","))
    files = {
        "sound": [HEADER.upper(), line("sound")],
        "shuffled": [
            to_rotated_line(list(TRIP_SCHEMA)).title(),
            to_rotated_line(fields),
            "",
            "too,few",
            unclosed_quote_line,
        ],
        "renamed": [HEADER.replace("extra", "surcharge"), line("held")],
    }
    rows = [
        (DAY_1, name, *entry) for name in files for entry in enumerate(files[name], 1)
    ]
    lines_df = create_small_df(
        spark, TABLE_SCHEMAS["bronze_lines"], [*rows, (DAY_1, "headless", 2, line())]
    )
    realign_files(lake, lines_df)
    aligned_df = realign_files(lake, lines_df)

    assert set(values(aligned_df, "file_name", "file_status")) == {
        ("sound", "in_order"),
        ("shuffled", "realigned"),
        ("renamed", "held"),
        ("headless", "held"),
    }
    expected = [HEADER, ",".join(fields), "", "too,few", unclosed_quote_line]
    reordered_df = aligned_df.filter("file_name = 'shuffled'")
    assert values(reordered_df, "line_no", "aligned_line") == list(
        enumerate(expected, 1)
    )
    second_pass_df = align_lines(
        aligned_df.drop("file_status").withColumnRenamed("aligned_line", "raw_line")
    )
    assert values(second_pass_df, "aligned_line") == values(aligned_df, "aligned_line")
    bronze_rows = values(lake.bronze.read(), "trip_id", "pickup_zone")
    assert len(bronze_rows) == 4 and {
        ("moved", 'Bay, "old" pier'),
        ("sound", "Midtown"),
    } < set(bronze_rows)
    assert values(lake.held_files.read(), "raw_line") == sorted(
        [*files["renamed"], line()]
    )


def test_adopt_lake_builds_gold_with_existing_partition_layout(spark, tmp_path):
    silver_path = str(tmp_path / "silver")
    gold_path = str(tmp_path / "gold")
    trips = [
        trip("a", vendor_id="01"),
        trip("b", vendor_id=""),
        trip("c", vendor_id="~x"),
    ]
    silver_df = silver_rows(table(spark, trips)).drop(BATCH_COL)
    writer = silver_df.write.partitionBy("route_date", "vendor_id")
    for partition_value in (DAY_2, f"{DAY_2}.bak", "20250310"):
        writer.parquet(f"{silver_path}/ingestion_date={partition_value}")
    silver_mtimes = get_file_mtimes(silver_path)

    write_results = adopt_lake(spark, silver_path, gold_path)
    revenue_path = f"{gold_path}/daily_vendor_revenue/ingestion_date={DAY_2}"
    assert list(write_results) == [DAY_2] and write_results[DAY_2][
        "daily_vendor_revenue"
    ] == WriteResult(revenue_path, 3)
    assert Path(revenue_path, f"route_date={DAY_1}").is_dir()
    lake = open_existing_lake(spark, silver_path, gold_path)
    assert values(lake.gold(DAILY_VENDOR_REVENUE).read(), "vendor_id") == [
        "01",
        "~x",
        None,
    ]
    assert set(values(lake.silver.read(), BATCH_COL, "ingestion_date")) == {
        (DAY_2, DAY_1)
    }
    assert daily.build_gold(lake, DAY_2) == write_results[DAY_2]
    assert get_file_mtimes(silver_path) == silver_mtimes
    with pytest.raises(MissingBatchError):
        adopt_lake(spark, silver_path, gold_path, batches=[DAY_1])
