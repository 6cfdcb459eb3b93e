"""Tests for batch jobs on small data lakes. The malformed CSV lines are synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.samples import (
    DAY_1,
    DAY_2,
    DAY_3,
    deliver,
    get_file_mtimes,
    line,
    table,
    trip,
    values,
)
from tripforge.jobs import daily, queries
from tripforge.jobs.audit import AUDIT_CHECKS, audit_lake
from tripforge.jobs.compaction import compact_silver
from tripforge.jobs.drill import DrillOutage, OutageLake
from tripforge.jobs.gate import publish_passing_batches
from tripforge.jobs.replay import replay_quarantine
from tripforge.operators.rules import REASON_COL, check
from tripforge.plans.gold import DAILY_VENDOR_REVENUE, GOLD_TABLES, PICKUP_HOUR_TRENDS
from tripforge.plans.silver import SILVER_SCHEMA, silver_rows
from tripforge.plans.validation import ValidationLimits
from tripforge.schema import BATCH_COL, TRIP_SCHEMA
from tripforge.settings import LayerPaths, Settings
from tripforge.sources import storage
from tripforge.sources.batch_table import MissingBatchError, count_rows_by_batch
from tripforge.sources.bronze import DeliveredBatchError
from tripforge.sources.tables import read_table
from tripforge.synthetic.dirt import export_dirty_batches

SAMPLE_CSV_LINES = [
    line("a"),
    line("a"),
    line("b", vendor_id="01"),
    line("refund", fare_amount="-3.0"),
    "gateway timeout",
]


def write_bronze_batch(lake, batch, lines=SAMPLE_CSV_LINES):
    deliver(f"{lake.bronze.root}/{lake.settings.bronze_folder_key}={batch}", lines)


def reports(lake):
    return [
        json.loads(path.read_text())
        for path in sorted(Path(lake.run_log.root).glob("*.json"))
    ]


def step_names(report):
    return [step["name"] for step in report["steps"]]


def snapshot_layers(lake):
    tables = [lake.quarantine, lake.silver, *map(lake.gold, GOLD_TABLES)]
    return [values(layer_table.read(), *layer_table.schema) for layer_table in tables]


def test_run_populates_all_layers_and_writes_report(lake):
    write_bronze_batch(lake, DAY_1)
    daily.run_batch(lake, DAY_1)

    assert values(lake.bad_records.read(), "raw_line", "reason") == [
        ("gateway timeout", "too_few_fields")
    ]
    assert values(lake.quarantine.read(), "trip_id") == ["gateway timeout", "refund"]
    assert values(
        lake.validation_reports.read(), "valid_rows", "fare_non_negative"
    ) == [(3, 1)]
    assert values(lake.silver.read(), "trip_id", "vendor_id") == [
        ("a", "CMT"),
        ("b", "01"),
    ]
    assert Path(
        lake.silver.folder(DAY_1), f"route_date={DAY_1}", "vendor_id=01"
    ).is_dir()

    (report,) = reports(lake)
    assert (report["status"], report["ingestion_date"]) == ("succeeded", str(DAY_1))
    assert report["start_time"] < report["end_time"]
    assert step_names(report) == ["ingestion", "validation", "transformation", "gold"]
    stats = report["stats"]
    assert stats["ingestion"] == {"records_read": 5, "corrupt_records": 1}
    assert stats["quarantine_path"] == lake.quarantine.folder(DAY_1)
    assert stats["silver"] == {"path": lake.silver.folder(DAY_1), "rows": 2}
    assert [stats["gold"][gold.name]["rows"] for gold in GOLD_TABLES] == [2, 1, 1, 1]


def test_rerun_overwrites_batch_and_preserves_other_batches(lake):
    write_bronze_batch(lake, DAY_1)
    write_bronze_batch(lake, DAY_2)
    daily.run_batches(lake, [DAY_1, DAY_2])
    snapshot_before = snapshot_layers(lake)
    mtimes_before = get_file_mtimes(lake.silver.folder(DAY_2))
    daily.run_batch(lake, DAY_1)
    assert snapshot_layers(lake) == snapshot_before

    write_bronze_batch(lake, DAY_1, [line("no fare", fare_amount="")])
    daily.run_batch(lake, DAY_1)
    quarantined_rows, *published_tables = snapshot_layers(lake)
    assert [row[1] for row in quarantined_rows if row[0] == DAY_1] == ["no fare"]
    assert {row[0] for rows in published_tables for row in rows} == {DAY_2}
    assert lake.bad_records.read([DAY_1]).isEmpty()
    assert get_file_mtimes(lake.silver.folder(DAY_2)) == mtimes_before


@pytest.mark.parametrize("job", [daily.run_batch, daily.validate_batch])
def test_missing_batch_raises_and_reports_failure(lake, job):
    with pytest.raises(MissingBatchError, match=str(DAY_1)):
        job(lake, DAY_1)
    (report,) = reports(lake)
    assert (report["status"], step_names(report), report["stats"]) == (
        "failed",
        ["ingestion"],
        {},
    )
    assert "MissingBatchError" in report["error"]


def test_validation_applies_configured_limits_without_publishing(lake):
    relaxed_lake = replace(
        lake, settings=Settings(limits=ValidationLimits(min_fare_amount=-5.0))
    )
    write_bronze_batch(relaxed_lake, DAY_1)
    daily.validate_batch(relaxed_lake, DAY_1)
    assert values(lake.quarantine.read(), "trip_id") == ["gateway timeout"]
    assert list(reports(lake)[0]["stats"]) == ["validation"]
    assert lake.silver.batches() == lake.gold(DAILY_VENDOR_REVENUE).batches() == []
    assert lake.run_log.published_batches() == set()


def test_rebuilds_gold_from_silver_with_configured_partitions(spark, lake):
    lake = replace(
        lake, settings=Settings(gold_partitions={"pickup_hour_trends": ["pickup_hour"]})
    )
    lake.silver.replace(
        silver_rows(table(spark, [trip("a"), trip("b", vendor_id=None)])), [DAY_1]
    )
    write_results = daily.build_gold(lake, DAY_1)
    assert values(lake.gold(DAILY_VENDOR_REVENUE).read(), "vendor_id") == ["CMT", None]
    assert values(
        lake.gold(PICKUP_HOUR_TRENDS).read(), "pickup_hour", "trip_count"
    ) == [(8, 2)]
    assert Path(write_results["pickup_hour_trends"].path, "pickup_hour=8").is_dir()
    with pytest.raises(MissingBatchError):
        daily.build_gold(lake, DAY_2)


def test_backfill_runs_only_unprocessed_and_failed_batches(lake):
    for batch in (DAY_2, DAY_3):
        write_bronze_batch(lake, batch)
    assert daily.backfill(lake) == [DAY_2, DAY_3]
    mtimes_before = get_file_mtimes(lake.silver.folder(DAY_2))
    with pytest.raises(DrillOutage):
        daily.run_batch(OutageLake(lake.spark, lake.root), DAY_3)

    write_bronze_batch(lake, DAY_1, [])
    assert daily.backfill(lake) == [DAY_1, DAY_3]
    assert daily.backfill(lake) == []
    assert get_file_mtimes(lake.silver.folder(DAY_2)) == mtimes_before
    assert values(
        lake.run_log.attempts().filter(f"{BATCH_COL} = '{DAY_3}'"), "attempt", "status"
    ) == [
        (1, "succeeded"),
        (2, "failed"),
        (3, "succeeded"),
    ]


def test_large_backfill_is_split_into_multiple_runs(lake):
    lake = replace(lake, settings=Settings(batches_per_run=2))
    for batch in (DAY_1, DAY_2, DAY_3):
        write_bronze_batch(lake, batch)
    assert daily.backfill(lake) == lake.silver.batches() == [DAY_1, DAY_2, DAY_3]
    first_id, second_id, third_id = (report["run_id"] for report in reports(lake))
    assert first_id == second_id != third_id


def test_batch_is_not_marked_published_during_rerun(lake):
    with lake.run_log.record("publish", [DAY_1]):
        pass
    with lake.run_log.record("publish", [DAY_1]):
        assert lake.run_log.published_batches() == set()
    assert lake.run_log.published_batches() == {DAY_1}


@pytest.mark.parametrize("kept", [0, 80])
def test_truncated_rerun_report_leaves_batch_pending(lake, kept):
    for _ in range(2):
        with lake.run_log.record("publish", [DAY_1]):
            pass
    assert lake.run_log.published_batches() == {DAY_1}
    latest_report_path = max(Path(lake.run_log.root).glob("*.json"))
    storage.write_text(
        lake.spark, str(latest_report_path), latest_report_path.read_text()[:kept]
    )
    assert lake.run_log.published_batches() == set()


def test_restart_after_failure_records_both_attempts(spark, small_data):
    raw_df = read_table(spark, small_data, "trips_raw")
    raw_counts = count_rows_by_batch(raw_df)
    silver_counts = count_rows_by_batch(silver_rows(raw_df))
    latest_batch = max(raw_counts)
    expected = {
        (
            day,
            1 + (day == latest_batch),
            "succeeded",
            "gold",
            count,
            silver_counts[day],
            4 * silver_counts[day],
        )
        for day, count in raw_counts.items()
    }
    expected.add(
        (
            latest_batch,
            1,
            "failed",
            "gold",
            raw_counts[latest_batch],
            silver_counts[latest_batch],
            None,
        )
    )
    attempts = queries.restart_after_failed_run(spark, small_data).collect()
    assert sorted(tuple(attempt)[:-1] for attempt in attempts) == sorted(expected)
    assert all(attempt.duration_seconds >= 0 for attempt in attempts)


def test_supports_custom_feed_schema_paths_and_rules(lake, tmp_path):
    settings = Settings(
        paths=LayerPaths(bronze=str(tmp_path / "inbox")),
        feed={"cab": "integer", **TRIP_SCHEMA},
        bronze_folder_key="ingestion_date",
        extra_rules=(check("licensed_cab", "cab < 100"),),
    )
    lake = replace(lake, settings=settings)
    write_bronze_batch(lake, DAY_2, [f"7,{line('a')}", f"700,{line('b')}"])
    stats = daily.run_batch(lake, DAY_2).stats[DAY_2]
    assert values(lake.silver.read(), BATCH_COL, "trip_id", "cab") == [(DAY_2, "a", 7)]
    assert values(lake.quarantine.read(), "cab", REASON_COL) == [(700, "licensed_cab")]
    assert stats["validation"]["licensed_cab"] == 1


def test_quality_gate_holds_only_batches_above_invalid_ratio_threshold(spark, lake):
    rows = [
        trip(str(i), batch_date=batch, passenger_count=9 if i < invalid_count else 1)
        for batch, invalid_count in ((DAY_1, 2), (DAY_2, 1))
        for i in range(4)
    ]
    lake = replace(lake, settings=Settings(max_invalid_share=0.25))
    decisions_df = publish_passing_batches(lake, table(spark, rows))
    assert values(decisions_df, BATCH_COL, "decision") == [
        (DAY_1, "held"),
        (DAY_2, "published"),
    ]
    assert lake.silver.batches() == [DAY_2]
    assert values(lake.validation_reports.read(), BATCH_COL, "invalid_rows") == [
        (DAY_1, 2),
        (DAY_2, 1),
    ]


def test_held_batch_is_published_after_valid_redelivery(lake):
    lake = replace(lake, settings=Settings(max_invalid_share=0.25))
    write_bronze_batch(lake, DAY_1)
    write_bronze_batch(lake, DAY_2, [line("fine")])
    daily.backfill(lake)
    assert [report["status"] for report in reports(lake)] == ["held", "succeeded"]
    assert lake.silver.batches() == lake.gold(DAILY_VENDOR_REVENUE).batches() == [DAY_2]
    assert values(lake.quarantine.read(), "trip_id") == ["gateway timeout", "refund"]

    write_bronze_batch(lake, DAY_1, [line("mended")])
    assert daily.backfill(lake) == [DAY_1]
    assert values(lake.silver.read(), "trip_id") == ["fine", "mended"]


def test_load_test_does_not_overwrite_delivered_batch(lake):
    trips_df = table(lake.spark, [trip(str(i)) for i in range(20)])
    export_dirty_batches(lake.bronze, trips_df.filter("trip_id < '2'"), seed=0)
    assert (
        export_dirty_batches(lake.bronze, trips_df, seed=0)[DAY_1].rows
        == lake.bronze.read().count()
        == 22
    )
    write_bronze_batch(lake, DAY_1)
    mtimes_before = get_file_mtimes(lake.bronze.root)
    with pytest.raises(DeliveredBatchError, match="part.csv"):
        export_dirty_batches(lake.bronze, trips_df, seed=0)
    assert get_file_mtimes(lake.bronze.root) == mtimes_before


def test_replay_matches_fresh_run_with_relaxed_limits(spark, lake):
    raw_df = table(
        spark,
        [
            trip("untouched"),
            trip("moves", vendor_id="left empty"),
            trip("moves", minutes=40, passenger_count=8),
            trip("parked", trip_distance=0.0, batch_date=DAY_2),
            trip("still wrong", passenger_count=8, fare_amount=-1.0),
        ],
    )
    daily.run_batches(lake, [DAY_1, DAY_2], raw_df)

    relaxed_lake = replace(lake, settings=Settings(limits=queries.RELAXED_LIMITS))
    assert replay_quarantine(relaxed_lake) == {DAY_1: 1, DAY_2: 1}
    expected_df = silver_rows(raw_df, rules=relaxed_lake.settings.rules)
    assert values(lake.silver.read(), *SILVER_SCHEMA) == values(
        expected_df, *SILVER_SCHEMA
    )
    assert values(lake.quarantine.read(), REASON_COL) == ["fare_non_negative"]
    assert values(lake.validation_reports.read(), "valid_rows", "invalid_rows") == [
        (1, 0),
        (3, 1),
    ]
    revenue = values(
        lake.gold(DAILY_VENDOR_REVENUE).read(), BATCH_COL, "vendor_id", "trip_count"
    )
    assert revenue == [(DAY_1, "CMT", 2), (DAY_2, "CMT", 1)]
    assert replay_quarantine(relaxed_lake) == {}


def test_replay_skips_unpublished_batches_and_backfill_recovers_failed_replay(lake):
    for batch in (DAY_1, DAY_2):
        write_bronze_batch(
            lake, batch, [line("a"), line("b"), line("b", passenger_count="8")]
        )
    daily.run_batch(lake, DAY_1)
    daily.validate_batch(lake, DAY_2)

    relaxed_lake = replace(lake, settings=Settings(limits=queries.RELAXED_LIMITS))
    with pytest.raises(DrillOutage):
        replay_quarantine(OutageLake(**vars(relaxed_lake)))
    assert values(lake.silver.read(), BATCH_COL, "passenger_count") == [
        (DAY_1, 1),
        (DAY_1, 8),
    ]
    assert daily.backfill(relaxed_lake) == [DAY_1, DAY_2]
    assert values(lake.gold(PICKUP_HOUR_TRENDS).read(), "trip_count") == [2, 2]


def test_replay_warns_when_revalidation_changed_quarantine(lake, caplog):
    for batch in (DAY_1, DAY_2):
        write_bronze_batch(lake, batch, [line("a"), line("b", passenger_count="8")])
    daily.backfill(lake)
    relaxed_lake = replace(lake, settings=Settings(limits=queries.RELAXED_LIMITS))
    daily.validate_batch(relaxed_lake, DAY_1)
    daily.validate_batch(lake, DAY_2)
    assert replay_quarantine(relaxed_lake) == {DAY_2: 1}
    assert f"the quarantine of {DAY_1} no longer" in caplog.text


def test_audit_flags_inconsistent_layers_until_batch_is_rerun(spark, lake):
    for batch in (DAY_1, DAY_2):
        write_bronze_batch(lake, batch)
    daily.backfill(lake)
    lake.silver.replace_partitions(
        silver_rows(table(spark, [trip("a", vendor_id=None)]))
    )
    lake.quarantine.replace(lake.quarantine.read([DAY_2]), [DAY_1])

    actual = values(audit_lake(lake), BATCH_COL, *AUDIT_CHECKS, "is_sound")
    assert actual == [(DAY_1, 2, 1, 3, 4, False), (DAY_2, 0, 0, 0, 0, True)]
    daily.run_batch(lake, DAY_1)
    assert values(audit_lake(lake, [DAY_1, DAY_3]), BATCH_COL, "is_sound") == [
        (DAY_1, True)
    ]


@pytest.mark.parametrize(("rows_per_file", "most_files"), [(1000, 1), (10, 4)])
def test_compaction_preserves_rows_and_limits_file_count(
    spark, lake, rows_per_file, most_files
):
    rows = [
        trip(f"{vendor} {i}", batch_date=batch, vendor_id=vendor)
        for batch in (DAY_1, DAY_2)
        for vendor in ("01", None)
        for i in range(20)
    ]
    lake.silver.replace(silver_rows(table(spark, rows)), [DAY_1, DAY_2])
    output_path = f"{lake.root}/compacted"
    *metrics, files_after = compact_silver(lake, output_path, rows_per_file).first()
    assert metrics == [DAY_1, 80, 4, 1600.0, 4]
    assert most_files / 2 <= files_after <= most_files
    assert values(spark.read.parquet(output_path), *SILVER_SCHEMA) == values(
        lake.silver.read(), *SILVER_SCHEMA
    )


def test_compaction_writes_one_file_per_small_date_partition(spark, awkward_data):
    trips_df = silver_rows(read_table(spark, awkward_data, "trips_raw"))
    partitions_by_date = (
        trips_df.groupBy("route_date", BATCH_COL, "vendor_id")
        .count()
        .groupBy("route_date")
    )
    expected_df = partitions_by_date.agg({"count": "sum", "*": "count"})
    result_df = queries.compact_silver(spark, awkward_data)
    assert values(result_df, "route_date", "row_count", "source_partitions") == values(
        expected_df, "route_date", "sum(count)", "count(1)"
    )
    assert set(values(result_df, "files_after")) == {1}
