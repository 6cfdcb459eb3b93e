"""Tests for stream crash recovery and out-of-order data. Normal runs are checked against SQL elsewhere."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.samples import (
    DAY_1,
    DAY_2,
    BASE_PICKUP_TIME,
    deliver,
    line,
    make_report_row,
    table,
    trip,
    values,
)
from tripforge.operators.rules import REASON_COL
from tripforge.schema import BATCH_COL, RAW_TRIP_SCHEMA
from tripforge.sources.bronze import BronzeTable
from tripforge.sources.tables import TABLE_SCHEMAS
from tripforge.sources.versioned_table import VersionedTable
from tripforge.streaming.demand import ZoneDemandJob
from tripforge.streaming.folders import INCREMENT_COL, AppendOnlyTable
from tripforge.streaming.publishing import (
    BronzeIngestJob,
    SilverUpsertJob,
    VendorRevenueJob,
)
from tripforge.streaming.rejections import (
    RejectBurstJob,
    RepairMatchJob,
    RuleCounterJob,
)
from tripforge.streaming.repeats import MessageDeduplicationJob
from tripforge.streaming.sites import SiteStatusJob


def simulate_crash_and_restart(job, stream):
    """Process available data, delete each checkpoint's last commit, and restart to force a replay."""
    job.catch_up(stream)
    for commits_dir in Path(job.root).glob("progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    job.catch_up(stream)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that runs a job over micro-batches, replaying the last to simulate a crash."""

    def run_job(job_cls, *micro_batches, schema=RAW_TRIP_SCHEMA):
        job = job_cls(spark, str(tmp_path / "job"), state_partitions=2)
        source_table = AppendOnlyTable(spark, str(tmp_path / "inbox"), schema)
        for rows in micro_batches[:-1]:
            source_table.deliver(table(spark, rows, schema).coalesce(1))
            job.catch_up(source_table.stream())
        source_table.deliver(table(spark, micro_batches[-1], schema).coalesce(1))
        simulate_crash_and_restart(job, source_table.stream())
        return job

    return run_job


def make_invalid_trip(trip_id, offset_minutes=0.0, **overrides):
    return trip(
        trip_id,
        BASE_PICKUP_TIME + timedelta(minutes=offset_minutes),
        fare_amount=-1.0,
        **overrides,
    )


def test_ingest_routes_each_line_exactly_once(spark, tmp_path):
    bronze = BronzeTable(spark, str(tmp_path / "in"))
    job = BronzeIngestJob(spark, str(tmp_path / "job"))
    deliver(f"{bronze.root}/{BATCH_COL}={DAY_2}", [line("a"), line("a")])
    job.catch_up(bronze.stream())
    deliver(
        f"{bronze.root}/{BATCH_COL}={DAY_1}", [line("b"), line("c", trip_distance="0")]
    )
    simulate_crash_and_restart(job, bronze.stream())
    assert values(job.accepted.read(), "trip_id") == ["a", "a", "b"]
    assert values(job.quarantine.read(), BATCH_COL, REASON_COL) == [
        (DAY_1, "positive_distance")
    ]


def test_ingest_skips_invalid_partitions_and_keeps_corrupt_lines(spark, tmp_path):
    bronze = BronzeTable(spark, str(tmp_path / "in"))
    job = BronzeIngestJob(spark, str(tmp_path / "job"))
    for partition_value in (DAY_1, f"{DAY_1}.bak", "20250310"):
        deliver(f"{bronze.root}/{BATCH_COL}={partition_value}", [line("a"), "\0\0"])
    job.catch_up(bronze.stream())
    assert job.result().collect() == [(DAY_1, "part.csv", 1, 1, 1, 20.0)]


def test_rule_counters_count_late_rows_once(feed):
    job = feed(
        RuleCounterJob,
        [make_invalid_trip("a", batch_date=DAY_2)],
        [make_invalid_trip("a"), trip("b")],
    )
    assert job.result().collect() == [("CMT", "fare_non_negative", 2, DAY_1, DAY_2)]


def test_deduplication_emits_message_only_in_its_first_micro_batch(feed):
    resend_date = DAY_1 + timedelta(days=900)
    resent_trip = trip(
        "a", batch_date=resend_date, ingestion_date=resend_date, tip_amount=None
    )
    first_batch = [trip("a", tip_amount=None)] * 2
    second_batch = [resent_trip, trip("a"), trip("a")]
    job = feed(MessageDeduplicationJob, first_batch, second_batch)
    assert values(job.messages.read(), INCREMENT_COL, "tip_amount") == [
        (0, None),
        (1, 4.0),
    ]


def test_upsert_ignores_late_arriving_older_version(feed):
    job = feed(
        SilverUpsertJob,
        [trip("a", minutes=40)],
        [trip("a"), trip("b"), make_invalid_trip("c")],
    )
    assert values(job.result(), "trip_id", "trip_duration_minutes") == [
        ("a", 40.0),
        ("b", 30.0),
    ]
    assert values(job.quarantine.read(), "trip_id", REASON_COL) == [
        ("c", "fare_non_negative")
    ]


def test_revenue_is_reattributed_when_trip_is_updated(feed):
    next_hour = BASE_PICKUP_TIME + timedelta(hours=1)
    job = feed(VendorRevenueJob, [trip("a")], [trip("a", next_hour, vendor_id="VTS")])
    assert values(job.result(), "hour_start", "vendor_id", "trip_count") == [
        (next_hour, "VTS", 1)
    ]


def test_future_timestamp_does_not_drop_on_time_rows(feed):
    last_day = DAY_1 + timedelta(days=3)
    future_trip = trip("future", BASE_PICKUP_TIME + timedelta(days=400))
    latest_pickup = BASE_PICKUP_TIME + timedelta(days=3.6)
    job = feed(
        ZoneDemandJob,
        [trip("a"), future_trip, trip("newest", latest_pickup, batch_date=last_day)],
        [
            trip("a", batch_date=last_day),
            trip("just in time", BASE_PICKUP_TIME.replace(hour=0), batch_date=last_day),
            trip("too late", batch_date=last_day + timedelta(days=1)),
        ],
    )
    assert values(job.result(), "pickups") == [1] * 12
    excluded_rows = values(job.set_aside.read(), "trip_id", "lag_days")
    assert excluded_rows == [("future", -400), ("too late", 4)]


def test_late_row_merges_two_bursts(feed):
    first_batch = [make_invalid_trip("a", minutes) for minutes in (0, 1, 21, 22, 32.01)]
    job = feed(RejectBurstJob, first_batch, [make_invalid_trip("a", 11)])
    assert values(job.result(), "burst_start", "burst_end", "rejected_rows") == [
        (BASE_PICKUP_TIME, BASE_PICKUP_TIME + timedelta(minutes=22), 5)
    ]


def test_burst_spans_midnight_and_only_affected_days_are_recomputed(spark, feed):
    minutes_to_midnight = 16 * 60
    first_batch = [
        make_invalid_trip("a", minutes_to_midnight - 12),
        make_invalid_trip("b", minutes_to_midnight + 8),
    ]
    first_batch += [
        make_invalid_trip("c", 9000),
        make_invalid_trip("d", 9010),
        make_invalid_trip("e", minutes_to_midnight + 18.01),
    ]
    job = feed(
        RejectBurstJob, first_batch, [make_invalid_trip("f", minutes_to_midnight - 2)]
    )
    bursts = values(job.result(), "burst_start", "rejected_rows")
    assert [
        ((start - BASE_PICKUP_TIME).total_seconds() / 60, row_count)
        for start, row_count in bursts
    ] == [
        (minutes_to_midnight - 12, 3),
        (9000, 2),
    ]
    runs_table = VersionedTable(spark, f"{job.root}/runs", {})
    assert runs_table.version().changed_since(runs_table.version(1)) == {str(DAY_1)}


def test_each_repair_is_matched_once_regardless_of_arrival_order(feed):
    repairs = [
        trip("a", batch_date=DAY_1 + timedelta(days=wait_days))
        for wait_days in (-1, 0, 3, 4)
    ]
    job = feed(
        RepairMatchJob,
        [make_invalid_trip("a"), trip("a"), trip("b")],
        [
            make_invalid_trip("a"),
            *repairs,
            make_invalid_trip("b"),
            make_invalid_trip("b"),
            make_invalid_trip(None),
            trip(None),
        ],
    )
    assert values(job.result(), "trip_id", "wait_days") == [
        ("a", 0),
        ("a", 3),
        ("b", 0),
    ]


def test_late_success_clears_only_earlier_failures(feed):
    failures = [make_report_row(1, run_no, {}) for run_no in (1, 2, 4)]
    success = make_report_row(1, 3, {"stats": {"gold": {}}})
    late_reports = [success, make_report_row(1, 5, None)]
    job = feed(
        SiteStatusJob, failures, late_reports, schema=TABLE_SCHEMAS["run_reports"]
    )
    latest_failure_file = failures[-1]["file_name"]
    assert job.result().collect() == [
        (1, 4, 3, latest_failure_file, "failed", success["file_name"], 1)
    ]
