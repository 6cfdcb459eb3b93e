"""Queries that run the streaming jobs against the tables in a data directory.

Each table is replayed in several increments. The job processes the available data and stops after
each one, so every increment after the first is processed by a job resumed from its checkpoint.
"""

from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tripforge.concurrency import run_concurrently
from tripforge.functions.draws import uniform_int, uniform
from tripforge.sources.batch_table import count_rows_by_batch, in_batches
from tripforge.sources.bronze import BronzeTable
from tripforge.sources.tables import TABLE_SCHEMAS, read_table
from tripforge.sources.workspace import new_work_path
from tripforge.streaming.demand import ZoneDemandJob
from tripforge.streaming.folders import AppendOnlyTable
from tripforge.streaming.job import StreamJob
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

NUM_INCREMENTS = 3
_ROWS_PER_PARTITION = 5_000_000


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they land, routing each line exactly once, and return per-file totals.

    Valid rows are accepted and invalid rows are quarantined. Deduplication happens downstream.
    """
    lines_df = read_table(spark, data_dir, "bronze_lines")
    job = BronzeIngestJob(spark, new_work_path(spark, "stream"))
    bronze = BronzeTable(spark, new_work_path(spark, "bronze"))
    stream = bronze.stream()
    for increment_df in _split_into_increments(
        lines_df, list(count_rows_by_batch(lines_df))
    ):
        bronze.land(increment_df)
        job.catch_up(stream)
    return job.result()


def stream_rule_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of validation rule failures per vendor.

    Returns one row per vendor and rule, with the first and last batch in which the rule failed.
    """
    return _run_trip_stream(spark, data_dir, RuleCounterJob)


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid trip messages, emitting each exactly once.

    A revision is a distinct message, so a trip ID can appear more than once.
    """
    return _run_trip_stream(spark, data_dir, MessageDeduplicationJob)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid version of each trip into a silver table.

    Returns one row per trip across all batches, with its features. Invalid rows are quarantined.
    """
    return _run_trip_stream(spark, data_dir, SilverUpsertJob)


def stream_vendor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly revenue per vendor, correcting the totals when a trip is revised.

    A newer version retracts the previous version's fare, even if the hour or vendor has changed.
    """
    return _run_trip_stream(spark, data_dir, VendorRevenueJob)


def stream_zone_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time pickups per zone in sliding one-hour windows.

    Windows slide every 15 minutes. Future-dated rows and rows more than three days late go to a
    side output.
    """
    return _run_trip_stream(spark, data_dir, ZoneDemandJob)


def stream_reject_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of rejected trips per vendor, such as those caused by faulty meters.

    Returns one row per burst: two or more rejected rows with at most ten minutes between
    consecutive pickups.
    """
    return _run_trip_stream(spark, data_dir, RejectBurstJob)


def stream_repair_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rejected trips with valid versions that arrive within three days.

    Returns one row per trip and pair of batches, so quarantine cases can be closed automatically.
    """
    return _run_trip_stream(spark, data_dir, RepairMatchJob)


def stream_site_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each site's latest run status from reports that may arrive out of order.

    Returns one row per site. Use ``failures_since_complete`` for alerting.
    """
    reports_df = read_table(spark, data_dir, "run_reports")
    increment_index = uniform_int(
        uniform(0, "arrival", "site_id", "file_name"), 0, NUM_INCREMENTS - 1
    )
    increments = [
        reports_df.filter(increment_index == i) for i in range(NUM_INCREMENTS)
    ]
    return _run_increments(
        _create_job(spark, SiteStatusJob, reports_df.count()), "run_reports", increments
    )


def _create_job(
    spark: SparkSession, job_cls: type[StreamJob], row_count: int
) -> StreamJob:
    """Create a job with state partitions sized to the input, as each micro-batch commits them all."""
    num_partitions = max(
        row_count // _ROWS_PER_PARTITION, spark.sparkContext.defaultParallelism
    )
    return job_cls(
        spark, new_work_path(spark, "stream"), state_partitions=num_partitions
    )


def _run_trip_stream(
    spark: SparkSession, data_dir: str, job_cls: type[StreamJob]
) -> DataFrame:
    raw_df = read_table(spark, data_dir, "trips_raw")
    batch_counts = count_rows_by_batch(raw_df)
    job = _create_job(spark, job_cls, sum(batch_counts.values()))
    return _run_increments(
        job, "trips_raw", _split_into_increments(raw_df, list(batch_counts))
    )


def _run_increments(
    job: StreamJob, table_name: str, increments: list[DataFrame]
) -> DataFrame:
    source = AppendOnlyTable(
        job.spark, new_work_path(job.spark, "inbox"), TABLE_SCHEMAS[table_name]
    )
    stream = source.stream()
    for staging_path in run_concurrently(
        job.spark, (partial(source.stage, df) for df in increments)
    ):
        source.release(staging_path)
        job.catch_up(stream)
    return job.result()


def _split_into_increments(df: DataFrame, batch_dates: list[date]) -> list[DataFrame]:
    boundaries = sorted(
        {len(batch_dates) * i // NUM_INCREMENTS for i in range(NUM_INCREMENTS + 1)}
    )
    return [
        df.filter(in_batches(batch_dates[start:end]))
        for start, end in pairwise(boundaries)
    ]
