"""Monitoring queries over the run reports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripforge.monitoring import health
from tripforge.monitoring.reports import (
    summarize_latest_runs,
    parse_reports,
    get_run_details,
    build_run_history,
)
from tripforge.sources.tables import read_table


def monitoring_summary(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Summarize each site's latest run reports with step counts and layer statistics.

    Returns one row per parseable report among each site's latest ``limit`` files.
    """
    return summarize_latest_runs(read_table(spark, data_dir, "run_reports"), limit)


def recent_run_details(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """List the paths and all statistics of each site's latest run reports.

    Returns one row per report and statistic, including per-rule counts and output paths.
    """
    return get_run_details(read_table(spark, data_dir, "run_reports"), limit)


def parse_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all parseable reports into a typed run history.

    Returns one row per report with its ``outcome``: complete, validate_only or failed. Truncated,
    missing and unrelated files are skipped.
    """
    return build_run_history(_reports(spark, data_dir))


def step_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize step durations per batch date and identify the slowest site.

    Returns one row per batch date and step, including failed runs and reruns. The median and 95th
    percentile are exact.
    """
    return health.summarize_step_durations(_reports(spark, data_dir))


def batch_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each site's daily batch was published, failed or never ran.

    Batches whose ``state`` is missing or failed need a rerun. ``failed_step`` identifies where a
    run failed.
    """
    return health.get_batch_states(_reports(spark, data_dir))


def run_report_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose counts do not reconcile, which suggests lost or duplicated rows.

    Returns one row per report and failed check, with the two compared values.
    """
    return health.find_consistency_violations(_reports(spark, data_dir))


def run_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches with a rejection rate spike or volume drop relative to their site's baseline.

    Returns one row per site and batch date, compared with up to seven preceding batches. Only the
    latest run of each batch is used.
    """
    return health.detect_quality_alerts(_reports(spark, data_dir))


def rule_failure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how often each rule fails per day across all sites.

    Returns one row per batch date and rule, using only run reports. Reruns are deduplicated.
    """
    return health.count_rule_failures(_reports(spark, data_dir))


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_reports(read_table(spark, data_dir, "run_reports"))
