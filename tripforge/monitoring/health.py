"""Pipeline health metrics across sites. Every function takes the output of ``parse_reports``.

Reports are aggregated to one row per site and batch date before any per-site window, so that sites
with many reruns do not cause partition skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripforge.monitoring.reports import (
    FAILED,
    VALIDATE_ONLY,
    last_step,
    reported_batch_date,
)
from tripforge.operators.lookup import join_lookup
from tripforge.operators.percentiles import exact_percentiles
from tripforge.schema import BATCH_COL
from tripforge.sources.workspace import materialize

# Use try_add so that an overflow from one site's corrupt counters does not fail the whole query.
_CHECKED_ROWS_SQL = "try_add(validation.valid_rows, validation.invalid_rows)"

# Maps each check name to (left expression, comparison operator, right expression).
CONSISTENCY_CHECKS = {
    "rows_conserved": ("ingestion.records_read", "=", _CHECKED_ROWS_SQL),
    "corrupt_agrees": (
        "ingestion.corrupt_records",
        "=",
        "validation.schema_corruption",
    ),
    "silver_within_valid": ("silver.rows", "<=", "validation.valid_rows"),
}


def summarize_step_durations(reports: DataFrame) -> DataFrame:
    """Return the run count, duration statistics and slowest site per batch date and step."""
    keys = ["ingestion_date", "step_name"]
    step_cols = F.inline("steps").alias("step_name", "seconds", "tries")
    steps = reports.select("site_id", "ingestion_date", step_cols)
    steps = materialize(
        steps.filter("step_name IS NOT NULL AND seconds IS NOT NULL"), "run-steps"
    )
    totals = steps.groupBy(keys).agg(
        F.sum("seconds").alias("total_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.min(F.struct(-F.col("seconds"), "site_id"))["site_id"].alias(
            "slowest_site_id"
        ),
    )
    percentiles = exact_percentiles(
        steps, keys, "seconds", {"median_seconds": 0.5, "p95_seconds": 0.95}
    )
    return join_lookup(totals, percentiles, keys).select(
        *keys,
        F.col("value_count").alias("step_runs"),
        "total_seconds",
        "median_seconds",
        "p95_seconds",
        "max_seconds",
        "slowest_site_id",
    )


def get_batch_states(reports: DataFrame) -> DataFrame:
    """Return the batch state for each site and day, from the site's first batch to its last.

    The latest publish attempt determines the state. Days without any run are ``missing``.
    """
    run_result = F.struct("file_name", "outcome", last_step().alias("step"))
    daily_runs = (
        reports.withColumn(BATCH_COL, reported_batch_date())
        .filter(F.isnotnull(BATCH_COL))
        .groupBy("site_id", BATCH_COL)
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("outcome") == FAILED).alias("failed_runs"),
            F.max(F.when(F.col("outcome") != VALIDATE_ONLY, run_result)).alias(
                "newest"
            ),
        )
    )
    # Fill date gaps by expanding each batch date up to the day before the next one.
    next_batch_date = F.lead(BATCH_COL).over(
        Window.partitionBy("site_id").orderBy(BATCH_COL)
    )
    calendar = daily_runs.withColumn(
        "until", F.coalesce(F.date_sub(next_batch_date, 1), BATCH_COL)
    )
    calendar = calendar.withColumn("day", F.explode(F.sequence(BATCH_COL, "until")))

    has_runs = F.col("day") == F.col(BATCH_COL)
    state = F.when(
        has_runs, F.coalesce("newest.outcome", F.lit(VALIDATE_ONLY))
    ).otherwise("missing")
    return calendar.select(
        "site_id",
        F.col("day").alias(BATCH_COL),
        *(
            F.when(has_runs, F.col(name)).otherwise(0).alias(name)
            for name in ("runs", "failed_runs")
        ),
        state.alias("state"),
        F.when(state == FAILED, F.col("newest.step")).alias("failed_step"),
    )


def find_consistency_violations(reports: DataFrame) -> DataFrame:
    """Return one row per report and failed check. Checks with a null operand are skipped."""
    checks_sql = ", ".join(
        f"struct('{name}' AS check_name, {left} AS left_value, {right} AS right_value,"
        f" {left} {comparison} {right} AS holds)"
        for name, (left, comparison, right) in CONSISTENCY_CHECKS.items()
    )
    return (
        reports.select("site_id", "file_name", "ingestion_date", "stats.*")
        .selectExpr("*", f"inline(array({checks_sql}))")
        .filter("NOT holds")
        .select(
            "site_id",
            "file_name",
            "check_name",
            "ingestion_date",
            "left_value",
            "right_value",
        )
    )


def detect_quality_alerts(
    reports: DataFrame, lookback: int = 7, min_history: int = 3
) -> DataFrame:
    """Compare each batch with a rolling baseline of its site's previous ``lookback`` batches.

    The baseline requires at least ``min_history`` batches. A batch is flagged when the rejection
    rate more than doubles or the row count falls by more than half.
    """
    window = (
        Window.partitionBy("site_id")
        .orderBy("ingestion_date")
        .rowsBetween(-lookback, -1)
    )
    prior_batch_count = F.count("*").over(window)
    prior_row_count = F.when(
        prior_batch_count >= min_history, F.sum("checked_rows").over(window)
    )
    metrics_df = (
        _get_latest_validation_counts(reports, min_checked_rows=1)
        .withColumn("invalid_rows", F.col("validation.invalid_rows"))
        .select(
            "site_id",
            "ingestion_date",
            "checked_rows",
            (F.col("invalid_rows") / F.col("checked_rows")).alias("invalid_share"),
            (F.sum("invalid_rows").over(window) / prior_row_count).alias(
                "baseline_share"
            ),
            (prior_row_count / prior_batch_count).alias("baseline_rows"),
        )
    )
    return metrics_df.selectExpr(
        "*",
        "(invalid_share > 2 * baseline_share) IS TRUE AS quality_alert",
        "(checked_rows < baseline_rows / 2) IS TRUE AS volume_alert",
    )


def count_rule_failures(reports: DataFrame) -> DataFrame:
    """Count failures per rule and batch date across all sites. Rule sets may differ by site."""
    failures = _get_latest_validation_counts(reports).select(
        "ingestion_date",
        "checked_rows",
        F.explode("validation").alias("rule_name", "failed"),
    )
    return (
        failures.filter(
            "rule_name NOT IN ('valid_rows', 'invalid_rows') AND failed IS NOT NULL"
        )
        .groupBy("ingestion_date", "rule_name")
        .agg(
            F.try_sum("failed").alias("failed_rows"),
            F.try_sum("checked_rows").alias("checked_rows"),
            F.try_divide(F.try_sum("failed"), F.try_sum("checked_rows")).alias(
                "failure_share"
            ),
            F.count_if(F.col("failed") > 0).alias("sites_affected"),
        )
    )


def _get_latest_validation_counts(
    reports: DataFrame, min_checked_rows: int | None = None
) -> DataFrame:
    """Return the latest available ``validation`` counters per site and batch date."""
    checked_rows = F.expr(_CHECKED_ROWS_SQL)
    is_usable = (
        checked_rows.isNotNull()
        if min_checked_rows is None
        else checked_rows >= min_checked_rows
    )
    return (
        reports.select("site_id", "ingestion_date", "file_name", "stats.validation")
        .filter(F.isnotnull("ingestion_date") & is_usable)
        .groupBy("site_id", "ingestion_date")
        .agg(F.max_by("validation", "file_name").alias("validation"))
        .withColumn("checked_rows", checked_rows)
    )
