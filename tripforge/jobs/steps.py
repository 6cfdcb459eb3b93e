"""Pipeline steps shared by the jobs. Each processes any number of batches in one pass."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.concurrency import run_concurrently
from tripforge.jobs.lake import Lake
from tripforge.operators.csv_lines import RAW_LINE_COL, find_corrupt_lines
from tripforge.operators.rules import failure_counts
from tripforge.plans.gold import GOLD_TABLES, aggregate_gold_tables
from tripforge.plans.silver import silver_rows
from tripforge.plans.validation import invalid_rows
from tripforge.schema import BATCH_COL, CORRUPT_RECORD_COL
from tripforge.sources.batch_table import WriteResult
from tripforge.sources.tables import create_small_df
from tripforge.sources.workspace import scratch_tables


@dataclass(frozen=True)
class ValidationResult:
    """Validation counts for one batch. A row is counted under every rule that it fails."""

    valid_rows: int
    invalid_rows: int
    failures: Mapping[str, int]

    @property
    def records_read(self) -> int:
        """The total row count, including duplicate and corrupt rows."""
        return self.valid_rows + self.invalid_rows

    @property
    def corrupt_records(self) -> int:
        """The number of rows that violate the schema."""
        return self.failures["schema_corruption"]

    @property
    def invalid_share(self) -> float:
        """The fraction of rows that are invalid, or 0 for an empty batch."""
        return self.invalid_rows / max(self.records_read, 1)

    def ingestion_report(self) -> dict[str, int]:
        """Return the batch's ingestion metrics for the run report."""
        return {
            "records_read": self.records_read,
            "corrupt_records": self.corrupt_records,
        }

    def validation_report(self) -> dict[str, int]:
        """Return the batch's validation metrics for the run report."""
        return {
            "valid_rows": self.valid_rows,
            "invalid_rows": self.invalid_rows,
            **self.failures,
        }


ValidationResults = Mapping[date, ValidationResult]


def read_bronze(lake: Lake, batches: Collection[date]) -> DataFrame:
    """Read ``batches`` as typed rows. Only corrupt rows keep ``file_name``, for the producer."""
    df = lake.bronze.read(batches)
    return df.withColumn(
        "file_name", F.when(F.isnotnull(CORRUPT_RECORD_COL), F.col("file_name"))
    )


def compute_validation_results(
    lake: Lake, raw: DataFrame, batches: Collection[date] = ()
) -> ValidationResults:
    """Count failures for all rules in one scan. Any of ``batches`` without rows get zero counts."""
    rules = lake.settings.rules
    rule_names = [rule.name for rule in rules]
    results = dict.fromkeys(
        batches, ValidationResult(0, 0, dict.fromkeys(rule_names, 0))
    )
    counts = raw.groupBy(BATCH_COL).agg(*failure_counts(rules))
    for batch, valid, invalid, *failures in counts.collect():
        results[batch] = ValidationResult(
            valid, invalid, dict(zip(rule_names, failures, strict=True))
        )
    return results


def store_bad_records(
    lake: Lake, raw: DataFrame, verdicts: ValidationResults
) -> dict[date, WriteResult]:
    """Write corrupt lines to bad records. ``line_no`` is null because files are read in splits."""
    lines = raw.filter(F.isnotnull(CORRUPT_RECORD_COL)).selectExpr(
        BATCH_COL,
        "file_name",
        "CAST(NULL AS bigint) AS line_no",
        f"{CORRUPT_RECORD_COL} AS {RAW_LINE_COL}",
    )
    return lake.bad_records.replace(
        find_corrupt_lines(lines, lake.settings.feed), verdicts
    )


def store_quarantine(
    lake: Lake, raw: DataFrame, verdicts: ValidationResults
) -> dict[date, WriteResult]:
    """Overwrite the quarantined rows and validation report for each batch in ``verdicts``."""
    rejected = invalid_rows(raw, lake.settings.rules)
    report_rows = [
        (day, *result.validation_report().values()) for day, result in verdicts.items()
    ]
    reports = create_small_df(lake.spark, lake.validation_reports.schema, report_rows)
    write_tasks = (
        partial(lake.quarantine.replace, rejected, verdicts),
        partial(lake.validation_reports.replace, reports, verdicts),
    )
    return run_concurrently(lake.spark, write_tasks)[0]


def write_silver(
    lake: Lake, raw: DataFrame, verdicts: ValidationResults
) -> dict[date, WriteResult]:
    """Overwrite the silver rows for each batch in ``verdicts``."""
    trips = silver_rows(raw, [BATCH_COL, *lake.settings.feed], lake.settings.rules)
    return lake.silver.replace(trips, verdicts)


def store_gold(
    lake: Lake, batches: Collection[date], silver: DataFrame | None = None
) -> dict[date, dict[str, WriteResult]]:
    """Overwrite gold for ``batches`` from one scan of ``silver`` (default: the stored table)."""
    silver = lake.silver.read(batches) if silver is None else silver
    with scratch_tables(lake.spark, "gold") as scratch:
        summaries = scratch.store(aggregate_gold_tables(silver))
        write_tasks = (
            partial(lake.gold(table).replace, table.pick(summaries), batches)
            for table in GOLD_TABLES
        )
        table_results = list(
            zip(GOLD_TABLES, run_concurrently(lake.spark, write_tasks), strict=True)
        )
    return {
        batch: {table.name: results[batch] for table, results in table_results}
        for batch in batches
    }
