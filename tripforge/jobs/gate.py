"""The data quality gate, which prevents a broken feed from reaching the reports.

A batch whose share of invalid rows exceeds the ``max_invalid_share`` setting is held. Its quarantine
and validation report are still written for review, and previously published data is unchanged.
"""

from pyspark.sql import DataFrame

from tripforge.jobs import steps
from tripforge.jobs.lake import Lake
from tripforge.schema import BATCH_COL, Schema
from tripforge.sources.tables import create_small_df

DECISIONS_SCHEMA: Schema = {
    BATCH_COL: "date",
    "records_read": "bigint",
    "invalid_rows": "bigint",
    "invalid_share": "double",
    "decision": "string",
}


def filter_passing_batches(
    lake: Lake, results: steps.ValidationResults
) -> steps.ValidationResults:
    """Return the validation results of the batches that pass the quality gate."""
    threshold = lake.settings.max_invalid_share
    return {
        batch: result
        for batch, result in results.items()
        if result.invalid_share <= threshold
    }


def publish_passing_batches(lake: Lake, raw_df: DataFrame) -> DataFrame:
    """Write silver for the batches in ``raw_df`` that pass the gate, and return all decisions."""
    results = steps.compute_validation_results(lake, raw_df)
    passing_batches = filter_passing_batches(lake, results)
    steps.store_quarantine(lake, raw_df, results)
    steps.write_silver(lake, raw_df, passing_batches)

    decisions = []
    for batch, result in results.items():
        metrics = (result.records_read, result.invalid_rows, result.invalid_share)
        decisions.append(
            (batch, *metrics, "published" if batch in passing_batches else "held")
        )
    return create_small_df(lake.spark, DECISIONS_SCHEMA, decisions)
