"""Apply trip erasure requests to the stored layers without reprocessing bronze."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tripforge.jobs.lake import Lake
from tripforge.jobs.steps import store_gold
from tripforge.sources.batch_table import BatchTable, count_rows_by_batch
from tripforge.sources.workspace import scratch_tables


@dataclass(frozen=True)
class ErasureCounts:
    """The number of rows deleted from one batch."""

    quarantine_rows: int = 0
    silver_rows: int = 0


def erase_trips(lake: Lake, requests_df: DataFrame) -> dict[date, ErasureCounts]:
    """Delete each ``trip_id`` in ``requests_df`` from quarantine and silver, and recompute gold.

    Returns deleted row counts per affected batch; files of other batches are not touched. Null,
    duplicate and unknown ids are ignored. Bronze, bad records and reports are not modified.
    Gold is rewritten first, so an interrupted job still finds the trips when it is rerun.
    If it stops while a batch's files are being moved into place, the audit flags it for a rerun.
    """
    with scratch_tables(lake.spark, "erasure") as scratch:
        ids_df = scratch.store(requests_df.select("trip_id").distinct())

        def plan_erasure(table: BatchTable) -> tuple[dict[date, int], DataFrame]:
            counts = count_rows_by_batch(
                table.read().join(ids_df, "trip_id", "left_semi")
            )
            return counts, table.read(counts).join(ids_df, "trip_id", "left_anti")

        quarantine_counts, retained_quarantine_df = plan_erasure(lake.quarantine)
        silver_counts, retained_silver_df = plan_erasure(lake.silver)
        store_gold(lake, silver_counts, retained_silver_df)
        lake.silver.replace(retained_silver_df, silver_counts)
        lake.quarantine.replace(retained_quarantine_df, quarantine_counts)
    affected_batches = sorted(quarantine_counts.keys() | silver_counts.keys())
    return {
        batch: ErasureCounts(
            quarantine_counts.get(batch, 0), silver_counts.get(batch, 0)
        )
        for batch in affected_batches
    }
