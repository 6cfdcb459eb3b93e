"""Replay quarantined rows after validation limits are relaxed, without rereading bronze."""

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.jobs import steps
from tripforge.jobs.lake import Lake
from tripforge.monitoring.run_log import REPLAY_JOB
from tripforge.operators.latest import keep_latest
from tripforge.operators.lookup import join_lookup
from tripforge.plans.silver import silver_rows
from tripforge.schema import BATCH_COL, DROPOFF_TIME_COL
from tripforge.sources.batch_table import in_batches
from tripforge.sources.workspace import materialize

log = logging.getLogger(__name__)

_TRIP_KEY = ["trip_id", BATCH_COL]


def replay_quarantine(lake: Lake, run_id: str | None = None) -> dict[date, int]:
    """Apply relaxed rules to the published batches and return the released row count per batch.

    Batches that were only validated or were held by the quality gate have no silver to merge into
    and are left for a backfill. So are batches from an interrupted replay, as its report shows. A
    batch whose quarantine was changed by a later validation is skipped with a warning and must be
    rerun.
    """
    published = lake.run_log.published_batches()
    if stale := published & lake.run_log.revalidated_batches():
        days = ", ".join(map(str, sorted(stale)))
        log.warning(
            "the quarantine of %s no longer complements its silver; run it again", days
        )
    revalidated = revalidate_quarantine(lake, published - stale)
    if revalidated:
        with lake.run_log.record(REPLAY_JOB, revalidated, run_id) as run:
            with run.step("transformation"):
                totals = release(lake, revalidated)
                run.note(
                    "validation",
                    {day: totals[day].validation_report() for day in totals},
                )
            with run.step("gold"):
                run.note("gold", steps.store_gold(lake, revalidated))
    return {batch: result.valid_rows for batch, result in revalidated.items()}


def revalidate_quarantine(
    lake: Lake, batches: Collection[date]
) -> steps.ValidationResults:
    """Apply current rules to quarantined rows and return results for batches with valid rows."""
    results = steps.compute_validation_results(lake, lake.quarantine.read(batches))
    return {batch: result for batch, result in results.items() if result.valid_rows}


def release(
    lake: Lake, revalidated: steps.ValidationResults
) -> steps.ValidationResults:
    """Move rows that passed ``revalidate_quarantine`` to silver and return full-batch results.

    Released rows are deduplicated with their batch's silver rows by the usual rules. The rest stay
    in quarantine with their new failure reasons, and the validation reports are updated.
    """
    quarantined = materialize(lake.quarantine.read(revalidated), "replayed-quarantine")
    reports = lake.validation_reports.read(revalidated).select(BATCH_COL, "valid_rows")
    totals = {
        batch: replace(
            revalidated[batch], valid_rows=valid_before + revalidated[batch].valid_rows
        )
        for batch, valid_before in reports.collect()
    }
    released = silver_rows(
        quarantined, [BATCH_COL, *lake.settings.feed], lake.settings.rules
    )
    _merge_into_silver(lake, released, revalidated)
    steps.store_quarantine(lake, quarantined, totals)
    return totals


def _merge_into_silver(
    lake: Lake, incoming: DataFrame, batches: Collection[date]
) -> None:
    """Upsert ``incoming``, rewriting only partitions that receive a row or have a matching key."""
    partition_cols = [BATCH_COL, *lake.silver.partition_by]
    existing = lake.silver.read(batches)
    incoming_keys = incoming.select(*_TRIP_KEY, F.lit(True).alias("is_rival"))
    affected_partitions = materialize(
        existing.join(incoming_keys, _TRIP_KEY, "left")
        .unionByName(incoming.withColumn("is_rival", F.lit(False)))
        .groupBy(partition_cols)
        .agg(
            F.count("*").alias("contenders"),
            F.count("is_rival").alias("involved"),
            F.count_if("is_rival").alias("rivals"),
        )
        .filter("involved > 0"),
        "replayed-folders",
    )
    may_become_empty = F.expr("rivals > 0 AND involved = contenders")
    overwrite_batches = affected_partitions.agg(
        F.collect_set(F.when(may_become_empty, F.col(BATCH_COL)))
    ).first()[0]

    def merge_latest(target: DataFrame, condition: Column) -> DataFrame:
        return keep_latest(
            target.unionByName(incoming).filter(condition),
            _TRIP_KEY,
            [DROPOFF_TIME_COL],
        )

    affected_rows = join_lookup(
        existing, affected_partitions, partition_cols, "left_semi"
    )
    lake.silver.replace_partitions(
        merge_latest(affected_rows, ~in_batches(overwrite_batches))
    )
    # A partition left empty by the merge can only be removed by overwriting its whole batch.
    if overwrite_batches:
        lake.silver.replace(
            merge_latest(existing, in_batches(overwrite_batches)), overwrite_batches
        )
