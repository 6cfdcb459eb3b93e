"""Daily jobs: publish a batch, validate it only, rebuild its gold tables, or backfill.

Every job overwrites whole batches, so jobs are idempotent and a failure is recovered by rerunning.
Each step processes ``batches_per_run`` batches together rather than looping over individual days.
"""

from collections.abc import Collection, Iterator
from contextlib import ExitStack, contextmanager
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame

from tripforge.concurrency import run_concurrently
from tripforge.jobs import steps
from tripforge.jobs.gate import filter_passing_batches
from tripforge.jobs.lake import Lake
from tripforge.monitoring.run_log import PUBLISH_JOB, VALIDATE_JOB, JobRun
from tripforge.sources.batch_table import (
    MissingBatchError,
    WriteResult,
    count_rows_by_batch,
    in_batches,
)
from tripforge.sources.workspace import cached


def run_batch(lake: Lake, batch: date, run_id: str | None = None) -> JobRun:
    """Process one day's CSV files into quarantine, silver and gold, and record the run.

    A batch without a bronze directory raises ``MissingBatchError``.
    """
    return _publish(lake, [batch], None, run_id)


def run_batches(
    lake: Lake,
    batches: Collection[date],
    raw: DataFrame | None = None,
    run_id: str | None = None,
) -> list[JobRun]:
    """Process multiple batches like ``run_batch``, using typed ``raw`` rows instead of CSV if given."""
    return [
        _publish(lake, chunk, raw, run_id) for chunk in _chunk_batches(lake, batches)
    ]


def validate_batch(lake: Lake, batch: date, run_id: str | None = None) -> JobRun:
    """Validate one day's CSV files and overwrite its quarantine, without modifying silver or gold.

    Invalid rows never fail the job; a missing bronze directory does.
    """
    return _validate(lake, [batch], run_id)


def validate_batches(
    lake: Lake, batches: Collection[date], run_id: str | None = None
) -> list[JobRun]:
    """Validate multiple batches like ``validate_batch``."""
    return [_validate(lake, chunk, run_id) for chunk in _chunk_batches(lake, batches)]


def build_gold(lake: Lake, batch: date) -> dict[str, WriteResult]:
    """Rebuild one batch's gold tables from stored silver and return their paths and row counts.

    A batch without a silver directory raises ``MissingBatchError``.
    """
    return lake.settings.gold_retry.call(partial(steps.store_gold, lake, [batch]))[
        batch
    ]


def backfill(
    lake: Lake, raw: DataFrame | None = None, run_id: str | None = None
) -> list[date]:
    """Process all delivered but unpublished batches and return their dates.

    This covers new batches, gaps, batches held by the quality gate, and failed or killed runs.
    Published batches are skipped.
    """
    delivered = lake.bronze.batches() if raw is None else count_rows_by_batch(raw)
    pending = sorted(set(delivered) - lake.run_log.published_batches())
    run_batches(lake, pending, raw, run_id)
    return pending


def _chunk_batches(lake: Lake, batches: Collection[date]) -> Iterator[tuple[date, ...]]:
    return batched(sorted(batches), lake.settings.batches_per_run)


def _publish(
    lake: Lake, batches: Collection[date], raw: DataFrame | None, run_id: str | None
) -> JobRun:
    with lake.run_log.record(PUBLISH_JOB, batches, run_id) as run:
        with _read_and_validate(lake, run, raw) as (ingested_df, results), run.step(
            "transformation"
        ):
            passing_batches = filter_passing_batches(lake, results)
            run.held.update(results.keys() - passing_batches.keys())
            run.note("silver", steps.write_silver(lake, ingested_df, passing_batches))
        store_gold = partial(steps.store_gold, lake, passing_batches)
        run.note("gold", run.retried_step("gold", lake.settings.gold_retry, store_gold))
    return run


def _validate(lake: Lake, batches: Collection[date], run_id: str | None) -> JobRun:
    with lake.run_log.record(VALIDATE_JOB, batches, run_id) as run, _read_and_validate(
        lake, run
    ):
        return run


@contextmanager
def _read_and_validate(
    lake: Lake, run: JobRun, raw: DataFrame | None = None
) -> Iterator[tuple[DataFrame, steps.ValidationResults]]:
    """Read and validate the run's batches. CSV is parsed once and cached until the context exits."""

    def ingest() -> tuple[DataFrame, steps.ValidationResults]:
        # Unpersist anything cached by a previous attempt.
        caches.close()
        if raw is None:
            parsed_df = caches.enter_context(
                cached(steps.read_bronze(lake, run.batches))
            )
            return parsed_df, steps.compute_validation_results(
                lake, parsed_df, run.batches
            )
        filtered_df = raw.filter(in_batches(run.batches))
        batch_results = steps.compute_validation_results(lake, filtered_df)
        if missing := [
            str(batch) for batch in run.batches if batch not in batch_results
        ]:
            raise MissingBatchError(
                f"the given rows hold no batch {', '.join(missing)}"
            )
        return filtered_df, batch_results

    with ExitStack() as caches:
        ingested_df, results = run.retried_step(
            "ingestion", lake.settings.ingestion_retry, ingest
        )
        # Monitoring identifies validation-only runs by the absence of ingestion counts.
        if run.job != VALIDATE_JOB:
            run.note(
                "ingestion",
                {batch: results[batch].ingestion_report() for batch in results},
            )

        with run.step("validation"):
            writers = [
                steps.store_quarantine,
                *([steps.store_bad_records] if raw is None else []),
            ]
            write_tasks = (
                partial(writer, lake, ingested_df, results) for writer in writers
            )
            quarantine_writes = run_concurrently(lake.spark, write_tasks)[0]
            run.note(
                "validation",
                {batch: results[batch].validation_report() for batch in results},
            )
            if run.job != VALIDATE_JOB:
                run.note(
                    "quarantine_path",
                    {batch: quarantine_writes[batch].path for batch in results},
                )
        yield ingested_df, results
