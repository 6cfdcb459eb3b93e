"""Fault injection drills that show retries and backfills recovering from storage failures."""

import logging
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import NoReturn

from pyspark.sql import DataFrame

from tripforge.concurrency import run_concurrently
from tripforge.jobs.daily import backfill, run_batch, run_batches
from tripforge.jobs.lake import Lake
from tripforge.plans.gold import GOLD_TABLES, GoldTable
from tripforge.sources.batch_table import BatchTable, count_rows_by_batch
from tripforge.sources.bronze import BronzeTable

log = logging.getLogger(__name__)


class DrillOutage(OSError):
    """A simulated storage failure injected by a drill."""


class _UnavailableTable(BatchTable):
    def replace(self, *_args: object) -> NoReturn:
        raise DrillOutage(f"{self.root} is unreachable")


class OutageLake(Lake):
    """A lake in which writes fail for every gold table except the first."""

    def gold(self, table: GoldTable) -> BatchTable:
        batch_table = super().gold(table)
        return (
            batch_table
            if table == GOLD_TABLES[0]
            else _UnavailableTable(**vars(batch_table))
        )


@dataclass(frozen=True)
class FlakyLake(Lake):
    """A lake that fails the initial attempts to read bronze and write all but the first gold table."""

    ingestion_faults: int = 0
    gold_faults: int = 0
    _uses: Counter = field(default_factory=Counter)

    @property
    def bronze(self) -> BronzeTable:
        if self._is_down("bronze", self.ingestion_faults):
            raise DrillOutage(f"{super().bronze.root} is unreachable")
        return super().bronze

    def gold(self, table: GoldTable) -> BatchTable:
        batch_table = super().gold(table)
        is_down = table != GOLD_TABLES[0] and self._is_down(
            table.name, self.gold_faults
        )
        return _UnavailableTable(**vars(batch_table)) if is_down else batch_table

    def _is_down(self, layer: str, fault_count: int) -> bool:
        self._uses[layer] += 1
        return self._uses[layer] <= fault_count


def run_retry_drill(lake: Lake, fault_counts: Mapping[date, tuple[int, int]]) -> None:
    """Run each batch separately, injecting its (ingestion, gold) failures from ``fault_counts``.

    A batch that exhausts its retries is reported as failed, and the others continue.
    """

    def run_with_faults(batch: date) -> None:
        try:
            run_batch(
                FlakyLake(lake.spark, lake.root, lake.settings, *fault_counts[batch]),
                batch,
            )
        except DrillOutage as outage:
            log.info("the batch of %s ran out of tries: %s", batch, outage)

    run_concurrently(
        lake.spark, (partial(run_with_faults, batch) for batch in fault_counts)
    )


def run_recovery_drill(lake: Lake, raw_df: DataFrame) -> None:
    """Publish ``raw_df`` with a simulated outage during its latest batch, then backfill to recover.

    Afterwards the layers match those of a successful run, and the run log shows both attempts.
    """
    batches = list(count_rows_by_batch(raw_df))
    if not batches:
        return
    run_batches(lake, batches[:-1], raw_df)
    try:
        run_batches(
            OutageLake(lake.spark, lake.root, lake.settings), batches[-1:], raw_df
        )
    except DrillOutage as outage:
        log.info("the run failed as planned: %s", outage)
    backfill(lake, raw_df)
