"""File-based run log that tracks job runs and batch completion."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.concurrency import run_concurrently
from tripforge.monitoring.reports import (
    DEFAULT_PREFIX,
    last_step,
    parse_reports,
    reported_batch_date,
)
from tripforge.retry import RetryPolicy, T
from tripforge.schema import BATCH_COL
from tripforge.sources import storage
from tripforge.sources.tables import TABLE_SCHEMAS, create_empty_df

log = logging.getLogger(__name__)

PUBLISH_JOB = "publish"
REPLAY_JOB = "replay"
VALIDATE_JOB = "validate"

_START_RECORD = ".started"


@dataclass
class JobRun:
    """A single job run over a set of batches, with shared steps and per-batch statistics.

    ``held`` contains the batches that the quality gate blocked from publishing.
    """

    run_id: str
    job: str
    stats: dict[date, dict[str, Any]]
    status: str = "running"
    error: str | None = None
    start_time: float = field(default_factory=time.time)
    end_time: float | None = None
    steps: list[dict[str, Any]] = field(default_factory=list)
    held: set[date] = field(default_factory=set)

    @property
    def batches(self) -> list[date]:
        """The batch dates covered by this run."""
        return list(self.stats)

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Register a step and record its duration, even if it fails."""
        entry: dict[str, Any] = {"name": name}
        self.steps.append(entry)
        started_at = time.monotonic()
        try:
            yield
        finally:
            entry["duration_seconds"] = round(time.monotonic() - started_at, 2)
            log.info("run %s: %s", self.run_id, entry)

    def retried_step(
        self, name: str, retry_policy: RetryPolicy, action: Callable[[], T]
    ) -> T:
        """Run ``action`` as one step with retries, recording the attempt count in ``tries``."""

        def run_attempt() -> T:
            self.steps[-1]["tries"] = self.steps[-1].get("tries", 0) + 1
            return action()

        with self.step(name):
            return retry_policy.call(run_attempt)

    def note(self, key: str, values: Mapping[date, Any]) -> None:
        """Set the statistic ``key`` for each batch in ``values``."""
        for batch, value in values.items():
            self.stats[batch][key] = value

    def report(self, batch: date) -> str:
        """Serialize the report for ``batch`` to JSON."""
        payload = {
            "ingestion_date": str(batch),
            **vars(self),
            "stats": self.stats[batch],
        }
        if batch in payload.pop("held"):
            payload["status"] = "held"
        return json.dumps(payload, indent=2, default=vars)


@dataclass(frozen=True)
class RunLog:
    """Stores one JSON report per run and batch under ``root``. File names sort by start time."""

    spark: SparkSession
    root: str
    prefix: str = DEFAULT_PREFIX

    @contextmanager
    def record(
        self, job: str, batches: Collection[date], run_id: str | None = None
    ) -> Iterator[JobRun]:
        """Record the enclosed block as one run, re-raising any exception.

        An immutable start record with status ``running`` is written first. It represents the run
        until a complete report is written alongside it, so unfinished batches can be detected no
        matter when the application is killed.
        """
        token = uuid.uuid4().hex[:12]
        run = JobRun(run_id or token, job, {batch: {} for batch in batches})
        self._write(run, token, _START_RECORD)
        try:
            yield run
            run.status = "succeeded"
        except BaseException as error:
            run.status, run.error = "failed", f"{type(error).__name__}: {error}"
            raise
        finally:
            run.end_time = time.time()
            self._write(run, token)

    def files(self, site_id: int = 0) -> DataFrame:
        """Read the report files as ``site_id, file_name, body`` rows for the monitoring jobs."""
        if not storage.exists(self.spark, self.root):
            return create_empty_df(self.spark, TABLE_SCHEMAS["run_reports"])
        raw_df = self.spark.read.option("ignoreMissingFiles", True).text(
            self.root, wholetext=True
        )
        file_name = F.col("_metadata.file_name")
        report_name = F.regexp_replace(file_name, rf"\Q{_START_RECORD}\E\z", "").alias(
            "file_name"
        )
        priority = F.struct(
            F.isnotnull(F.try_parse_json("value")), ~file_name.endswith(_START_RECORD)
        )
        return (
            raw_df.select(report_name, "value", priority.alias("rank"))
            .groupBy(F.lit(site_id).cast("bigint").alias("site_id"), "file_name")
            .agg(F.max_by("value", "rank").alias("body"))
        )

    def attempts(self) -> DataFrame:
        """Return reports of runs that write silver, with a 1-based ``attempt`` number per batch."""
        window = Window.partitionBy(BATCH_COL).orderBy("file_name")
        return (
            self._reports()
            .filter(F.col("job").isin(PUBLISH_JOB, REPLAY_JOB))
            .select(
                "*",
                F.row_number().over(window).alias("attempt"),
                last_step().alias("last_step"),
                (F.col("end_time") - F.col("start_time")).alias("duration_seconds"),
            )
        )

    def published_batches(self) -> set[date]:
        """Return the batches whose latest attempt succeeded."""
        if not storage.exists(self.spark, self.root):
            return set()
        latest_df = (
            self.attempts()
            .groupBy(BATCH_COL)
            .agg(F.max_by("status", "file_name").alias("status"))
        )
        return {batch for batch, status in latest_df.collect() if status == "succeeded"}

    def revalidated_batches(self) -> set[date]:
        """Return the batches revalidated with a different result since their latest attempt.

        Their quarantine and silver data were produced from different rules or source deliveries.
        """
        result = F.struct("status", F.map_entries("stats.validation"))
        attempt_file = F.when(F.col("job") != VALIDATE_JOB, F.col("file_name"))
        has_changed = F.max_by(result, "file_name") != F.max_by(result, attempt_file)
        batches = self._reports().groupBy(BATCH_COL).agg(has_changed)
        return {batch for batch, is_revalidated in batches.collect() if is_revalidated}

    def _reports(self) -> DataFrame:
        return parse_reports(self.files(), self.prefix).withColumn(
            BATCH_COL, reported_batch_date()
        )

    def _write(self, run: JobRun, token: str, suffix: str = "") -> None:
        # Write without a Spark job so that the run is still reported after executor loss.
        timestamp = datetime.fromtimestamp(run.start_time, UTC).strftime(
            "%Y%m%dT%H%M%SZ_%f"
        )

        def write_report(batch: date) -> None:
            path = f"{self.root}/{self.prefix}_{timestamp}_{batch}_{token}.json{suffix}"
            storage.write_text_atomically(self.spark, path, run.report(batch))

        run_concurrently(
            self.spark, (partial(write_report, batch) for batch in run.batches)
        )
