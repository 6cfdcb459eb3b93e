"""A streaming job that maintains a site status table from run report files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripforge.monitoring.reports import COMPLETE, FAILED, parse_reports
from tripforge.operators.lookup import join_lookup
from tripforge.schema import Schema
from tripforge.sources.versioned_table import VersionedTable
from tripforge.sources.workspace import cached
from tripforge.streaming.job import StreamJob

_RUN_COUNTS_SCHEMA: Schema = {
    "site_id": "bigint",
    "runs": "bigint",
    "failed_runs": "bigint",
}
_SITE_STATE_SCHEMA: Schema = {
    **_RUN_COUNTS_SCHEMA,
    "file_name": "string",
    "outcome": "string",
}
_SITE_STATUS_SCHEMA: Schema = {
    **_RUN_COUNTS_SCHEMA,
    "latest_file": "string",
    "latest_outcome": "string",
    "last_complete_file": "string",
    "failures_since_complete": "bigint",
}


class SiteStatusJob(StreamJob):
    """Tracks each site's latest run and its failure count since the last complete run.

    Runs are ordered by file name rather than arrival time, so a late-arriving complete run can
    clear any previously recorded failures. A state table therefore holds one compacted row for all
    runs through a site's last complete run, plus one row per later run. The status table is
    derived from this state.
    """

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        has_failed = (F.col("outcome") == FAILED).cast("bigint")
        runs_df = parse_reports(stream).withColumns(
            {"runs": F.lit(1), "failed_runs": has_failed}
        )
        return {
            "board": runs_df.select(*_SITE_STATE_SCHEMA).writeStream.foreachBatch(
                self._publish
            )
        }

    def result(self) -> DataFrame:
        return self._board.read()

    def _publish(self, runs_df: DataFrame, batch_id: int) -> None:
        state_table = VersionedTable(
            self.spark, f"{self.root}/ledger", _SITE_STATE_SCHEMA
        )
        if state_table.version().consumed <= batch_id:
            with cached(runs_df):
                state_table.commit(
                    _compact_entries(state_table.read().unionByName(runs_df)),
                    consumed=batch_id + 1,
                )
        status_df = (
            state_table.read()
            .groupBy("site_id")
            .agg(
                *_run_count_aggregates(),
                F.max("file_name").alias("latest_file"),
                F.max_by("outcome", "file_name").alias("latest_outcome"),
                _last_complete_file(),
                F.count_if(F.col("outcome") == FAILED).alias("failures_since_complete"),
            )
        )
        self._board.commit(status_df)

    @property
    def _board(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/board", _SITE_STATUS_SCHEMA)


def _compact_entries(entries_df: DataFrame) -> DataFrame:
    """Aggregate each site's entries up to and including its last complete run into one row."""
    last_complete_df = entries_df.groupBy("site_id").agg(_last_complete_file())
    return (
        join_lookup(entries_df, last_complete_df, ["site_id"])
        .groupBy(
            "site_id", F.greatest("file_name", "last_complete_file").alias("entry")
        )
        .agg(
            *_run_count_aggregates(), F.max_by("outcome", "file_name").alias("outcome")
        )
        .withColumnRenamed("entry", "file_name")
    )


def _run_count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("runs", "failed_runs")]


def _last_complete_file() -> Column:
    complete_file = F.when(F.col("outcome") == COMPLETE, F.col("file_name"))
    return F.max(complete_file).alias("last_complete_file")
