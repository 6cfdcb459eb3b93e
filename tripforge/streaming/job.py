"""Base class for streaming jobs, covering storage layout, checkpointing and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripforge.operators.rules import Rules
from tripforge.plans.validation import STANDARD_RULES
from tripforge.schema import TRIP_SCHEMA, Schema

# Keep state on executor disks and checkpoint only each micro-batch's changelog.
_ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job needs the watermark to emit output, so state eviction can wait for the next micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that writes its checkpoints and output under ``root`` on shared storage.

    All sinks are idempotent, so a job restarted with the same ``root`` resumes without losing or
    duplicating rows. ``state_partitions`` (default: the session's shuffle partitions) is fixed by
    the first run. Jobs that store full trip records use the ``feed`` schema.
    """

    spark: SparkSession
    root: str
    rules: Rules = STANDARD_RULES
    state_partitions: int | None = None
    feed: Schema = field(default_factory=lambda: TRIP_SCHEMA)

    @abstractmethod
    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers by name, without a checkpoint location or trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the queries with a trigger such as ``processingTime="5 minutes"``."""
        options = dict(_ROCKSDB_STATE_OPTIONS)
        if self.state_partitions:
            options["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _override_session_options(stream.sparkSession, options):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.root}/progress/{name}"
                )
                for name, writer in self.writers(stream).items()
            ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


@contextmanager
def _override_session_options(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Queries copy them at startup, so restoring is safe."""
    original_options = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
