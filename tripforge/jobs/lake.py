"""Table definitions for a single data lake."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tripforge.history.current import CurrentTrips, TripSummary, daily_revenue
from tripforge.monitoring.run_log import RunLog
from tripforge.plans.gold import GoldTable
from tripforge.plans.silver import FEATURE_SCHEMA
from tripforge.plans.validation import REJECTION_SCHEMA
from tripforge.schema import BATCH_COL, Schema
from tripforge.settings import Settings
from tripforge.sources.batch_table import BatchTable
from tripforge.sources.bronze import BronzeTable
from tripforge.sources.tables import TABLE_SCHEMAS
from tripforge.streaming.publishing import BronzeIngestJob

BAD_RECORDS_SCHEMA: Schema = {
    BATCH_COL: "date",
    "file_name": "string",
    "line_no": "bigint",
    "raw_line": "string",
    "field_count": "integer",
    "reason": "string",
    "first_bad_column": "string",
}


@dataclass(frozen=True)
class Lake:
    """Provides access to the layers under ``root``. Creating an instance performs no I/O."""

    spark: SparkSession
    root: str
    settings: Settings = field(default_factory=Settings)

    @property
    def bronze(self) -> BronzeTable:
        """The raw source CSV files."""
        root = self._path(self.settings.paths.bronze)
        return BronzeTable(
            self.spark, root, self.settings.feed, self.settings.bronze_folder_key
        )

    @property
    def bad_records(self) -> BatchTable:
        """Lines that do not match the schema, stored as JSON that can be returned to the sender."""
        root = f"{self._path(self.settings.paths.quarantine)}/bad_records"
        return self._table(root, BAD_RECORDS_SCHEMA, format="json")

    @property
    def held_files(self) -> BatchTable:
        """Unmodified lines, with line numbers, from files with an unrecognized header."""
        root = f"{self._path(self.settings.paths.quarantine)}/held_files"
        return self._table(root, TABLE_SCHEMAS["bronze_lines"])

    @property
    def quarantine(self) -> BatchTable:
        """Invalid rows with their rejection reasons."""
        root = f"{self._path(self.settings.paths.quarantine)}/invalid_rows"
        return self._table(
            root, {BATCH_COL: "date", **self.settings.feed, **REJECTION_SCHEMA}
        )

    @property
    def validation_reports(self) -> BatchTable:
        """One JSON object per batch with counts of valid rows, invalid rows and failures per rule."""
        root = f"{self._path(self.settings.paths.quarantine)}/validation_report"
        count_columns = [
            "valid_rows",
            "invalid_rows",
            *(rule.name for rule in self.settings.rules),
        ]
        schema = {BATCH_COL: "date", **dict.fromkeys(count_columns, "bigint")}
        return self._table(root, schema, format="json")

    @property
    def silver(self) -> BatchTable:
        """Each batch's trips, partitioned by route date and vendor."""
        root = self._path(self.settings.paths.silver)
        schema = {BATCH_COL: "date", **self.settings.feed, **FEATURE_SCHEMA}
        return self._table(root, schema, ("route_date", "vendor_id"))

    def gold(self, table: GoldTable) -> BatchTable:
        """Return the stored reporting table for the given gold table definition."""
        root = f"{self._path(self.settings.paths.gold)}/{table.name}"
        partition_by = self.settings.gold_partitions.get(table.name, ("route_date",))
        return self._table(root, table.schema, partition_by)

    @property
    def running_revenue(self) -> TripSummary:
        """Daily vendor revenue across batches, and the current ``trips`` it is derived from."""
        root = self._path(self.settings.paths.current)
        trips = CurrentTrips(
            self.spark, f"{root}/trips", self.settings.rules, self.settings.feed
        )
        return TripSummary(trips, f"{root}/daily_vendor_revenue", daily_revenue)

    @property
    def live_ingest(self) -> BronzeIngestJob:
        """The streaming job that validates bronze files as they land, ahead of the daily run."""
        root = f"{self._path(self.settings.paths.streams)}/ingest"
        return BronzeIngestJob(
            self.spark, root, self.settings.rules, feed=self.settings.feed
        )

    @property
    def run_log(self) -> RunLog:
        """The log of all job run reports."""
        root = self._path(self.settings.paths.reports)
        return RunLog(self.spark, root, self.settings.report_prefix)

    def _table(
        self,
        root: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        format: str = "parquet",
    ) -> BatchTable:
        key = self.settings.folder_key
        return BatchTable(
            self.spark, root, schema, partition_by, format, folder_key=key
        )

    def _path(self, configured_path: str) -> str:
        is_absolute = configured_path.startswith("/") or ":/" in configured_path
        return configured_path if is_absolute else f"{self.root}/{configured_path}"
