"""Streaming aggregation of demand per zone over sliding windows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripforge.functions.times import utc_date
from tripforge.plans.silver import route_date
from tripforge.plans.validation import valid_rows
from tripforge.schema import BATCH_COL, PICKUP_TIME_COL, TRIP_SCHEMA, Schema
from tripforge.sources.versioned_table import VersionedTable
from tripforge.sources.workspace import cached
from tripforge.streaming.folders import AppendOnlyTable
from tripforge.streaming.job import StreamJob
from tripforge.streaming.repeats import deduplicate_locally

_WINDOW_SCHEMA: Schema = {
    "window_start": "timestamp",
    "pickup_zone": "string",
    "window_end": "timestamp",
    "pickups": "bigint",
    "window_date": "date",
}


@dataclass(frozen=True)
class ZoneDemandJob(StreamJob):
    """Counts distinct pickups per zone in windows of ``length`` that start every ``slide``.

    Batches must arrive in date order. Future-dated rows and rows more than ``max_lag_days`` late
    go to a side output before the watermark is applied, so clock skew cannot advance the watermark
    and no row is silently dropped. Windows are upserted as they change, so open windows are also
    visible.
    """

    length: str = "60 minutes"
    slide: str = "15 minutes"
    max_lag_days: int = 3

    @property
    def set_aside(self) -> AppendOnlyTable:
        """Valid rows excluded from the counts. ``lag_days`` is negative for future pickups."""
        schema = {BATCH_COL: "date", **TRIP_SCHEMA, "lag_days": "integer"}
        return AppendOnlyTable(self.spark, f"{self.root}/set_aside", schema)

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        lag_days = F.datediff(BATCH_COL, route_date())
        valid_df = valid_rows(stream, self.rules).withColumn("lag_days", lag_days)
        is_on_time = lag_days.between(0, self.max_lag_days)
        dedup_keys = ["trip_id", PICKUP_TIME_COL, "pickup_zone"]
        windows_df = (
            deduplicate_locally(
                valid_df.filter(is_on_time).select(dedup_keys), dedup_keys
            )
            .withWatermark(PICKUP_TIME_COL, f"{self.max_lag_days + 1} days")
            .dropDuplicates(dedup_keys)
            .groupBy(F.window(PICKUP_TIME_COL, self.length, self.slide), "pickup_zone")
            .count()
            .select(
                "window.start",
                "pickup_zone",
                "window.end",
                "count",
                utc_date("window.start"),
            )
            .toDF(*_WINDOW_SCHEMA)
        )
        return {
            "windows": windows_df.writeStream.outputMode("update").foreachBatch(
                self._publish
            ),
            "set_aside": self.set_aside.sink(valid_df.filter(~is_on_time)),
        }

    def result(self) -> DataFrame:
        return self._table.read().drop("window_date")

    def _publish(self, windows_df: DataFrame, _batch_id: int) -> None:
        with cached(windows_df):
            self._table.upsert(windows_df, ["window_start", "pickup_zone"])

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/windows", _WINDOW_SCHEMA, "window_date"
        )
