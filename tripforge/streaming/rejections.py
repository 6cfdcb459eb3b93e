"""Streaming jobs that monitor rejected rows: failure counts, burst detection and repair matching."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripforge.functions.times import DAY, MICROS, MINUTE, period_index, utc_date
from tripforge.operators.rules import ERRORS_COL, passes_all
from tripforge.plans.validation import invalid_rows
from tripforge.schema import BATCH_COL, CORRUPT_RECORD_COL, PICKUP_TIME_COL, Schema
from tripforge.sources.batch_table import count_rows_by_batch
from tripforge.sources.versioned_table import VersionedTable
from tripforge.sources.workspace import cached
from tripforge.streaming.folders import (
    INCREMENT_COL,
    DatePartitionedLog,
    AppendOnlyTable,
)
from tripforge.streaming.job import StreamJob

_COUNTER_SCHEMA: Schema = {
    "vendor_id": "string",
    "rule_name": "string",
    "failed_rows": "bigint",
    "first_batch": "date",
    "last_batch": "date",
}
_BURST_SCHEMA: Schema = {
    "vendor_id": "string",
    "burst_start": "timestamp",
    "burst_end": "timestamp",
    "rejected_rows": "bigint",
    "corrupt_rows": "bigint",
}
_TRIP_VALIDITY_SCHEMA: Schema = {
    BATCH_COL: "date",
    "trip_id": "string",
    "is_valid": "boolean",
}
_MATCH_SCHEMA: Schema = {
    "trip_id": "string",
    "rejected_batch": "date",
    "accepted_batch": "date",
    "wait_days": "integer",
}


class RuleCounterJob(StreamJob):
    """Counts failures per vendor and rule, and publishes all counters after every micro-batch."""

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        counters_df = (
            invalid_rows(stream, self.rules)
            .select("vendor_id", BATCH_COL, F.explode(ERRORS_COL).alias("rule_name"))
            .groupBy("vendor_id", "rule_name")
            .agg(
                F.count("*").alias("failed_rows"),
                F.min(BATCH_COL).alias("first_batch"),
                F.max(BATCH_COL).alias("last_batch"),
            )
        )
        writer = counters_df.writeStream.outputMode("complete")
        return {"counters": writer.foreachBatch(lambda df, _: self._table.commit(df))}

    def result(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/counters", _COUNTER_SCHEMA)


@dataclass(frozen=True)
class RejectBurstJob(StreamJob):
    """Sessionizes each vendor's rejected rows into bursts with pickup gaps up to ``gap_minutes``.

    A session window would sort all of a vendor's rows in one task. Rows in the same time slot of
    ``gap_minutes`` always belong to the same burst, so the state is one aggregate per vendor and
    slot. Each micro-batch emits the updated slots and re-sessionizes only the affected dates;
    bursts that span midnight are merged on read. Arbitrarily late rows can still merge two bursts.
    """

    gap_minutes: int = 10
    min_rows: int = 2

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        slots_df = (
            invalid_rows(stream, self.rules)
            .dropna(subset=["vendor_id", PICKUP_TIME_COL])
            .groupBy(
                "vendor_id",
                utc_date(PICKUP_TIME_COL).alias("day"),
                period_index(PICKUP_TIME_COL, self.gap_minutes * MINUTE).alias("slot"),
            )
            .agg(
                F.min(PICKUP_TIME_COL).alias("burst_start"),
                F.max(PICKUP_TIME_COL).alias("burst_end"),
                F.count("*").alias("rejected_rows"),
                F.count(CORRUPT_RECORD_COL).alias("corrupt_rows"),
            )
        )
        return {
            "slots": slots_df.writeStream.outputMode("update").foreachBatch(
                self._publish
            )
        }

    def result(self) -> DataFrame:
        daily_bursts_df = self._table("runs").read()
        since_midnight, until_midnight = (
            F.pmod(sign * F.unix_seconds(time_col), F.lit(DAY))
            for sign, time_col in ((1, "burst_start"), (-1, "burst_end"))
        )
        is_near_midnight = (
            F.least(since_midnight, until_midnight) <= self.gap_minutes * MINUTE
        )
        merged_df = self._chained(daily_bursts_df.filter(is_near_midnight), "vendor_id")
        bursts_df = (
            daily_bursts_df.filter(~is_near_midnight)
            .select(*_BURST_SCHEMA)
            .union(merged_df.select(*_BURST_SCHEMA))
        )
        return bursts_df.filter(F.col("rejected_rows") >= self.min_rows)

    def _publish(self, updates_df: DataFrame, _batch_id: int) -> None:
        slots_table = self._table("slots", slot="bigint")
        with cached(updates_df):
            dates = slots_table.upsert(updates_df, ["vendor_id", "day", "slot"])
        if dates:
            self._table("runs").commit(
                self._chained(slots_table.read(dates), "vendor_id", "day"), dates
            )

    def _chained(self, intervals_df: DataFrame, *group_cols: str) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy("burst_start")
        gap_micros = F.unix_micros("burst_start") - F.lag(
            F.unix_micros("burst_end")
        ).over(window)
        return (
            intervals_df.withColumn(
                "starts_burst", gap_micros > self.gap_minutes * MINUTE * MICROS
            )
            .withColumn("burst", F.count_if("starts_burst").over(window))
            .groupBy(*group_cols, "burst")
            .agg(
                F.min("burst_start").alias("burst_start"),
                F.max("burst_end").alias("burst_end"),
                F.sum("rejected_rows").alias("rejected_rows"),
                F.sum("corrupt_rows").alias("corrupt_rows"),
            )
        )

    def _table(self, name: str, **extra_fields: str) -> VersionedTable:
        schema = {**_BURST_SCHEMA, "day": "date", **extra_fields}
        return VersionedTable(self.spark, f"{self.root}/{name}", schema, "day")


@dataclass(frozen=True)
class RepairMatchJob(StreamJob):
    """Matches rejected trips with valid versions that arrive within ``max_wait_days``.

    Each micro-batch logs its validation results by trip and batch date, then self-joins the log
    for batch dates within ``max_wait_days`` of its own. A match is appended by the first
    micro-batch in which both sides are available. Entries are deduplicated before they are logged
    to avoid join fan-out.
    """

    max_wait_days: int = 3

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        is_valid = passes_all(self.rules).alias("is_valid")
        validity_df = stream.filter(F.isnotnull("trip_id")).select(
            BATCH_COL, "trip_id", is_valid
        )
        return {"matches": validity_df.writeStream.foreachBatch(self._match)}

    def result(self) -> DataFrame:
        return self._matches.read()

    def _match(self, validity_df: DataFrame, batch_id: int) -> None:
        validity_log = DatePartitionedLog(
            self.spark, f"{self.root}/sightings", _TRIP_VALIDITY_SCHEMA, BATCH_COL
        )
        validity_log.put_increment(validity_df.distinct(), batch_id)
        day_offsets = range(-self.max_wait_days, self.max_wait_days + 1)
        candidates_df = validity_log.read(
            {
                day + timedelta(n)
                for day in count_rows_by_batch(validity_df)
                for n in day_offsets
            }
        )

        rejected_df = candidates_df.filter("NOT is_valid").select(
            "trip_id",
            F.col(BATCH_COL).alias("rejected_batch"),
            F.col(INCREMENT_COL).alias("rejected_in"),
            F.explode(F.sequence(F.lit(0), F.lit(self.max_wait_days))).alias(
                "wait_days"
            ),
        )
        accepted_df = candidates_df.filter("is_valid").select(
            "trip_id",
            F.col(BATCH_COL).alias("accepted_batch"),
            F.col(INCREMENT_COL).alias("accepted_in"),
        )
        matches_df = (
            rejected_df.withColumn(
                "accepted_batch", F.date_add("rejected_batch", "wait_days")
            )
            .join(accepted_df, ["trip_id", "accepted_batch"])
            .groupBy(*_MATCH_SCHEMA)
            .agg(
                F.greatest(F.min("rejected_in"), F.min("accepted_in")).alias("found_in")
            )
        )
        self._matches.put_increment(
            matches_df.filter(F.col("found_in") == batch_id), batch_id
        )

    @property
    def _matches(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.root}/matches", _MATCH_SCHEMA)
