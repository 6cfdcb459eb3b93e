"""Streaming jobs that write the accepted, quarantine, silver and revenue tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripforge.functions.amounts import money_sum
from tripforge.history.current import CurrentTrips, TripSummary, hourly_revenue
from tripforge.plans.validation import REJECTION_SCHEMA, invalid_rows, valid_rows
from tripforge.schema import BATCH_COL, CORRUPT_RECORD_COL
from tripforge.sources.workspace import cached
from tripforge.streaming.folders import AppendOnlyTable
from tripforge.streaming.job import StreamJob


class BronzeIngestJob(StreamJob):
    """Routes each record from ``BronzeTable.stream`` to the accepted or quarantine table."""

    @property
    def accepted(self) -> AppendOnlyTable:
        """The table of valid rows, including duplicates, with their source file names."""
        schema = {BATCH_COL: "date", "file_name": "string", **self.feed}
        return AppendOnlyTable(self.spark, f"{self.root}/accepted", schema)

    @property
    def quarantine(self) -> AppendOnlyTable:
        """The table of invalid rows with their rejection reasons."""
        schema = {**self.accepted.schema, **REJECTION_SCHEMA}
        return AppendOnlyTable(self.spark, f"{self.root}/quarantine", schema)

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"route": stream.writeStream.foreachBatch(self._route)}

    def result(self) -> DataFrame:
        """Return accepted, quarantined and corrupt row counts and total accepted fare per file."""
        accepted_df = self.accepted.read().select(BATCH_COL, "file_name", "fare_amount")
        rejected_df = self.quarantine.read().select(
            BATCH_COL, "file_name", F.isnotnull(CORRUPT_RECORD_COL).alias("is_corrupt")
        )
        return (
            accepted_df.unionByName(rejected_df, allowMissingColumns=True)
            .groupBy(BATCH_COL, "file_name")
            .agg(
                F.count_if(F.isnull("is_corrupt")).alias("accepted_rows"),
                F.count("is_corrupt").alias("quarantined_rows"),
                F.count_if("is_corrupt").alias("corrupt_rows"),
                F.zeroifnull(money_sum("fare_amount")).alias("accepted_fare"),
            )
        )

    def _route(self, df: DataFrame, batch_id: int) -> None:
        with cached(df):
            self.accepted.put_increment(valid_rows(df, self.rules), batch_id)
            self.quarantine.put_increment(invalid_rows(df, self.rules), batch_id)


class SilverUpsertJob(StreamJob):
    """Upserts each trip's latest valid version with its features and quarantines invalid rows."""

    @property
    def trips(self) -> CurrentTrips:
        """The target table that micro-batches are merged into."""
        return CurrentTrips(self.spark, f"{self.root}/trips", self.rules, self.feed)

    @property
    def quarantine(self) -> AppendOnlyTable:
        """The table of invalid rows with their rejection reasons."""
        schema = {BATCH_COL: "date", **self.feed, **REJECTION_SCHEMA}
        return AppendOnlyTable(self.spark, f"{self.root}/quarantine", schema)

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "trips": stream.writeStream.foreachBatch(
                lambda df, _: self.trips.merge(df)
            ),
            "quarantine": self.quarantine.sink(invalid_rows(stream, self.rules)),
        }

    def result(self) -> DataFrame:
        return self.trips.silver()


class VendorRevenueJob(StreamJob):
    """Maintains hourly revenue per vendor, retracting trip versions when they are superseded."""

    @property
    def revenue(self) -> TripSummary:
        """The revenue aggregates and the current trips they are computed from."""
        trips = CurrentTrips(self.spark, f"{self.root}/trips", self.rules, self.feed)
        return TripSummary(trips, f"{self.root}/revenue", hourly_revenue)

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        revenue = self.revenue
        return {
            "revenue": stream.writeStream.foreachBatch(lambda df, _: revenue.apply(df))
        }

    def result(self) -> DataFrame:
        return self.revenue.table.read().drop("route_date")
