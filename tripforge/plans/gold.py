"""Gold layer: four reporting tables, each aggregating silver by route date and one dimension."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.functions.amounts import money_sum, rounded_mean
from tripforge.plans.silver import SILVER_SCHEMA
from tripforge.schema import BATCH_COL, Schema

# Late-arriving trips stay in their ingestion batch, so a route date can occur in several batches.
GRAIN = (BATCH_COL, "route_date")


@dataclass(frozen=True)
class Measure:
    """An output column: ``aggregate`` applied to the silver column ``source``."""

    name: str
    aggregate: Callable[[str], Column]
    source: str


TOTAL_FARE = Measure("total_fare", money_sum, "fare_amount")
TOTAL_TIP = Measure("total_tip", money_sum, "tip_amount")
AVG_DISTANCE = Measure("avg_distance", rounded_mean, "trip_distance")


def _build_aggregates(measures: Iterable[Measure]) -> list[Column]:
    aggregates = [
        measure.aggregate(measure.source).alias(measure.name) for measure in measures
    ]
    return [*aggregates, F.count("*").alias("trip_count")]


@dataclass(frozen=True)
class GoldTable:
    """A table of ``measures`` and ``trip_count`` for each ``dimension`` value, including null."""

    name: str
    dimension: str
    measures: tuple[Measure, ...] = ()

    @property
    def schema(self) -> Schema:
        """The schema of the stored table."""
        key_fields = {name: SILVER_SCHEMA[name] for name in (*GRAIN, self.dimension)}
        measure_fields = {measure.name: "double" for measure in self.measures}
        return {**key_fields, **measure_fields, "trip_count": "bigint"}

    def summarize(
        self, silver_df: DataFrame, grain: Sequence[str | Column] = GRAIN
    ) -> DataFrame:
        """Aggregate silver rows for this table only."""
        return silver_df.groupBy(*grain, self.dimension).agg(
            *_build_aggregates(self.measures)
        )

    def pick(self, gold_df: DataFrame) -> DataFrame:
        """Select this table's rows from the output of ``aggregate_gold_tables``."""
        return gold_df.filter(F.col("gold_table") == self.name).select(*self.schema)


DAILY_VENDOR_REVENUE = GoldTable(
    "daily_vendor_revenue", "vendor_id", (TOTAL_FARE, TOTAL_TIP)
)
ZONE_DISTANCE_SUMMARY = GoldTable(
    "zone_distance_summary", "pickup_zone", (AVG_DISTANCE,)
)
PICKUP_HOUR_TRENDS = GoldTable("pickup_hour_trends", "pickup_hour")
PAYMENT_TYPE_SUMMARY = GoldTable("payment_type_summary", "payment_type", (TOTAL_FARE,))

GOLD_TABLES = (
    DAILY_VENDOR_REVENUE,
    ZONE_DISTANCE_SUMMARY,
    PICKUP_HOUR_TRENDS,
    PAYMENT_TYPE_SUMMARY,
)


def aggregate_gold_tables(silver_df: DataFrame) -> DataFrame:
    """Compute all gold tables in one scan and one shuffle, labelling each row with ``gold_table``."""
    dimensions = [table.dimension for table in GOLD_TABLES]
    measures = dict.fromkeys(
        measure for table in GOLD_TABLES for measure in table.measures
    )
    labels = (
        F.when(F.grouping(table.dimension) == 0, table.name) for table in GOLD_TABLES
    )
    grouped = silver_df.groupingSets(
        [[*GRAIN, name] for name in dimensions], *GRAIN, *dimensions
    )
    return grouped.agg(
        F.coalesce(*labels).alias("gold_table"), *_build_aggregates(measures)
    )
