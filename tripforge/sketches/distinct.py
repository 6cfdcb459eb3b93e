"""Approximate distinct trip counts over any batch range, using one HyperLogLog sketch per batch."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tripforge.operators.sketching import coalesce_for_sketching
from tripforge.schema import BATCH_COL, Schema
from tripforge.sources.batch_table import BatchTable

# 2 ** 14 registers take 16 kB at most, and give a standard error of 0.8%.
_HLL_PRECISION = 14
_SKETCH_SCHEMA: Schema = {BATCH_COL: "date", "valid_rows": "bigint", "sketch": "binary"}


@dataclass(frozen=True)
class DistinctTripSketches:
    """Per-batch HyperLogLog sketches of trip IDs, stored under ``root``."""

    spark: SparkSession
    root: str

    def add(self, valid_df: DataFrame) -> None:
        """Write one sketch per batch. ``valid_df`` must contain all valid rows of each batch."""
        sketch = F.hll_sketch_agg(F.xxhash64("trip_id"), _HLL_PRECISION).alias("sketch")
        by_batch = coalesce_for_sketching(valid_df).groupBy(BATCH_COL)
        self._table.replace_partitions(
            by_batch.agg(F.count("*").alias("valid_rows"), sketch)
        )

    def estimates(self) -> DataFrame:
        """Estimate per-batch, rolling 7-day and cumulative distinct trips from stored sketches."""

        def estimate_distinct(window: WindowSpec) -> Column:
            return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

        # There is one sketch per calendar day, so the unpartitioned window stays small.
        date_window = Window.orderBy(F.unix_date(BATCH_COL))
        return self._table.read().select(
            BATCH_COL,
            "valid_rows",
            F.hll_sketch_estimate("sketch").alias("trips_in_batch"),
            estimate_distinct(date_window.rangeBetween(-6, 0)).alias("trips_7d"),
            estimate_distinct(date_window).alias("trips_to_date"),
        )

    @property
    def _table(self) -> BatchTable:
        return BatchTable(self.spark, self.root, _SKETCH_SCHEMA)
