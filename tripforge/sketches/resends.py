"""Detect resent trip IDs with Bloom filters, without storing or rescanning historical IDs."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.schema import BATCH_COL, CORRUPT_RECORD_COL, Schema
from tripforge.sources.batch_table import BatchTable

# Matches the size of Spark's bitmaps.
_BITS_PER_BLOCK = 2**15
_NUM_HASHES = 3
_BIT_POSITION_EXPRESSIONS = [
    f"int(pmod(xxhash64(trip_id, {seed}), {_BITS_PER_BLOCK}))"
    for seed in range(_NUM_HASHES)
]
_BLOOM_FILTER_SCHEMA: Schema = {
    BATCH_COL: "date",
    "blocks": "bigint",
    "block": "bigint",
    "bitmap": "binary",
}


@dataclass(frozen=True)
class ResendBloomFilters:
    """One blocked Bloom filter per batch under ``root``, sized for ``capacity`` IDs in total.

    Each ID sets three bits in one block. To check a batch, the blocks of all earlier batches are
    merged with bitwise OR, so each ID probes one bitmap and a full filter is never collected.
    There are no false negatives. Up to ``capacity``, the false positive rate is at most
    ``error_rate``. The capacity can be increased later: each block of an older filter is then
    replicated to the blocks it was split into, and that filter keeps its existing false positives.
    """

    spark: SparkSession
    root: str
    capacity: int
    error_rate: float = 0.004

    def remember(self, raw_df: DataFrame) -> None:
        """Write one Bloom filter per batch. ``raw_df`` must contain all rows of each batch."""
        num_blocks = self._blocks
        bits_df = _assign_filter_blocks(raw_df, num_blocks).withColumn(
            "bit", F.explode(F.array(*map(F.expr, _BIT_POSITION_EXPRESSIONS)))
        )
        filters_df = bits_df.groupBy(BATCH_COL, "block").agg(
            F.bitmap_construct_agg("bit").alias("bitmap")
        )
        self._table.replace_partitions(
            filters_df.withColumn("blocks", F.lit(num_blocks).cast("bigint"))
        )

    def screen(self, raw_df: DataFrame) -> DataFrame:
        """Return each batch's IDs that match the filters of earlier batches, with row counts."""
        filters_df = self._table.read()
        num_blocks = filters_df.agg(F.max("blocks")).first()[0] or 1
        id_counts_df = (
            _assign_filter_blocks(raw_df, num_blocks)
            .groupBy(BATCH_COL, "block", "trip_id")
            .count()
        )
        expanded_blocks = F.explode(
            F.sequence("block", F.lit(num_blocks - 1), "blocks")
        ).alias("block")
        probe_blocks_df = (
            _assign_filter_blocks(raw_df, num_blocks)
            .select(BATCH_COL, "block")
            .distinct()
        )
        block_window = Window.partitionBy("block").orderBy(F.unix_date(BATCH_COL))
        preceding_window = block_window.rangeBetween(Window.unboundedPreceding, -1)
        merged_filters_df = (
            filters_df.select(BATCH_COL, expanded_blocks, "bitmap")
            .unionByName(probe_blocks_df, allowMissingColumns=True)
            .withColumn("seen", F.bitmap_or_agg("bitmap").over(preceding_window))
            .filter("bitmap IS NULL")
            .selectExpr(f"{BATCH_COL} AS asked_by", "block AS asked_block", "seen")
        )
        join_condition = " AND ".join(
            [
                f"{BATCH_COL} = asked_by",
                "block = asked_block",
                *map(_is_bit_set_sql, _BIT_POSITION_EXPRESSIONS),
            ]
        )
        resent_df = id_counts_df.join(
            merged_filters_df, F.expr(join_condition), "left_semi"
        )
        return resent_df.select(BATCH_COL, "trip_id", F.col("count").alias("row_count"))

    @property
    def _blocks(self) -> int:
        """The block count, rounded up to a power of two so that smaller filters split evenly."""
        bits_per_id = -_NUM_HASHES / math.log(1 - self.error_rate ** (1 / _NUM_HASHES))
        return 2 ** math.ceil(
            math.log2(max(self.capacity * bits_per_id / _BITS_PER_BLOCK, 1))
        )

    @property
    def _table(self) -> BatchTable:
        # Per-batch bitmaps are sparse, and zstd compresses them much better than Snappy.
        return BatchTable(
            self.spark, self.root, _BLOOM_FILTER_SCHEMA, options={"compression": "zstd"}
        )


def _is_bit_set_sql(bit: str) -> str:
    return f"getbit(int(conv(hex(substring(seen, int({bit} / 8) + 1, 1)), 16, 10)), {bit} % 8) = 1"


def _assign_filter_blocks(raw_df: DataFrame, num_blocks: int) -> DataFrame:
    well_formed_df = raw_df.filter(
        f"trip_id IS NOT NULL AND {CORRUPT_RECORD_COL} IS NULL"
    )
    return well_formed_df.selectExpr(
        BATCH_COL, "trip_id", f"pmod(xxhash64(trip_id), {num_blocks}) AS block"
    )
