"""Silver compaction: daily batches and late-arriving trips spread each date over many small files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.functions.amounts import money_sum
from tripforge.jobs.lake import Lake
from tripforge.schema import BATCH_COL, to_ddl
from tripforge.sources.workspace import materialize


class CompactionError(RuntimeError):
    """Raised when the row counts of the compacted copy do not match its source."""


def compact_silver(
    lake: Lake, target: str, rows_per_file: int = 2_000_000
) -> DataFrame:
    """Copy all of silver to the new directory ``target``, partitioned only by ``route_date``.

    Each date's file count scales with its row count, capped at its original file count, so a large
    partition is written by many tasks and a small one becomes a single file. The source is not
    modified. Row counts are validated against it per date, and one report row per date is returned.
    """
    source_df = lake.silver.read(with_file=True)
    source_stats_df = materialize(
        source_df.groupBy("route_date", BATCH_COL, "vendor_id", "file_path")
        .count()
        .groupBy("route_date")
        .agg(
            F.sum("count").alias("source_rows"),
            F.count_distinct(F.struct(BATCH_COL, "vendor_id")).alias(
                "source_partitions"
            ),
            F.count("*").alias("files_before"),
        )
        .withColumn(
            "slots",
            F.least("files_before", F.ceil(F.col("source_rows") / rows_per_file)),
        ),
        "compaction-plan",
    )
    num_files = source_stats_df.agg(F.sum("slots")).first()[0] or 0
    num_partitions = max(num_files, lake.spark.sparkContext.defaultParallelism)
    (
        source_df.join(source_stats_df.select("route_date", "slots"), "route_date")
        .repartition(
            num_partitions,
            "route_date",
            F.pmod(F.xxhash64("trip_id", BATCH_COL), "slots"),
        )
        .select(*lake.silver.schema)
        .write.partitionBy("route_date")
        .parquet(target)
    )

    compacted_df = lake.spark.read.schema(to_ddl(lake.silver.schema)).parquet(target)
    compacted_stats_df = compacted_df.groupBy("route_date").agg(
        F.count("*").alias("row_count"),
        money_sum("fare_amount").alias("total_fare"),
        F.count_distinct("_metadata.file_path").alias("files_after"),
    )
    report_df = materialize(
        compacted_stats_df.join(source_stats_df, "route_date", "full"),
        "compaction-report",
    )
    if mismatch := report_df.filter("row_count IS DISTINCT FROM source_rows").first():
        raise CompactionError(
            f"the copy at {target} differs from its source: {mismatch}"
        )
    return report_df.select(
        "route_date",
        "row_count",
        "source_partitions",
        "total_fare",
        "files_before",
        "files_after",
    )
