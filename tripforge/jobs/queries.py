"""Batch jobs over a data directory. Each populates a new lake and returns the stored results."""

from collections.abc import Collection
from dataclasses import astuple, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.concurrency import run_concurrently
from tripforge.functions.amounts import money_sum
from tripforge.jobs import compaction, daily, replay, steps
from tripforge.jobs.drill import run_recovery_drill, run_retry_drill
from tripforge.jobs.erasure import ErasureCounts, erase_trips
from tripforge.jobs.gate import publish_passing_batches
from tripforge.jobs.lake import Lake
from tripforge.jobs.realignment import realign_files
from tripforge.operators.csv_lines import find_corrupt_lines
from tripforge.plans import gold
from tripforge.plans.silver import silver_rows
from tripforge.plans.validation import ValidationLimits
from tripforge.retry import RetryPolicy
from tripforge.schema import BATCH_COL, CORRUPT_RECORD_COL, PICKUP_TIME_COL, TRIP_SCHEMA
from tripforge.settings import Settings
from tripforge.sources.batch_table import count_rows_by_batch, get_batch_date_range
from tripforge.sources.bronze import ingestion_counts, is_record
from tripforge.sources.tables import read_table, create_small_df
from tripforge.sources.workspace import cached, new_work_path

RELAXED_LIMITS = ValidationLimits(
    passenger_count_min=0, passenger_count_max=8, min_trip_distance=0.0
)
# Unrelated trips share this ID, so it is excluded from erasure requests.
PLACEHOLDER_ID = "00000000-0000-0000-0000-000000000000"
# The default retry counts, without the backoff that a real outage would need.
DRILL_SETTINGS = Settings(
    ingestion_retry=RetryPolicy(3, 0.01), gold_retry=RetryPolicy(2, 0.01)
)


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each day's CSV files through all layers and return row counts per batch.

    The archived lines are landed as files and published by ``daily.run_batches``. All metrics are
    read back from storage, so they reflect what a downstream consumer would see.
    """
    lake = _create_lake_with_bronze(spark, data_dir)
    batches = lake.bronze.batches()
    daily.run_batches(lake, batches)
    return _join_batch_metrics(
        lake.run_log.attempts().select(BATCH_COL, "stats.ingestion.*"),
        lake.validation_reports.read().select(BATCH_COL, "valid_rows", "invalid_rows"),
        _compute_silver_totals(lake),
        _summarize_gold_tables(lake)
        .groupBy(BATCH_COL)
        .agg(F.count("*").alias("gold_rows")),
    ).selectExpr("* EXCEPT (total_fare)", "total_fare")


def validate_only_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each day's CSV files without publishing them and return the validation reports.

    Returns one row per batch with its valid, invalid and per-rule failure counts. Use this as a dry
    run before publishing a delivery, since silver and gold are not modified.
    """
    lake = _create_lake_with_bronze(spark, data_dir)
    daily.validate_batches(lake, lake.bronze.batches())
    return lake.validation_reports.read()


def backfill_pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the even days, then the odd days, backfilling the pending batches after each load.

    The second backfill must fill gaps between published days, and the third is a no-op. Returns one
    row per batch with the run that published it and its silver row count and total fare.
    """
    lake = _create_lake(spark)
    lines = read_table(spark, data_dir, "bronze_lines")
    is_even_day = F.dayofmonth(BATCH_COL) % 2 == 0
    lake.bronze.land(lines.filter(is_even_day))
    daily.backfill(lake, run_id="1")
    lake.bronze.land(lines.filter(~is_even_day))
    daily.backfill(lake, run_id="2")
    daily.backfill(lake, run_id="3")
    runs = lake.run_log.attempts().selectExpr(
        BATCH_COL, "CAST(run_id AS int) AS published_in_run"
    )
    return _join_batch_metrics(runs, _compute_silver_totals(lake))


def ingest_bronze_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files as typed rows, keeping the parseable fields of malformed lines.

    Returns one row per non-blank, non-header line. ``_corrupt_record`` holds the raw line if it has
    the wrong number of fields or a value that cannot be parsed as its column type.
    """
    return _create_lake_with_bronze(spark, data_dir).bronze.read().drop("file_name")


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and corrupt records in each batch's CSV files."""
    return (
        ingest_bronze_csv(spark, data_dir).groupBy(BATCH_COL).agg(*ingestion_counts())
    )


def bad_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each line that violates the schema, with its location and reason, for the producer.

    The ``reason`` is too few fields, too many, or a bad value in ``first_bad_column``. Lines that
    only fail a data quality rule go to quarantine instead.
    """
    lines = read_table(spark, data_dir, "bronze_lines")
    table = _create_lake(spark).bad_records
    table.replace(
        find_corrupt_lines(lines.filter(is_record()), TRIP_SCHEMA),
        count_rows_by_batch(lines),
    )
    return table.read()


def export_bronze_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the well-formed rows as CSV batches and read them back.

    Invalid and duplicate rows are exported too. The round trip is lossless except for empty
    strings, which CSV cannot distinguish from null.
    """
    well_formed = read_table(spark, data_dir, "trips_raw").filter(
        F.isnull(CORRUPT_RECORD_COL)
    )
    bronze = _create_lake(spark).bronze
    bronze.write(well_formed, count_rows_by_batch(well_formed))
    return bronze.read(allow_non_finite=True).select(BATCH_COL, *TRIP_SCHEMA)


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch's rejected rows and validation report, and return the rejected rows.

    Rows are stored as delivered, including duplicates, with their failed rules as both an array and
    a string.
    """
    lake = _create_lake(spark)
    raw = read_table(spark, data_dir, "trips_raw")
    steps.store_quarantine(lake, raw, steps.compute_validation_results(lake, raw))
    return lake.quarantine.read()


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each batch's valid, deduplicated trips with their derived features.

    Returns one row per batch and trip, read back from the route date and vendor partitions. A trip
    resent in a later batch appears in both; ``upsert_current_trips`` merges across batches.
    """
    return _create_lake_with_silver(spark, data_dir).silver.read()


def daily_vendor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish total fares, total tips and trip counts per batch, day and vendor.

    Extras, tax and tolls are not revenue and are excluded. ``total_tip`` is null if no trip has a
    tip.
    """
    return _publish_gold_table(spark, data_dir, gold.DAILY_VENDOR_REVENUE)


def zone_distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean distance and trip count per batch, day and pickup zone.

    The mean is exact and rounded half up, so 1.00 and 1.01 miles give 1.01.
    """
    return _publish_gold_table(spark, data_dir, gold.ZONE_DISTANCE_SUMMARY)


def pickup_hour_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trip counts per batch, day and pickup hour.

    Each trip is counted once, in its UTC pickup hour. Hours without trips have no row.
    """
    return _publish_gold_table(spark, data_dir, gold.PICKUP_HOUR_TRENDS)


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish total fares and trip counts per batch, day and payment type.

    Payment types are upper-cased but not trimmed, and unknown or missing values form their own
    groups.
    """
    return _publish_gold_table(spark, data_dir, gold.PAYMENT_TYPE_SUMMARY)


def build_gold_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four gold tables from stored silver only and return one row per batch and table.

    ``trip_total`` must equal the batch's silver row count in all four tables.
    """
    lake = _create_lake_with_silver(spark, data_dir)
    steps.store_gold(lake, lake.silver.batches())
    return (
        _summarize_gold_tables(lake)
        .groupBy(BATCH_COL, "gold_table")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("route_date").alias("route_dates"),
            F.sum("trip_count").alias("trip_total"),
        )
    )


def rerun_overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the silver partitions that have resent trips and return totals per partition.

    Use this when a producer resends only some dates or vendors. All other partitions keep their
    original rows; ``rerun_replace_batch`` clears those too.
    """
    silver = _create_lake_with_silver(spark, data_dir).silver
    resent = read_table(spark, data_dir, "trips_resent")
    silver.replace_partitions(silver_rows(resent))
    by_partition = silver.read().groupBy(BATCH_COL, *silver.partition_by)
    return by_partition.agg(
        F.count("*").alias("trip_count"), money_sum("fare_amount").alias("total_fare")
    )


def rerun_replace_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace redelivered batches in every layer and return the stored daily vendor revenue.

    A batch's original delivery is fully removed, even if the redelivery has no valid rows.
    """
    lake = _create_lake(spark)
    for table_name in ("trips_raw", "trips_resent"):
        raw = read_table(spark, data_dir, table_name)
        daily.run_batches(lake, count_rows_by_batch(raw), raw)
    return lake.gold(gold.DAILY_VENDOR_REVENUE).read()


def restart_after_failed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recovery drill and return one row per logged attempt, with its gold trip count.

    The latest batch fails after its first gold table and a backfill reruns only that batch, so it
    has two attempts. In a successful run, ``gold_trips`` is four times ``silver_rows``.
    """
    lake = replace(_create_lake(spark), settings=Settings(gold_retry=RetryPolicy(0, 0)))
    run_recovery_drill(lake, read_table(spark, data_dir, "trips_raw"))
    gold_totals = (
        _summarize_gold_tables(lake)
        .groupBy(BATCH_COL)
        .agg(F.sum("trip_count").alias("trips"))
    )
    return _join_batch_metrics(lake.run_log.attempts(), gold_totals).select(
        BATCH_COL,
        "attempt",
        "status",
        "last_step",
        "stats.ingestion.records_read",
        F.col("stats.silver.rows").alias("silver_rows"),
        F.when(F.col("status") == "succeeded", F.col("trips")).alias("gold_trips"),
        "duration_seconds",
    )


def quality_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish batches with at most 10% invalid rows and hold back the rest.

    Returns one row per batch with its fraction of invalid rows, the ``decision`` and its stored
    silver row count.
    """
    lake = replace(_create_lake(spark), settings=Settings(max_invalid_share=0.1))
    decisions = publish_passing_batches(lake, read_table(spark, data_dir, "trips_raw"))
    return _join_batch_metrics(
        decisions, _compute_silver_totals(lake).drop("total_fare")
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, relax the passenger and distance limits, and release quarantined rows that now pass.

    Returns one row per batch with counts of released and still-quarantined rows, and of silver rows
    before and after the replay.
    """
    lake = _create_lake(spark)
    raw = read_table(spark, data_dir, "trips_raw")
    validation_results = steps.compute_validation_results(lake, raw)
    steps.store_quarantine(lake, raw, validation_results)
    silver_before = steps.write_silver(lake, raw, validation_results)
    relaxed_lake = replace(lake, settings=Settings(limits=RELAXED_LIMITS))
    revalidated = replay.revalidate_quarantine(relaxed_lake, silver_before)
    replay.release(relaxed_lake, revalidated)
    released = {day: result.valid_rows for day, result in revalidated.items()}
    return _join_batch_metrics(
        _create_counts_df(
            spark,
            "released_rows",
            [(day, released.get(day, 0)) for day in silver_before],
        ),
        lake.quarantine.read()
        .groupBy(BATCH_COL)
        .agg(F.count("*").alias("still_quarantined")),
        _create_counts_df(
            spark,
            "silver_before",
            [(day, silver_before[day].rows) for day in silver_before],
        ),
        _compute_silver_totals(lake).withColumnRenamed("silver_rows", "silver_after"),
    )


def compact_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact silver into a few files per trip date and return the file counts per date.

    The compacted copy keeps every row and is verified against the source, which is not modified.
    """
    lake = _create_lake_with_silver(spark, data_dir)
    return compaction.compact_silver(lake, f"{lake.root}/silver/compacted")


def retry_storage_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each batch with injected storage faults and return its try counts and status.

    The day of the month modulo 6 and 4 sets how many ingestion and gold tries fail, respectively. A
    batch that exhausts its retries fails at that step, and the others are published as usual.
    """
    lake = replace(_create_lake_with_bronze(spark, data_dir), settings=DRILL_SETTINGS)
    faults = {batch: (batch.day % 6, batch.day % 4) for batch in lake.bronze.batches()}
    run_retry_drill(lake, faults)

    def get_try_count(step: str) -> Column:
        step_entries = F.filter("steps", lambda entry: entry["name"] == step)
        return F.zeroifnull(F.get(step_entries, 0)["tries"]).alias(f"{step}_tries")

    succeeded = F.col("status") == "succeeded"
    records_read = F.col("stats.ingestion.records_read")
    gold_totals = (
        _summarize_gold_tables(lake)
        .groupBy(BATCH_COL)
        .agg(F.sum("trip_count").alias("trips"))
    )
    return _join_batch_metrics(
        lake.run_log.attempts(), _compute_silver_totals(lake), gold_totals
    ).select(
        BATCH_COL,
        "status",
        F.when(~succeeded, F.col("last_step")).alias("failed_step"),
        get_try_count("ingestion"),
        get_try_count("gold"),
        records_read,
        F.when(records_read.isNotNull(), F.col("silver_rows")).alias("silver_rows"),
        F.when(succeeded, F.col("trips")).alias("gold_trips"),
    )


def realign_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair files with reordered columns and hold back those with unrecognized headers.

    Usable files are written as bronze batches for the daily run. Returns one row per line.
    """
    return realign_files(
        _create_lake(spark), read_table(spark, data_dir, "bronze_lines")
    )


def erase_trips_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, then erase the trips in the latest resent batch from all stored layers.

    Returns one row per batch with its erased row counts and the remaining quarantine, silver and
    gold totals.
    """
    lake = _create_lake(spark)
    raw, resent = (
        read_table(spark, data_dir, name) for name in ("trips_raw", "trips_resent")
    )
    batches = count_rows_by_batch(raw)
    daily.run_batches(lake, batches, raw)
    latest_resent = resent.filter(F.col(BATCH_COL) == get_batch_date_range(resent)[1])
    erased = erase_trips(lake, latest_resent.filter(F.col("trip_id") != PLACEHOLDER_ID))

    erasure_counts = [
        (batch, *astuple(erased.get(batch, ErasureCounts()))) for batch in batches
    ]
    schema = {
        BATCH_COL: "date",
        "quarantine_erased": "bigint",
        "silver_erased": "bigint",
    }
    layers = {
        "quarantine_rows": lake.quarantine.read(),
        "silver_rows": lake.silver.read(),
        "gold_rows": _summarize_gold_tables(lake),
    }
    revenue = lake.gold(gold.DAILY_VENDOR_REVENUE).read()
    return _join_batch_metrics(
        create_small_df(spark, schema, erasure_counts),
        *(
            df.groupBy(BATCH_COL).agg(F.count("*").alias(name))
            for name, df in layers.items()
        ),
        revenue.groupBy(BATCH_COL).agg(money_sum("total_fare").alias("total_fare")),
    )


def _create_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_work_path(spark, "lake"))


def _create_lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    lake = _create_lake(spark)
    lake.bronze.land(read_table(spark, data_dir, "bronze_lines"))
    return lake


def _create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = _create_lake(spark)
    raw = read_table(spark, data_dir, "trips_raw")
    lake.silver.replace(silver_rows(raw), count_rows_by_batch(raw))
    return lake


def _publish_gold_table(
    spark: SparkSession, data_dir: str, table: gold.GoldTable
) -> DataFrame:
    """Write one gold table directly from the raw rows, reading only the columns it depends on."""
    raw = read_table(spark, data_dir, "trips_raw")
    required_cols = {
        PICKUP_TIME_COL,
        table.dimension,
        *(measure.source for measure in table.measures),
    }
    silver = silver_rows(
        raw, [BATCH_COL, *(name for name in TRIP_SCHEMA if name in required_cols)]
    )
    target = _create_lake(spark).gold(table)
    with cached(table.summarize(silver)) as summary:
        target.replace(summary, count_rows_by_batch(summary))
    return target.read()


def _summarize_gold_tables(lake: Lake) -> DataFrame:
    def read_with_table_name(table: gold.GoldTable) -> DataFrame:
        table_name = F.lit(table.name).alias("gold_table")
        return lake.gold(table).read().select(*gold.GRAIN, table_name, "trip_count")

    read_tasks = (partial(read_with_table_name, table) for table in gold.GOLD_TABLES)
    return reduce(DataFrame.union, run_concurrently(lake.spark, read_tasks))


def _compute_silver_totals(lake: Lake) -> DataFrame:
    totals = (
        F.count("*").alias("silver_rows"),
        money_sum("fare_amount").alias("total_fare"),
    )
    return lake.silver.read().groupBy(BATCH_COL).agg(*totals)


def _create_counts_df(
    spark: SparkSession, name: str, counts: Collection[tuple[date, int]]
) -> DataFrame:
    return create_small_df(spark, {BATCH_COL: "date", name: "bigint"}, counts)


def _join_batch_metrics(batches: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Left-join per-batch metrics onto ``batches``, filling in 0 where a layer has no rows."""
    for metric_df in metric_dfs:
        batches = batches.join(metric_df, BATCH_COL, "left").fillna(
            0, metric_df.columns[1:]
        )
    return batches
