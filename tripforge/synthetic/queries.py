"""Generate load-test data from the trips in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.plans.silver import current_trips, silver_rows
from tripforge.schema import BATCH_COL, CORRUPT_RECORD_COL, TRIP_SCHEMA
from tripforge.sources.bronze import BronzeTable, ingestion_counts
from tripforge.sources.tables import read_table
from tripforge.sources.workspace import materialize, new_work_path
from tripforge.synthetic.dirt import export_dirty_batches, with_duplicates, with_faults

SEED = 42


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject one known fault per trip into a random 5% of trips to test the data quality rules.

    Returns one row per current trip; ``fault`` holds the injected fault's name, or null if none.
    """
    return with_faults(
        current_trips(read_table(spark, data_dir, "trips_raw"), list(TRIP_SCHEMA)), SEED
    )


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append duplicates of exactly 2% of the trips to test deduplication.

    Returns every current trip, plus a duplicate of each sampled trip with ``is_copy`` set to true.
    """
    return with_duplicates(
        current_trips(read_table(spark, data_dir, "trips_raw"), list(TRIP_SCHEMA)), SEED
    )


def dirty_bronze_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each batch's valid trips as dirty CSV files, then read them back and count the errors.

    Returns one row per batch. The numbers of faults, duplicates and corrupt lines are known, so they
    can be used to validate ingestion and the data quality rules.
    """
    silver = silver_rows(read_table(spark, data_dir, "trips_raw"))
    trips = materialize(silver.select(BATCH_COL, *TRIP_SCHEMA), "sound-trips")
    bronze = BronzeTable(spark, new_work_path(spark, "dirty-bronze"))
    export_dirty_batches(bronze, trips, SEED)

    parsed_trip_id = F.when(F.isnull(CORRUPT_RECORD_COL), F.col("trip_id"))
    duplicate_count = (
        F.count(parsed_trip_id) - F.count_distinct(parsed_trip_id)
    ).alias("duplicate_rows")
    bronze_counts = (
        bronze.read(allow_non_finite=True)
        .groupBy(BATCH_COL)
        .agg(*ingestion_counts(), duplicate_count)
    )
    # An injected null passenger count is indistinguishable from a null in the source data, so
    # count faults at the injection step.
    trips_by_batch = with_faults(trips, SEED, (BATCH_COL, "trip_id")).groupBy(BATCH_COL)
    source_counts = trips_by_batch.agg(
        F.count("*").alias("source_trips"), F.count("fault").alias("faulty_trips")
    )
    return source_counts.join(bronze_counts, BATCH_COL).selectExpr(
        "* EXCEPT (faulty_trips)", "faulty_trips"
    )
