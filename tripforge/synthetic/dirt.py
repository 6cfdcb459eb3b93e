"""Inject known data quality faults into valid trips, deterministically for a given seed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.functions.draws import uniform_choice, uniform
from tripforge.operators.csv_lines import RAW_LINE_COL, to_csv_line
from tripforge.operators.sampling import mark_exact_sample
from tripforge.schema import BATCH_COL, DROPOFF_TIME_COL, PICKUP_TIME_COL
from tripforge.sources.batch_table import WriteResult, count_rows_by_batch
from tripforge.sources.bronze import BronzeTable
from tripforge.sources.tables import create_small_df

# Maps each fault name to its target column and the SQL expression for the replacement value.
FAULTS = {
    "null_passenger": ("passenger_count", "NULL"),
    "negative_fare": ("fare_amount", "-abs(fare_amount)"),
    "invalid_timestamp": (DROPOFF_TIME_COL, PICKUP_TIME_COL),
    "negative_distance": ("trip_distance", "-abs(trip_distance)"),
    "impossible_passenger": ("passenger_count", "12"),
}

# Injection rates for faulty trips, duplicates and corrupt lines.
FAULT_RATE = 0.05
TRIPS_PER_DUPLICATE = 50
TRIPS_PER_CORRUPT_LINE = 2000

CORRUPT_LINE = "this,line,is,no,trip"


def with_faults(
    trips: DataFrame,
    seed: int,
    key_cols: Sequence[str] = ("trip_id",),
    fault_rate: float = FAULT_RATE,
) -> DataFrame:
    """Apply one of ``FAULTS`` to each trip with probability ``fault_rate``, recording it in ``fault``."""
    fault_type = uniform_choice(uniform(seed, "fault kind", *key_cols), list(FAULTS))
    labeled_df = trips.withColumn(
        "fault", F.when(uniform(seed, "fault", *key_cols) < fault_rate, fault_type)
    )
    column_exprs = {}
    for fault_name, (column, replacement_sql) in FAULTS.items():
        fallback_expr = column_exprs.get(column, F.col(column))
        column_exprs[column] = F.when(
            F.col("fault") == fault_name, F.expr(replacement_sql)
        ).otherwise(fallback_expr)
    return labeled_df.withColumns(column_exprs)


def with_duplicates(
    trips: DataFrame,
    seed: int,
    within: Sequence[str] = (),
    trips_per_duplicate: int = TRIPS_PER_DUPLICATE,
) -> DataFrame:
    """Duplicate exactly one in ``trips_per_duplicate`` trips per group (rounded down, minimum one).

    ``trip_id`` must be unique in each group defined by ``within``. ``is_copy`` flags the duplicates.
    """
    flagged_df = mark_exact_sample(
        trips,
        "trip_id",
        lambda n: F.greatest(F.floor(n / trips_per_duplicate), F.lit(1)),
        seed,
        within,
    )
    is_copy = F.expr(
        "explode(IF(is_chosen, array(false, true), array(false))) AS is_copy"
    )
    return flagged_df.select(*trips.columns, is_copy)


def export_dirty_batches(
    bronze: BronzeTable, trips: DataFrame, seed: int
) -> dict[date, WriteResult]:
    """Inject faults, then duplicates, then corrupt lines into valid ``trips`` and export each batch."""
    batch_sizes = count_rows_by_batch(trips)
    dirty_df = with_duplicates(
        with_faults(trips, seed, (BATCH_COL, "trip_id")), seed, within=[BATCH_COL]
    )
    corrupt_counts = [
        (day, max(size // TRIPS_PER_CORRUPT_LINE, 1))
        for day, size in batch_sizes.items()
    ]
    corrupt_df = create_small_df(
        bronze.spark, {BATCH_COL: "date", "lines": "integer"}, corrupt_counts
    ).select(BATCH_COL, F.explode(F.array_repeat(F.lit(CORRUPT_LINE), "lines")))
    lines_df = dirty_df.select(
        BATCH_COL, to_csv_line(bronze.schema).alias(RAW_LINE_COL)
    ).union(corrupt_df)
    return bronze.write_lines(lines_df, batch_sizes)
