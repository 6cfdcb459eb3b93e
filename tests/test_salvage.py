"""Tests for salvaging corrupt lines. The lines are synthetic and deliberately malformed."""

import pytest
from pyspark.sql import functions as F

from tests.samples import DAY_1, HEADER, line, values
from tripforge.operators.csv_lines import RAW_LINE_COL, find_corrupt_lines, to_csv_line
from tripforge.plans.validation import valid_rows
from tripforge.quality.queries import salvage_corrupt_lines
from tripforge.quality.salvage import salvage_trips
from tripforge.schema import BATCH_COL, DROPOFF_TIME_COL, TRIP_SCHEMA
from tripforge.sources.bronze import is_record
from tripforge.sources.tables import TABLE_SCHEMAS, read_table, create_small_df


def salvage(spark, *raw_lines):
    rows = [
        (DAY_1, "feed.csv", line_no, raw_line)
        for line_no, raw_line in enumerate(raw_lines, start=2)
    ]
    return salvage_trips(create_small_df(spark, TABLE_SCHEMAS["bronze_lines"], rows))


def test_applies_and_reports_each_repair(spark):
    salvaged_df = salvage(
        spark,
        line("float", passenger_count="2.0"),
        line("dollars", fare_amount="$14.20", tolls_amount="n/a"),
        line("note", pickup_zone='"Port, North"') + ",call first",
        line("left") + line("right", fare_amount=" 7.5 "),
    )
    assert values(
        salvaged_df, "trip_id", "part_no", "passenger_count", "fare_amount", "mends"
    ) == [
        ("dollars", 1, 1, 14.2, ["number_cleaned", "value_dropped"]),
        ("float", 1, 2, 20.0, ["number_cleaned"]),
        ("left", 1, 1, 20.0, ["line_split"]),
        ("note", 1, 1, 20.0, ["surplus_dropped"]),
        ("right", 2, 1, 7.5, ["line_split", "number_cleaned"]),
    ]


def test_skips_unrecoverable_lines(spark):
    unrecoverable_lines = (
        HEADER,
        "gateway timeout",
        line("cut off")[:-20],
        line("shifted", trip_type="street, hailed"),
        line("two gaps", extra="n/a", tolls_amount="n/a"),
        line("no end", **{DROPOFF_TIME_COL: "pending"}),
        line("refund", fare_amount="$-3.00"),
    )
    assert salvage(spark, *unrecoverable_lines).isEmpty()


@pytest.mark.parametrize(
    ("damage", "copies"), [("sent || sent", 2), ("sent || ',a,b'", 1)]
)
def test_salvaged_trips_match_originals(spark, awkward_data, damage, copies):
    trips_df = valid_rows(
        read_table(spark, awkward_data, "trips_raw").replace("", None)
    )
    trips_df = trips_df.filter("ingestion_date IS NOT NULL")
    float_counts_df = trips_df.withColumn(
        "passenger_count", F.col("passenger_count").cast("double")
    )
    lines_df = float_counts_df.withColumn("sent", to_csv_line(TRIP_SCHEMA)).selectExpr(
        BATCH_COL,
        "'feed.csv' AS file_name",
        "2 AS line_no",
        f"{damage} AS {RAW_LINE_COL}",
    )
    assert values(salvage_trips(lines_df), *TRIP_SCHEMA) == sorted(
        copies * values(trips_df, *TRIP_SCHEMA), key=repr
    )


def test_only_corrupt_lines_are_salvaged(spark, medium_data):
    key_cols = (BATCH_COL, "file_name", "line_no")
    lines_df = read_table(spark, medium_data, "bronze_lines").filter(is_record())
    salvaged_df = salvage_corrupt_lines(spark, medium_data)
    assert (
        set()
        < set(values(salvaged_df, *key_cols))
        < set(values(find_corrupt_lines(lines_df, TRIP_SCHEMA), *key_cols))
    )
    assert [] not in values(salvaged_df, "mends")
