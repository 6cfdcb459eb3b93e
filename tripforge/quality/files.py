"""Auditing delivered files. Fields are read by position, so a changed header would go unnoticed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.operators.csv_lines import RAW_LINE_COL, is_blank, parse_lines
from tripforge.operators.lookup import join_lookup
from tripforge.schema import BATCH_COL, CORRUPT_RECORD_COL, TRIP_SCHEMA, Schema
from tripforge.sources.bronze import is_record
from tripforge.sources.workspace import materialize

_FILE_KEYS = [BATCH_COL, "file_name"]


def audit_files(lines: DataFrame, schema: Schema = TRIP_SCHEMA) -> DataFrame:
    """One row per file of numbered ``lines``: the state of its header and its line counts."""
    headers = lines.filter("line_no = 1").select(
        *_FILE_KEYS, F.col(RAW_LINE_COL).alias("header")
    )
    # Stored, the headers have a known size, and the lines are not shuffled unless it is large.
    marked = join_lookup(
        lines, materialize(headers, "file-headers"), _FILE_KEYS, "left"
    ).select(
        *_FILE_KEYS,
        "header",
        RAW_LINE_COL,
        is_record().alias("is_record"),
        ((F.col("line_no") != 1) & is_blank()).alias("is_blank"),
        (F.col(RAW_LINE_COL) == F.col("header")).alias("is_header"),
    )
    counts = parse_lines(marked, schema).groupBy(*_FILE_KEYS, "header")
    counts = counts.agg(
        F.expr("count_if(is_blank) AS blank_lines"),
        F.expr("count_if(is_record) AS records_read"),
        F.expr(
            f"count_if(is_record AND {CORRUPT_RECORD_COL} IS NOT NULL) AS corrupt_records"
        ),
        F.expr("count_if(is_record AND is_header) AS repeated_headers"),
    )

    expected = ",".join(schema)
    names = F.sort_array(F.split(F.lower("header"), ","))
    status = (
        F.when(F.col("header") == expected, "ok")
        .when(F.lower("header") == expected.lower(), "case_only")
        .when(names == F.lit(sorted(map(str.lower, schema))), "reordered")
        .otherwise("different")
    )
    return counts.withColumn("header", status).withColumnRenamed(
        "header", "header_status"
    )
