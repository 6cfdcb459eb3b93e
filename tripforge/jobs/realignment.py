"""Repairing files whose sender reordered the columns, before they are read by position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.jobs.lake import Lake
from tripforge.operators.csv_lines import RAW_LINE_COL
from tripforge.operators.lookup import join_lookup
from tripforge.schema import BATCH_COL, TRIP_SCHEMA, Schema
from tripforge.sources.batch_table import count_rows_by_batch
from tripforge.sources.bronze import is_record
from tripforge.sources.workspace import materialize

IN_ORDER = "in_order"
REALIGNED = "realigned"
HELD = "held"

_FILE_KEY = [BATCH_COL, "file_name"]
# A comma and the field after it exactly as written, with any commas between its quotes.
_FIELD_PATTERN = r',((?:"[^"]*+"|[^,"]++)*+)'


def align_lines(lines: DataFrame, feed: Schema = TRIP_SCHEMA) -> DataFrame:
    """Each of the numbered ``lines`` with its file's ``file_status`` and its ``aligned_line``.

    By its header, in any case, a file is in order, can be realigned because it names each field of
    the ``feed`` once, or is held. Fields keep their exact text. Held files stay unchanged, and so
    do lines with another number of fields or an unclosed quote.
    """
    declared = F.lit([name.lower() for name in feed])
    named = F.split(F.lower(RAW_LINE_COL), ",")
    status = (
        F.when(named == declared, IN_ORDER).otherwise(REALIGNED).alias("file_status")
    )
    places = F.transform(
        declared, lambda name: F.array_position(named, name).cast("int") - 1
    )
    headers = lines.filter(
        (F.col("line_no") == 1) & (F.sort_array(named) == F.sort_array(declared))
    )
    # Stored, the headers have a known size, and the lines are not shuffled unless it is large.
    layouts = materialize(
        headers.select(*_FILE_KEY, status, places.alias("places")), "file-layouts"
    )

    needs_moving = (F.col("file_status") == REALIGNED) & (
        F.regexp_count(RAW_LINE_COL, F.lit('"')) % 2 == 0
    )
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), RAW_LINE_COL), F.lit(_FIELD_PATTERN), 1
    )
    moved = F.concat_ws(
        ",", *(F.get("fields", F.col("places")[at]) for at in range(len(feed)))
    )
    aligned = (
        F.when(F.isnotnull("file_status") & (F.col("line_no") == 1), ",".join(feed))
        .when(F.array_size("fields") == len(feed), moved)
        .otherwise(F.col(RAW_LINE_COL))
    )
    return (
        join_lookup(lines, layouts, _FILE_KEY, "left")
        .withColumn("fields", F.when(needs_moving, fields))
        .select(
            *_FILE_KEY,
            "line_no",
            F.coalesce("file_status", F.lit(HELD)).alias("file_status"),
            aligned.alias("aligned_line"),
        )
    )


def realign_files(lake: Lake, lines: DataFrame) -> DataFrame:
    """Export the usable files among ``lines`` as bronze batches, and set the held ones aside.

    Returns ``align_lines``. Running a batch again replaces both of its earlier outputs.
    """
    aligned = align_lines(lines, lake.settings.feed)
    batches = count_rows_by_batch(lines)
    results = aligned.withColumnRenamed("aligned_line", RAW_LINE_COL)
    is_held = F.col("file_status") == HELD
    lake.bronze.write_lines(
        results.filter(~is_held & is_record()).select(BATCH_COL, RAW_LINE_COL), batches
    )
    lake.held_files.replace(results.filter(is_held), batches)
    return aligned
