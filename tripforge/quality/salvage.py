"""Recover trips from corrupt lines when the source cannot or will not resend them.

Only unambiguous repairs are applied. Truncated lines are never used, because their last field
may be incomplete. Recovered trips are returned for review and are not published.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.functions.labels import get_matching_labels
from tripforge.operators.csv_lines import RAW_LINE_COL, parse_leniently
from tripforge.operators.rules import Rules
from tripforge.plans.validation import STANDARD_RULES, valid_rows
from tripforge.schema import BATCH_COL, CORRUPT_RECORD_COL, TRIP_SCHEMA, Schema, quoted

# Records end in a date. If anything but a time or a comma follows one, a line break is missing.
_MISSING_LINE_BREAK_PATTERN = r"(?<=,\d{4}-\d\d-\d\d)(?=[^, T])"

# Repairs are reported in this order.
REPAIR_CONDITIONS = {
    "line_split": "parts > 1",
    "surplus_dropped": "surplus > 0",
    "number_cleaned": "cleaned_fields > 0",
    "value_dropped": "unreadable_fields > 0",
}


def salvage_trips(
    corrupt_df: DataFrame, rules: Rules = STANDARD_RULES, schema: Schema = TRIP_SCHEMA
) -> DataFrame:
    """Recover valid trips from ``corrupt_df``, with their source line, ``part_no`` and ``mends``.

    At most one unparseable value per record is set to null; more suggest misaligned fields. Extra
    fields are dropped only if all others parse and the last schema field is non-null. Concatenated
    records are split only if ``schema`` ends in a date, which marks the record boundary.
    """
    line_keys = [BATCH_COL, "file_name", "line_no"]
    *_, last_field = schema
    parts = (
        F.split(RAW_LINE_COL, _MISSING_LINE_BREAK_PATTERN)
        if schema[last_field] == "date"
        else F.array(RAW_LINE_COL)
    )
    records_df = corrupt_df.select(
        *line_keys,
        F.size(parts).alias("parts"),
        F.posexplode(parts).alias("part", RAW_LINE_COL),
    )
    extra_fields = F.col("field_count") - len(schema)
    parse_errors = F.col("unreadable_fields")
    is_aligned = (extra_fields == 0) & (parse_errors <= 1)
    can_drop_extras = (
        (extra_fields > 0) & (parse_errors == 0) & F.isnotnull(quoted(last_field))
    )
    repaired_df = parse_leniently(records_df, schema).filter(
        is_aligned | can_drop_extras
    )
    return valid_rows(
        repaired_df.withColumns(
            {CORRUPT_RECORD_COL: F.lit(None), "surplus": extra_fields}
        ),
        rules,
    ).select(
        *line_keys,
        (F.col("part") + 1).alias("part_no"),
        *map(quoted, schema),
        get_matching_labels(REPAIR_CONDITIONS).alias("mends"),
    )
