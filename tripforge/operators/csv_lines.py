"""Strict conversion between CSV lines and typed rows, unaffected by column pruning.

Spark's typed CSV reader only validates the columns that a query selects, so its corrupt record
count changes with the projection. It also accepts ``1d`` or ``0x1p3`` as numbers and cannot report
which field was invalid. These operators therefore split and cast with column expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.schema import CORRUPT_RECORD_COL, Schema, quoted

RAW_LINE_COL = "raw_line"

# Patterns a field must match before it is cast; the cast then rejects 1.2.3 or February 30.
_TYPE_PATTERNS = {
    "integer": r"[+-]?\d++",
    "double": r"[-.0-9eE+]++",
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d++)?",
    "date": r"\d{4}-\d\d-\d\d",
}
_NON_FINITE_PATTERN = "NaN|-?Infinity"

# Formatting that sources add to otherwise valid numbers, besides spaces: 2.0 for 2, a dollar sign.
_NUMBER_CLEANUP_PATTERNS = {"integer": r"\.0++\z", "double": r"\A\$"}

# A comma and the field after it: an optional quoted part, then anything up to the next comma.
_FIELD_PATTERN = r',(?:"([^"]*+(?:""[^"]*+)*+)"?)?([^,]*+)'
# A doubled quote, or the unquoted remainder of a field, in which quotes are literal characters.
_ESCAPE_PATTERN = r'(")"|\r([^\n]*+)'

_WRITE_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def is_blank() -> Column:
    """Return whether ``raw_line`` is empty or contains only whitespace."""
    return ~F.col(RAW_LINE_COL).rlike(r"\S")


def to_csv_line(schema: Schema) -> Column:
    """Serialize the schema's columns as one CSV line. Fails if a string contains a line break."""
    string_cols = [name for name, dtype in schema.items() if dtype == "string"]
    has_line_break = F.concat_ws("", *string_cols).rlike(r"[\r\n]")
    error = F.raise_error(
        "a text field holds a line break, so it does not fit on a CSV line"
    )
    return F.when(has_line_break, error).otherwise(
        F.to_csv(F.struct(*schema), _WRITE_OPTIONS)
    )


def parse_lines(
    lines: DataFrame, schema: Schema, allow_non_finite: bool = False
) -> DataFrame:
    """Replace ``raw_line`` with the schema's fields, parsed by position, and ``_corrupt_record``.

    Empty, missing and malformed fields are null. ``_corrupt_record`` holds the line if it has the
    wrong number of fields or a malformed one. ``NaN`` and ``Infinity`` count as malformed unless
    ``allow_non_finite`` is set. Other columns pass through.
    """
    passthrough_cols = [quoted(name) for name in lines.columns if name != RAW_LINE_COL]
    fields = [
        *map(quoted, schema),
        f"IF({_is_corrupt_sql(schema)}, {RAW_LINE_COL}, NULL) AS {CORRUPT_RECORD_COL}",
    ]
    return _with_typed_fields(lines, schema, allow_non_finite).selectExpr(
        *passthrough_cols, _optimizer_barrier_sql(fields)
    )


def find_corrupt_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Return lines that violate the schema, with ``field_count``, ``reason`` and ``first_bad_column``."""
    bad_column_exprs = ", ".join(
        f"IF({quoted(name)} IS NULL AND get(_texts, {position}) != '', {name!r}, NULL)"
        for position, name in enumerate(schema)
    )
    diagnostics = [
        "size(_texts) AS field_count",
        f"coalesce({bad_column_exprs}) AS first_bad_column",
    ]
    field_count_diff = F.col("field_count") - len(schema)
    reason = F.when(field_count_diff < 0, "too_few_fields").when(
        field_count_diff > 0, "too_many_fields"
    )
    return (
        _with_typed_fields(lines, schema, allow_non_finite=False)
        .selectExpr(*map(quoted, lines.columns), _optimizer_barrier_sql(diagnostics))
        .filter((field_count_diff != 0) | F.col("first_bad_column").isNotNull())
        .select(
            *lines.columns,
            "field_count",
            reason.otherwise("bad_value").alias("reason"),
            F.when(field_count_diff == 0, F.col("first_bad_column")).alias(
                "first_bad_column"
            ),
        )
    )


def parse_leniently(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse like ``parse_lines``, but strip extra formatting from numeric fields.

    Instead of ``_corrupt_record``, adds three counts: the line's ``field_count``, the
    ``cleaned_fields`` that parsed only after cleanup, and the ``unreadable_fields``.
    """
    value_exprs = {name: quoted(name) for name in schema}
    for position, (name, dtype) in enumerate(schema.items()):
        if dtype in _NUMBER_CLEANUP_PATTERNS:
            cleaned = f"regexp_replace(trim(get(_texts, {position})), r'{_NUMBER_CLEANUP_PATTERNS[dtype]}', '')"
            value_exprs[name] = (
                f"coalesce({quoted(name)}, {_value(cleaned, dtype, False)})"
            )
    passthrough_cols = [quoted(name) for name in lines.columns if name != RAW_LINE_COL]
    fields = [f"{expr} AS {quoted(name)}" for name, expr in value_exprs.items()]
    non_null_count = _non_null_count_sql(schema)
    non_empty_count = f"size(array_remove(slice(_texts, 1, {len(schema)}), ''))"
    return (
        _with_typed_fields(lines, schema, allow_non_finite=False)
        .selectExpr(
            *passthrough_cols,
            "_texts",
            _optimizer_barrier_sql([*fields, f"{non_null_count} AS _strict"]),
        )
        .selectExpr(
            *passthrough_cols,
            *map(quoted, schema),
            "size(_texts) AS field_count",
            f"{non_null_count} - _strict AS cleaned_fields",
            f"{non_empty_count} - {non_null_count} AS unreadable_fields",
        )
    )


def _with_typed_fields(
    lines: DataFrame, schema: Schema, allow_non_finite: bool
) -> DataFrame:
    """Add ``_texts`` (the raw field strings) and the typed columns."""
    # Only lines with quotes need the regexes. A line never contains a line break, so a line feed can
    # mark the start of each field, and a carriage return the end of its quoted part.
    marked = rf"regexp_replace(',' || {RAW_LINE_COL}, r'{_FIELD_PATTERN}', '\n$1\r$2')"
    quoted_fields = rf"split(substr(regexp_replace({marked}, r'{_ESCAPE_PATTERN}', '$1$2'), 2), '\n')"
    split_expr = f"""IF(contains({RAW_LINE_COL}, '"'), {quoted_fields}, split({RAW_LINE_COL}, ',')) AS _texts"""
    value_exprs = (
        f"{_value(f'get(_texts, {position})', dtype, allow_non_finite)} AS {quoted(name)}"
        for position, (name, dtype) in enumerate(schema.items())
    )
    return lines.selectExpr("*", _optimizer_barrier_sql([split_expr])).selectExpr(
        "*", *value_exprs
    )


def _optimizer_barrier_sql(columns: Sequence[str]) -> str:
    """Wrap ``columns`` in a single-row generator to block predicate pushdown.

    With a plain projection, the optimizer would inline the split and the casts into every
    downstream filter that uses a field, which makes validation five times slower.
    """
    return f"inline(array(struct({', '.join(columns)})))"


def _value(text_expr: str, dtype: str, allow_non_finite: bool) -> str:
    if dtype == "string":
        return f"nullif({text_expr}, '')"
    pattern = _TYPE_PATTERNS[dtype] + (
        f"|{_NON_FINITE_PATTERN}" if allow_non_finite and dtype == "double" else ""
    )
    cast_expr = (
        _utc_timestamp_sql(text_expr)
        if dtype == "timestamp"
        else f"try_cast({text_expr} AS {dtype})"
    )
    return rf"IF({text_expr} RLIKE r'\A(?:{pattern})\z', {cast_expr}, NULL)"


def _utc_timestamp_sql(text_expr: str) -> str:
    """Parse a timestamp as UTC in any session. Appending ``Z`` would cost a time zone lookup per value."""
    epoch = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    timestamp_ntz = f"try_cast({text_expr} AS timestamp_ntz)"
    return f"timestamp_micros(timestampdiff(MICROSECOND, {epoch}, {timestamp_ntz}))"


def _is_corrupt_sql(schema: Schema) -> str:
    """Build a predicate for a wrong field count or a non-empty field that failed to parse."""
    non_empty_count = "size(array_remove(_texts, ''))"
    return f"size(_texts) != {len(schema)} OR {non_empty_count} != {_non_null_count_sql(schema)}"


def _non_null_count_sql(schema: Schema) -> str:
    return (
        "(" + " + ".join(f"IF({quoted(name)} IS NULL, 0, 1)" for name in schema) + ")"
    )
