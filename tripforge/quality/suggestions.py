"""Infer candidate validation rules from historical batches and evaluate them on newer ones.

A suggestion's ``condition`` is Spark SQL that can be copied into the ``extra_rules`` setting.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from decimal import ROUND_CEILING, ROUND_FLOOR, Context

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.operators.rules import Rule, Rules, passes_all, required
from tripforge.operators.sketching import coalesce_for_sketching
from tripforge.plans.silver import CATEGORY_COLUMNS
from tripforge.plans.validation import STANDARD_RULES, valid_rows
from tripforge.quality.profiling import CODED_FIELDS, normalize_code, count_coded_values
from tripforge.schema import (
    BATCH_COL,
    DROPOFF_TIME_COL,
    DROPOFF_COORD_COLUMNS,
    PICKUP_TIME_COL,
    PICKUP_COORD_COLUMNS,
    TRIP_SCHEMA,
    Schema,
)
from tripforge.sources.tables import create_small_df

# Expressions to infer range rules for. A coordinate of 0 is treated as missing.
_RANGE_EXPRESSIONS = {
    name: name
    for name, data_type in TRIP_SCHEMA.items()
    if data_type in ("integer", "double")
}
_RANGE_EXPRESSIONS |= {
    name: f"nullif({name}, 0)"
    for name in (*PICKUP_COORD_COLUMNS, *DROPOFF_COORD_COLUMNS)
}

_DURATION_SECONDS_SQL = (
    f"(unix_seconds({DROPOFF_TIME_COL}) - unix_seconds({PICKUP_TIME_COL}))"
)
_CROSS_FIELD_EXPRESSIONS = {
    "duration_minutes": f"{_DURATION_SECONDS_SQL} / 60",
    "speed": f"try_divide(3600 * trip_distance, {_DURATION_SECONDS_SQL})",
    "fare_per_mile": "try_divide(fare_amount, trip_distance)",
    "tip_share": "try_divide(tip_amount, fare_amount)",
    "days_late": f"unix_date({BATCH_COL}) - floor(unix_seconds({PICKUP_TIME_COL}) / 86400)",
    "days_since_stamp": f"datediff({BATCH_COL}, ingestion_date)",
}

_SUGGESTION_SCHEMA: Schema = {
    "rule_name": "string",
    "kind": "string",
    "subject": "string",
    "condition": "string",
    "history_rows": "bigint",
    "history_rejected": "bigint",
    "trial_rows": "bigint",
    "trial_rejected": "bigint",
    "already_rejected": "bigint",
    "holds_up": "boolean",
}


@dataclass(frozen=True)
class _CandidateRule:
    kind: str
    subject: str
    rule: Rule


def suggest_rules(
    raw_df: DataFrame,
    known_codes_df: DataFrame,
    trial_start: date,
    tolerance: float = 0.005,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Suggest rules that reject at most about ``tolerance`` of valid rows before ``trial_start``.

    ``history_rejected`` and ``trial_rejected`` count rows that pass ``rules`` but fail the
    candidate, before that date and from it onward. ``already_rejected`` counts rows that fail both.
    ``holds_up`` is true if the rejection rate on the trial batches is at most twice the tolerance.
    """
    history_df = valid_rows(raw_df, rules).filter(F.col(BATCH_COL) < trial_start)
    row_count, inferred = _infer_field_rules(history_df, tolerance)
    inferred += _infer_allowed_code_rules(
        history_df, known_codes_df, min_rows=max(row_count * tolerance / 10, 2)
    )
    candidates = [
        candidate
        for candidate in inferred
        if candidate.rule.name not in {rule.name for rule in rules}
    ]

    period = F.when(F.col(BATCH_COL) < trial_start, "history").otherwise("trial")
    counts_sql = ", ".join(
        [
            "count(*)",
            *(f"count_if({candidate.rule.failure})" for candidate in candidates),
        ]
    )
    grouped = raw_df.groupBy(F.when(passes_all(rules), period).otherwise("invalid"))
    counts = dict(grouped.agg(F.expr(f"array({counts_sql})")).collect())
    (history_rows, *history_failures), (trial_rows, *trial_failures), (_, *overlaps) = (
        counts.get(name, [0] * (len(candidates) + 1))
        for name in ("history", "trial", "invalid")
    )
    outcomes = zip(candidates, history_failures, trial_failures, overlaps, strict=True)
    suggestions = (
        (
            candidate.rule.name,
            candidate.kind,
            candidate.subject,
            candidate.rule.condition,
        )
        + (
            history_rows,
            history_rejected,
            trial_rows,
            trial_rejected,
            overlap,
            trial_rejected <= 2 * tolerance * trial_rows,
        )
        for candidate, history_rejected, trial_rejected, overlap in outcomes
    )
    return create_small_df(raw_df.sparkSession, _SUGGESTION_SCHEMA, suggestions)


def _infer_field_rules(
    history_df: DataFrame, tolerance: float
) -> tuple[int, list[_CandidateRule]]:
    """Return the row count and inferred not-null, range and cross-field rules in one aggregation."""
    metrics = _RANGE_EXPRESSIONS | _CROSS_FIELD_EXPRESSIONS
    percentile_args = (
        f"array({tolerance / 2}, {1 - tolerance / 2}), {round(10 / tolerance)}"
    )
    percentile_exprs = (
        f"approx_percentile(IF(abs({expr}) < double('inf'), double({expr}), NULL), {percentile_args})"
        for expr in metrics.values()
    )
    row_count, non_null_counts, ranges = (
        coalesce_for_sketching(history_df)
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'count({name})' for name in TRIP_SCHEMA)})",
            f"array({', '.join(percentile_exprs)})",
        )
        .first()
    )

    candidates = [
        _CandidateRule("required", name, required(name))
        for name, non_null_count in zip(TRIP_SCHEMA, non_null_counts, strict=True)
        if non_null_count and non_null_count >= (1 - tolerance) * row_count
    ]
    for (name, expr), bounds in zip(metrics.items(), ranges, strict=True):
        if bounds:
            low, high = _widen_range(*bounds)
            rule = Rule(
                f"usual_{name}", f"({expr} BETWEEN {low} AND {high}) IS NOT FALSE"
            )
            candidates.append(
                _CandidateRule(
                    "relation" if name in _CROSS_FIELD_EXPRESSIONS else "range",
                    name,
                    rule,
                )
            )
    return row_count, candidates


def _widen_range(low: float, high: float) -> tuple[float, float]:
    """Pad each bound by 25% of the range and round outward to five significant digits.

    A non-negative lower bound is clamped at zero.
    """
    margin = (high - low) / 4
    padded_low = low - margin if low < 0 else max(low - margin, 0)
    lower = float(Context(5, ROUND_FLOOR).create_decimal(repr(padded_low)))
    upper = float(Context(5, ROUND_CEILING).create_decimal(repr(high + margin)))
    return max(lower, -sys.float_info.max), min(upper, sys.float_info.max)


def _infer_allowed_code_rules(
    history_df: DataFrame, known_codes_df: DataFrame, min_rows: float
) -> Iterator[_CandidateRule]:
    """Yield rules that allow the configured codes and any code seen in at least ``min_rows`` rows.

    Few unlisted codes reach that threshold, so the collected lists stay small.
    """
    frequent_df = (
        count_coded_values(history_df)
        .groupBy("column_name", normalize_code("found_value").alias("code"))
        .agg(F.sum("row_count").alias("rows"))
        .filter(F.col("rows") >= min_rows)
    )
    allowed_df = frequent_df.drop("rows").union(
        known_codes_df.select("column_name", normalize_code("code"))
    )
    code_lists_df = allowed_df.groupBy("column_name").agg(
        F.sort_array(F.collect_set("code"))
    )
    for name, codes in sorted(
        code_lists_df.filter(F.col("column_name").isin(*CODED_FIELDS)).collect()
    ):
        expr = f"upper({name})" if name in CATEGORY_COLUMNS else name
        condition = f"{name} IS NULL OR {expr} IN ({', '.join(map(_sql_string_literal, codes))})"
        yield _CandidateRule("allowed_values", name, Rule(f"known_{name}", condition))


def _sql_string_literal(text: str) -> str:
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )
