"""Named row-level validation rules, and operators that tag, split and count rows by them.

A rule is a Spark SQL condition, so it can be stored in a config file, and the filter for valid
rows is pushed down to the scan. Every operator is a projection, a filter or a single aggregation,
and works on both streaming and batch DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.schema import quoted

ERRORS_COL = "validation_errors"
REASON_COL = "validation_reason"


@dataclass(frozen=True)
class Rule:
    """A row passes the rule when ``condition`` is true, and fails it when false or null."""

    name: str
    condition: str

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(f"a rule's name must be an identifier, not {self.name!r}")

    @property
    def failure(self) -> str:
        """The SQL condition under which a row fails; never null."""
        return f"(({self.condition}) IS NOT TRUE)"


Rules = Sequence[Rule]


def check(name: str, predicate: str, null_passes: bool = True) -> Rule:
    """Build a rule from any SQL predicate. By default, a row passes if the predicate is null."""
    return Rule(name, f"({predicate}) IS NOT FALSE" if null_passes else predicate)


def required(column: str) -> Rule:
    """Require the column to be non-null."""
    return Rule(f"required_{column}", f"{quoted(column)} IS NOT NULL")


def must_be_null(name: str, column: str) -> Rule:
    """Require the column to be null."""
    return Rule(name, f"{quoted(column)} IS NULL")


def at_least(name: str, column: str, low: float) -> Rule:
    """Require non-null values to be at least ``low``."""
    return _nullable_rule(name, [column], f"{quoted(column)} >= double('{low}')")


def in_range(name: str, column: str, low: float, high: float) -> Rule:
    """Require non-null values to be between ``low`` and ``high``, inclusive."""
    return _nullable_rule(
        name, [column], f"{quoted(column)} >= {low} AND {quoted(column)} <= {high}"
    )


def strictly_ordered(name: str, earlier_col: str, later_col: str) -> Rule:
    """Require ``earlier_col`` to be strictly less than ``later_col`` when both are non-null."""
    return _nullable_rule(
        name, [earlier_col, later_col], f"{quoted(earlier_col)} < {quoted(later_col)}"
    )


def finite_number(column: str) -> Rule:
    """Reject NaN and infinite values. A lower bound alone does not reject NaN."""
    return _nullable_rule(
        f"finite_{column}", [column], f"abs({quoted(column)}) < double('inf')"
    )


def _nullable_rule(name: str, columns: Sequence[str], condition: str) -> Rule:
    any_null = " OR ".join(f"{quoted(column)} IS NULL" for column in columns)
    return Rule(name, f"{any_null} OR ({condition})")


def passes_all(rules: Rules) -> Column:
    """Return whether the row passes every rule; never null."""
    return F.expr(f"({_conjunction_sql(rules)}) IS TRUE")


def failure_reason(rules: Rules) -> Column:
    """Return the comma-separated names of the failed rules, in rule order; empty if none failed."""
    name_exprs = ", ".join(f"IF({rule.failure}, '{rule.name}', NULL)" for rule in rules)
    return F.expr(f"concat_ws(',', {name_exprs})")


def failed_rules(rules: Rules) -> Column:
    """Return the names of the failed rules as an array, in rule order; empty if none failed."""
    # Splitting the reason string stays in whole-stage codegen; filtering an array would not.
    empty_array = F.array().cast("array<string>")
    return F.when(passes_all(rules), empty_array).otherwise(
        F.split(failure_reason(rules), ",")
    )


def failure_counts(rules: Rules) -> list[Column]:
    """Build aggregates for ``valid_rows``, ``invalid_rows`` and a failure count named after each rule."""
    is_valid = passes_all(rules)
    return [
        F.count_if(is_valid).alias("valid_rows"),
        F.count_if(~is_valid).alias("invalid_rows"),
        *(F.expr(f"count_if({rule.failure}) AS {quoted(rule.name)}") for rule in rules),
    ]


def with_validation_results(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``validation_errors`` and ``is_valid`` to every row."""
    return df.withColumns(
        {ERRORS_COL: failed_rules(rules), "is_valid": passes_all(rules)}
    )


def accepted(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(_conjunction_sql(rules))


def get_rejected_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail any rule, with ``validation_errors`` and ``validation_reason``."""
    reason = failure_reason(rules)
    invalid_df = df.filter(~passes_all(rules))
    return invalid_df.withColumns(
        {ERRORS_COL: F.split(reason, ","), REASON_COL: reason}
    )


def _conjunction_sql(rules: Rules) -> str:
    return " AND ".join(f"({rule.condition})" for rule in rules)
