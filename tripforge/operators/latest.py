"""Deterministic deduplication: a total ordering makes the result independent of input order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.schema import quoted


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Keep the greatest row per key, comparing ``order_by`` and then the other columns left to right.

    Nulls sort lowest. Deduplication is an aggregation, so each task shuffles at most one row per
    key, however many duplicates the key has.

    ``columns`` selects the output columns (default: all). Tie-breakers that rank after the last of
    them cannot affect the result, so they are neither read nor shuffled. ``aggregates`` are
    computed over all rows of each key in the same shuffle and appended.
    """
    aggregates = aggregates or {}
    output_cols = list(columns or df.columns)
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    while len(sort_cols) > 1 and sort_cols[-1] not in output_cols:
        sort_cols.pop()

    latest_row = F.expr(f"max(struct({', '.join(map(quoted, sort_cols))})) AS _winner")
    latest_df = df.groupBy(*keys).agg(
        latest_row, *(agg.alias(name) for name, agg in aggregates.items())
    )
    select_exprs = (
        quoted(name) if name in keys else f"_winner.{quoted(name)}"
        for name in output_cols
    )
    return latest_df.selectExpr(*select_exprs, *map(quoted, aggregates))
