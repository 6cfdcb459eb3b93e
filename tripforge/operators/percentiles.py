"""Exact percentiles for groups of any size.

Spark's ``percentile`` collects all of a group's values in one task's memory. This implementation
first builds a histogram with narrow bins. The counts identify the bins containing the target
ranks, and only the distinct values in those bins are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripforge.operators.lookup import join_lookup

# Bin width is about 0.1% of the value, so the entire double range needs only 1.5 million bins.
_BINS_PER_LOG_UNIT = 1024


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with ``keys``, ``value_count`` and a column per ``percentiles`` entry.

    The percentile ``p`` is at zero-based position ``p * (n - 1)`` of the sorted values, and is
    interpolated linearly. Null values are ignored; null keys form their own groups.
    """
    value = F.col(value_col).cast("double")
    log_bin = F.rint(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    binned_df = df.filter(value.isNotNull()).select(
        *keys, value.alias("_value"), log_bin.alias("_bin")
    )
    bin_keys = [*keys, "_bin"]
    positions = {
        name: f"{fraction}D * (value_count - 1)"
        for name, fraction in percentiles.items()
    }
    ranks = [
        f"{round_fn}({position})"
        for position in positions.values()
        for round_fn in ("floor", "ceil")
    ]

    group_window = Window.partitionBy(*keys)
    target_bins = (
        binned_df.groupBy(bin_keys)
        .count()
        .withColumn(
            "_first_rank",
            F.sum("count").over(group_window.orderBy("_bin")) - F.col("count"),
        )
        .withColumn("value_count", F.sum("count").over(group_window))
        .filter(" OR ".join(map(_contains_rank_sql, ranks)))
        .drop("count")
    )

    offset_in_bin = F.sum("count").over(
        Window.partitionBy(bin_keys).orderBy("_value")
    ) - F.col("count")
    return (
        join_lookup(binned_df, target_bins, bin_keys)
        .groupBy(*bin_keys, "value_count", "_first_rank", "_value")
        .count()
        .withColumn("_first_rank", F.col("_first_rank") + offset_in_bin)
        .groupBy(*keys, "value_count")
        .agg(
            *(
                _interpolate_percentile(position).alias(name)
                for name, position in positions.items()
            )
        )
    )


def _contains_rank_sql(rank: str) -> str:
    """Build a predicate testing whether ``rank`` is in ``[_first_rank, _first_rank + count)``."""
    return f"({rank} >= _first_rank AND {rank} < _first_rank + count)"


def _interpolate_percentile(position: str) -> Column:
    low = f"max(IF({_contains_rank_sql(f'floor({position})')}, _value, NULL))"
    high = f"max(IF({_contains_rank_sql(f'ceil({position})')}, _value, NULL))"
    fraction = f"({position} - floor({position}))"
    return F.expr(f"IF({low} = {high}, {low}, {low} + ({high} - {low}) * {fraction})")
