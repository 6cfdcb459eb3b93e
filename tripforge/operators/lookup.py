"""Null-safe lookup joins that enrich rows with per-group values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, to ``df`` using null-safe key equality.

    AQE broadcasts ``lookup_df`` if its runtime size allows, and otherwise splits a skewed key's
    rows across tasks. Skew handling would not apply if an upstream or downstream aggregation on
    ``keys`` shared the join's shuffle. Using a struct as the join key forces a separate shuffle.
    """
    join_key = F.struct(*keys)
    keyed_df = df.withColumn("_key", join_key)
    keyed_lookup_df = lookup_df.withColumn("_group_key", join_key).drop(*keys)
    join_condition = F.col("_key") == F.col("_group_key")
    if how == "inner":
        # An inner join may broadcast ``df``, whose size Spark greatly underestimates if it is
        # exploded or compresses well. The left side of a left outer join is never broadcast.
        joined = keyed_df.join(keyed_lookup_df, join_condition, "left").filter(
            "_key <=> _group_key"
        )
    else:
        joined = keyed_df.join(keyed_lookup_df, join_condition, how)
    return joined.drop("_key", "_group_key")
