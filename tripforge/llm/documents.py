"""Helpers for building document keys and joining operator results back to documents."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
DOC_KEY_DDL = f"doc {_KEY_TYPE}"


def doc_key() -> Column:
    """Return the key column ``doc``, which sorts documents by ``doc_id``, nulls first.

    It includes a hash of the text, so different texts with a null or duplicate ID stay distinct.
    """
    # Match the stored key's type exactly so joins need no cast and can reuse a shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(_KEY_TYPE).alias("doc")


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join ``docs`` to ``results`` and add the columns returned by ``build_columns``.

    ``results`` must have at most one row per ``doc``. ``build_columns`` receives that row as a
    struct column, which is null for unmatched documents.
    """
    key_col = unique_column_name(docs, "doc")
    result_col = unique_column_name(docs, "found")
    result_structs = results.select(
        F.col("doc").alias(key_col), F.struct("*").alias(result_col)
    )
    joined = docs.withColumn(key_col, doc_key()).join(result_structs, key_col, how)
    return joined.withColumns(build_columns(F.col(result_col))).drop(
        key_col, result_col
    )


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a ratio of small integers, so 4/5 meets 0.8 exactly."""
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < ratio <= 1:
        raise ValueError(f"a threshold must be above 0 and at most 1, not {threshold}")
    return ratio
