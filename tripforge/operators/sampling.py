"""Seeded samples of an exact size, drawn without sorting any group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripforge.functions.draws import uniform
from tripforge.operators.lookup import join_lookup
from tripforge.schema import quoted
from tripforge.sources.workspace import materialize

_NUM_BUCKETS = 2**16


def mark_exact_sample(
    rows: DataFrame,
    key: str,
    quota: Callable[[Column], Column],
    seed: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_chosen``, true for exactly ``quota(n)`` of each group's ``n`` rows.

    ``key`` must be unique ``within`` a group. The rows with the smallest draws are chosen. Their
    range is cut into a fixed number of slices; counting the slices shows which lie wholly below
    the cut and which one it falls in, and only the rows of that slice are ranked.
    """
    drawn = rows.withColumn("_draw", uniform(seed, "choice", *within, key))
    drawn = drawn.withColumn("_slice", F.floor(F.col("_draw") * _NUM_BUCKETS))
    slice_key = [*within, "_slice"]

    group = Window.partitionBy(*within)
    before = F.sum("count").over(group.orderBy("_slice")) - F.col("count")
    open_slices = (
        drawn.groupBy(slice_key)
        .count()
        .withColumn("_room", quota(F.sum("count").over(group)) - before)
        .filter("_room > 0")
    )

    ticket = F.struct("_draw", key)
    cut_slices = open_slices.filter("_room < count")
    last_admitted = (
        join_lookup(drawn.select(*slice_key, "_draw", key), cut_slices, slice_key)
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(slice_key).orderBy(ticket))
        )
        .filter("_rank = _room")
        .select(*slice_key, ticket.alias("_last"))
    )
    cuts = open_slices.filter("_room >= count").select(slice_key)
    cuts = cuts.unionByName(last_admitted, allowMissingColumns=True)
    # Stored, the cuts have a known size, and the rows are not shuffled unless it is large.
    cuts = materialize(cuts.withColumn("_open", F.lit(True)), "sample-cuts")

    is_chosen = F.isnotnull("_open") & (F.isnull("_last") | (ticket <= F.col("_last")))
    marked = join_lookup(drawn, cuts, slice_key, "left")
    return marked.select(*rows.columns, is_chosen.alias("is_chosen"))


def sample_per_stratum(
    rows: DataFrame, stratum: str, size: int, seed: int
) -> DataFrame:
    """Draw ``size`` of each stratum's distinct rows, or all if it has fewer.

    Adds ``sample_no``, counting from 1, and ``stratum_rows``. Every task keeps only its own best
    ``size`` rows per stratum, so a large stratum is never brought together.
    """
    others = [name for name in rows.columns if name != stratum]
    distinct = rows.distinct()
    # Hashing skips nulls, so the null pattern is hashed too, or shifted values would draw alike.
    nulls = F.expr(f"array({', '.join(f'{quoted(name)} IS NULL' for name in others)})")
    by_draw = Window.partitionBy(stratum).orderBy(
        uniform(seed, "sample", nulls, *others), *others
    )
    sample = distinct.withColumn("sample_no", F.row_number().over(by_draw))
    sizes = distinct.groupBy(stratum).agg(F.count("*").alias("stratum_rows"))
    sized = join_lookup(sample.filter(F.col("sample_no") <= size), sizes, [stratum])
    return sized.select(stratum, "sample_no", "stratum_rows", *others)
