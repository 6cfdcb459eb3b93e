"""Reconciliation checks between the stored layers.

No transaction spans the layers, so a killed run, a partial overwrite or a manually deleted file can
leave them inconsistent. The audit ignores run reports: it reads the files and recomputes gold from silver.
"""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.jobs.lake import Lake
from tripforge.plans.gold import GOLD_TABLES, aggregate_gold_tables
from tripforge.schema import BATCH_COL
from tripforge.sources.batch_table import BatchTable
from tripforge.sources.workspace import materialize

AUDIT_CHECKS = (
    "quarantine_gap",
    "repeated_trips",
    "stale_gold_rows",
    "missing_gold_rows",
)


def audit_lake(lake: Lake, batches: Collection[date] | None = None) -> DataFrame:
    """Return a row per stored batch in ``batches`` (default: all); ``is_sound`` if all checks are 0.

    ``quarantine_gap`` is the reported invalid row count minus the quarantined row count.
    ``repeated_trips`` counts duplicate trips in silver. Compared with gold recomputed from silver,
    ``stale_gold_rows`` counts unexpected stored rows and ``missing_gold_rows`` counts absent ones.
    """

    def read_batches(table: BatchTable) -> DataFrame:
        return table.read(
            None if batches is None else set(batches) & set(table.batches())
        )

    silver_df = read_batches(lake.silver)
    expected_df = materialize(aggregate_gold_tables(silver_df), "expected-gold")
    check_dfs = [
        read_batches(lake.validation_reports).selectExpr(
            BATCH_COL, "invalid_rows AS quarantine_gap"
        ),
        read_batches(lake.quarantine).selectExpr(BATCH_COL, "-1 AS quarantine_gap"),
        silver_df.groupBy(BATCH_COL, "trip_id").agg(
            (F.count("*") - 1).alias("repeated_trips")
        ),
        *(
            _diff_row_counts(read_batches(lake.gold(table)), table.pick(expected_df))
            for table in GOLD_TABLES
        ),
    ]
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), check_dfs
    )
    totals_df = combined_df.groupBy(BATCH_COL).agg(
        *(F.zeroifnull(F.sum(x)).alias(x) for x in AUDIT_CHECKS)
    )
    return totals_df.withColumn(
        "is_sound", F.expr(" AND ".join(f"{x} = 0" for x in AUDIT_CHECKS))
    )


def _diff_row_counts(stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Count the extra and missing occurrences of each distinct row, relative to ``expected_df``."""
    combined_df = stored_df.withColumn("side", F.lit(1)).unionByName(
        expected_df.withColumn("side", F.lit(-1))
    )
    return combined_df.groupBy(stored_df.columns).agg(
        F.greatest(F.sum("side"), F.lit(0)).alias("stale_gold_rows"),
        F.greatest(-F.sum("side"), F.lit(0)).alias("missing_gold_rows"),
    )
