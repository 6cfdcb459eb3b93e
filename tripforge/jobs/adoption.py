"""Onboard the silver layer of another installation, preserving its directory layout."""

from collections.abc import Collection
from datetime import date
from itertools import batched

from pyspark.sql import SparkSession

from tripforge.jobs.lake import Lake
from tripforge.jobs.steps import store_gold
from tripforge.settings import LayerPaths, Settings
from tripforge.sources.batch_table import WriteResult


def open_existing_lake(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    folder_key: str = "ingestion_date",
) -> Lake:
    """Open a lake with silver and gold in ``<folder_key>=yyyy-MM-dd`` partitions under these roots.

    The partition directory determines a row's batch. A stored column of the same name keeps its
    own values, and directories that do not match the pattern are ignored.
    """
    paths = LayerPaths(silver=silver_root, gold=gold_root)
    return Lake(spark, ".", Settings(paths, folder_key=folder_key))


def adopt_lake(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    folder_key: str = "ingestion_date",
    batches: Collection[date] | None = None,
) -> dict[date, dict[str, WriteResult]]:
    """Build gold for ``batches`` (default: all) in the layout described by ``open_existing_lake``.

    Returns each table's path and row count per batch. Silver is not modified, and a batch missing
    from it raises ``MissingBatchError``.
    """
    lake = open_existing_lake(spark, silver_root, gold_root, folder_key)
    target_batches = lake.silver.batches() if batches is None else batches
    write_results: dict[date, dict[str, WriteResult]] = {}
    for chunk in batched(target_batches, lake.settings.batches_per_run):
        write_results |= store_gold(lake, chunk)
    return write_results
