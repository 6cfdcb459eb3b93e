"""Tests for batch tables, versioned tables and the shared checkpoint directory."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward import EDGE_CASE_VENDORS
from tests.samples import DAY_1, DAY_2, DAY_3, get_file_mtimes, values
from tripforge.schema import BATCH_COL
from tripforge.sources import storage, workspace
from tripforge.sources.batch_table import BatchTable, MissingBatchError, WriteResult
from tripforge.sources.tables import create_small_df
from tripforge.sources.versioned_table import VersionedTable

SALES_SCHEMA = {BATCH_COL: "date", "vendor": "string", "amount": "integer"}


@pytest.fixture
def sales(spark):
    return lambda *rows: create_small_df(spark, SALES_SCHEMA, rows)


@pytest.fixture
def batches(spark, tmp_path):
    return BatchTable(spark, str(tmp_path / "sales"), SALES_SCHEMA, ["vendor"])


@pytest.fixture
def versions(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "sales"), SALES_SCHEMA, BATCH_COL)


def test_edge_case_partition_values_round_trip(batches, sales):
    sales_df = sales(
        *((DAY_1, vendor, amount) for amount, vendor in enumerate(EDGE_CASE_VENDORS))
    )
    batches.replace(sales_df, [DAY_1])
    assert values(batches.read(), *SALES_SCHEMA) == values(sales_df, *SALES_SCHEMA)
    assert Path(batches.folder(DAY_1), "vendor=01").is_dir()


def test_replace_clears_old_partitions_and_preserves_other_batches(batches, sales):
    batches.replace(
        sales((DAY_1, "a", 1), (DAY_1, "b", 2), (DAY_2, "a", 3)), [DAY_1, DAY_2]
    )
    mtimes_before = get_file_mtimes(batches.folder(DAY_2))
    write_results = batches.replace(
        sales((DAY_1, "b", 4), (DAY_3, "c", 5)), [DAY_1, DAY_3]
    )
    assert write_results == {
        day: WriteResult(batches.folder(day), 1) for day in (DAY_1, DAY_3)
    }
    assert values(batches.read(), "amount") == [3, 4, 5]
    assert get_file_mtimes(batches.folder(DAY_2)) == mtimes_before


def test_replace_partitions_preserves_other_partitions_in_batch(batches, sales):
    batches.replace(sales((DAY_1, "a", 1), (DAY_1, None, 2)), [DAY_1])
    mtimes_before = get_file_mtimes(f"{batches.folder(DAY_1)}/vendor=a")
    batches.replace_partitions(sales((DAY_1, None, 3)))
    assert values(batches.read(), "amount") == [1, 3]
    assert get_file_mtimes(f"{batches.folder(DAY_1)}/vendor=a") == mtimes_before


def test_temporary_files_from_killed_write_are_not_published(batches, sales, tmp_path):
    sales_df = sales((DAY_1, "a", 1), (DAY_2, "a", 2))
    other_table = replace(batches, root=str(tmp_path / "elsewhere"))
    other_table.replace(sales_df, [DAY_1, DAY_2])
    shutil.copytree(
        other_table.root, f"{batches.root}/_temporary/0/task_1_0001_m_000000"
    )
    batches.replace(sales_df, [DAY_1, DAY_2])
    assert values(batches.read(), "amount") == [1, 2]


def test_batches_without_subpartitions_are_replaced_or_emptied_together(batches, sales):
    flat_table = replace(batches, partition_by=())
    flat_table.replace(
        sales((DAY_1, "a", 1), (DAY_2, "a", 2), (DAY_3, "a", 3)), [DAY_1, DAY_2, DAY_3]
    )
    write_results = flat_table.replace(
        sales((DAY_1, "b", 4), (DAY_3, "not asked for", 5)), [DAY_1, DAY_2]
    )
    assert [result.rows for result in write_results.values()] == [1, 0]
    assert values(flat_table.read(), "amount") == [3, 4]


def test_empty_batch_is_readable_but_missing_batch_raises(batches, sales):
    batches.replace(sales((DAY_1, "a", 1)), [DAY_1, DAY_2])
    write_results = batches.replace(sales(), [DAY_1, DAY_2])
    assert [result.rows for result in write_results.values()] == [0, 0]
    assert batches.read([DAY_1, DAY_2]).count() == 0
    with pytest.raises(MissingBatchError, match=str(DAY_3)):
        batches.read([DAY_3])


def test_commit_rewrites_only_specified_partitions(versions, sales):
    versions.commit(sales((DAY_1, "a", 1), (DAY_2, "a", 2), (DAY_3, "a", 3)))
    first_version = versions.version()
    versions.commit(sales((DAY_2, "a", 4)), [str(DAY_2), str(DAY_3)])
    assert values(versions.read(), "amount") == [1, 4]
    assert values(versions.read(version=first_version), "amount") == [1, 2, 3]
    assert versions.version().changed_since(first_version) == {str(DAY_2), str(DAY_3)}
    retired_partitions = [
        Path(folder).name for folder in versions.retired_folders(versions_kept=1)
    ]
    assert retired_partitions == [f"{BATCH_COL}={DAY_2}", f"{BATCH_COL}={DAY_3}"]


def test_failed_commit_preserves_previous_version(versions, sales):
    versions.commit(sales((DAY_1, "a", 1)))
    failing_df = versions.read().withColumn(
        "amount", F.raise_error("disk full").cast("int")
    )
    with pytest.raises(Exception, match="disk full"):
        versions.commit(failing_df)
    assert values(versions.read(), "amount") == [1]


def test_upsert_matches_null_keys(versions, sales):
    versions.commit(sales((DAY_1, None, 1), (DAY_1, "a", 2), (DAY_2, None, 3)))
    versions.upsert(sales((DAY_1, None, 4), (DAY_1, "b", 5)), [BATCH_COL, "vendor"])
    assert values(versions.read(), "amount") == [2, 3, 4, 5]


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "version.json")
    storage.write_text_atomically(spark, path, "first ü")
    with pytest.raises(FileExistsError):
        storage.write_text_atomically(spark, path, "second")
    assert storage.read_text(spark, path) == "first ü"


def test_materialize_truncates_lineage_using_checkpoint_dir(spark, sales):
    materialized_df = workspace.materialize(sales((DAY_1, "a", 1)), "test")
    assert values(materialized_df, "amount") == [1]
    checkpoint_dir = workspace.get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        f"{checkpoint_dir}/test-" in path for path in materialized_df.inputFiles()
    )


def test_rerun_scans_input_once_and_preserves_data_on_failure(spark, batches, sales):
    days = [DAY_1, DAY_2, DAY_3]
    batches.replace(sales(*((day, "a", 1) for day in days)), days)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_scanned.add(len(record_batch))
            yield record_batch

    updated_df = batches.read().withColumn("vendor", F.lit("b"))
    batches.replace(updated_df.mapInArrow(count_rows, updated_df.schema), days)
    assert rows_scanned.value == 3
    with pytest.raises(Exception, match="disk full"):
        batches.replace(
            batches.read().withColumn("amount", F.raise_error("disk full") + 1), days
        )
    assert values(batches.read(), "vendor") == ["b"] * 3
    assert len(list(Path(batches.root).iterdir())) == 3


def test_folder_key_can_share_name_with_data_column(batches, sales):
    colliding_table = replace(batches, folder_key="amount")
    colliding_table.replace(
        sales((DAY_1, "a", 1), (DAY_1, "b", 2), (DAY_2, "a", 3)), [DAY_1, DAY_2]
    )
    colliding_table.replace_partitions(sales((DAY_1, "b", 4)))
    assert values(colliding_table.read(), *SALES_SCHEMA) == [
        (DAY_1, "a", 1),
        (DAY_1, "b", 4),
        (DAY_2, "a", 3),
    ]


def test_scratch_tables_are_deleted_on_exit_but_result_is_retained(spark, sales):
    conf_before = spark.conf.getAll
    with workspace.scratch_tables(spark, "test") as scratch:
        intermediate_df = scratch.store(sales((DAY_1, "a", 1)))
        result_df = scratch.result(intermediate_df)
    assert not storage.exists(spark, intermediate_df.inputFiles()[0])
    assert values(result_df, "amount") == [1]
    assert conf_before.items() <= spark.conf.getAll.items()
