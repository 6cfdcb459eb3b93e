"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import SparkSession

from tripforge.plain_sql import plain_sql, prepend_shared_ctes


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def run_shared_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement that references the shared CTEs, such as ``current_trips``."""
    return run_sql(data_dir, prepend_shared_ctes(statement))


def assert_matches_sql(query: Callable, spark: SparkSession, data_dir: str) -> None:
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(data_dir, plain_sql(query))
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert list(map(_base_type_name, actual.schema.types)) == list(
        map(_base_type_name, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _base_type_name(arrow_type: pa.DataType) -> str:
    return str(arrow_type).partition("<")[0].partition("[")[0]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows with float columns last in the sort key, so rounding errors don't reorder them."""
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    key_indices = sorted(range(table.num_columns), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [str(row[index]) for index in key_indices])


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
