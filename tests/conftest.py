"""Shared pytest fixtures for the SparkSession and test data directories."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.samples import Record, in_order, records, table
from tripforge.catalog import Query
from tripforge.jobs.lake import Lake
from tripforge.sources.tables import TABLE_SCHEMAS
from tripforge.sources.workspace import CHECKPOINT_DIR_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root: Path) -> str:
    """Return the path to a dataset of about 1,000 trips."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root: Path) -> str:
    """Return the path to a dataset of about 10,000 trips, enough to evaluate models and sketches."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the small dataset plus the edge cases in ``tests.awkward``."""
    return write_edge_case_tables(Path(small_data), tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def distant_time_zone(spark: SparkSession) -> Iterator[None]:
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.fixture
def answer(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Provide a function that runs a query on the given input rows.

    The result rows are sorted, with floats rounded to nine decimal places.
    """

    def run_query(
        query: Query, trips_raw: Sequence[Record] = (), **other_tables: list[Record]
    ) -> list[tuple]:
        for name, rows in {"trips_raw": trips_raw, **other_tables}.items():
            pq.write_table(
                table(spark, rows, TABLE_SCHEMAS[name]).toArrow(),
                tmp_path / f"{name}.parquet",
            )
        return in_order(*(row.values() for row in records(query(spark, str(tmp_path)))))

    return run_query
