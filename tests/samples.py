"""Test helpers for building synthetic trips, CSV lines and run reports, and collecting results."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripforge.schema import (
    BATCH_COL,
    CORRUPT_RECORD_COL,
    DROPOFF_TIME_COL,
    PICKUP_TIME_COL,
    RAW_TRIP_SCHEMA,
    TRIP_SCHEMA,
    Schema,
)
from tripforge.sources.tables import create_small_df

Record = dict[str, Any]

DAY_1 = date(2025, 3, 3)
DAY_2 = date(2025, 3, 4)
DAY_3 = date(2025, 3, 5)
BASE_PICKUP_TIME = datetime(2025, 3, 3, 8, tzinfo=UTC)
HEADER = ",".join(TRIP_SCHEMA)


def trip(
    trip_id: str | None,
    start: datetime = BASE_PICKUP_TIME,
    minutes: float = 30,
    **overrides: Any,
) -> Record:
    """Build a valid raw trip record in the first batch, then apply ``overrides``."""
    row = {
        BATCH_COL: DAY_1,
        "trip_id": trip_id,
        "vendor_id": "CMT",
        PICKUP_TIME_COL: start,
        DROPOFF_TIME_COL: start + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 5.0,
        "pickup_longitude": -73.98,
        "pickup_latitude": 40.75,
        "dropoff_longitude": -73.95,
        "dropoff_latitude": 40.78,
        "pickup_zone": "Midtown",
        "dropoff_zone": "Uptown",
        "fare_amount": 20.0,
        "extra": 1.0,
        "mta_tax": 0.5,
        "tip_amount": 4.0,
        "tolls_amount": 0.0,
        "payment_type": "card",
        "trip_type": "street",
        "ingestion_date": DAY_1,
        CORRUPT_RECORD_COL: None,
    }
    assert overrides.keys() <= row.keys()
    return row | overrides


def line(trip_id: str = "a", **texts: str) -> str:
    """Build the CSV line for a valid trip, overriding fields with the raw strings in ``texts``."""
    defaults = {
        name: str(value).removesuffix("+00:00") for name, value in trip(trip_id).items()
    }
    return ",".join(texts.get(name, defaults[name]) for name in TRIP_SCHEMA)


def make_report_row(
    site_id: int, run_number: int, body: Mapping[str, Any] | str | None
) -> Record:
    """Build a ``run_reports`` row. A higher ``run_number`` gives a later file name timestamp."""
    text = json.dumps(body, indent=2) if isinstance(body, Mapping) else body
    file_name = f"run_metrics_20250401T{run_number:06d}Z.json"
    return {"site_id": site_id, "file_name": file_name, "body": text}


def table(
    spark: SparkSession, rows: Iterable[Record], schema: Schema = RAW_TRIP_SCHEMA
) -> DataFrame:
    return create_small_df(
        spark, schema, ([row[name] for name in schema] for row in rows)
    )


def records(df: DataFrame) -> list[Record]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    collected = [tuple(row.values()) for row in records(df.select(*columns))]
    return sorted((row[0] if len(columns) == 1 else row for row in collected), key=repr)


def deliver(batch_dir: str, lines: Iterable[str], name: str = "part.csv") -> None:
    """Simulate an upstream delivery by writing a CSV with the standard header to ``batch_dir``."""
    Path(batch_dir).mkdir(parents=True, exist_ok=True)
    Path(batch_dir, name).write_text(
        "".join(f"{text}\n" for text in (HEADER, *lines)), "utf-8"
    )


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``, keyed by path."""
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
    assert mtimes, f"nothing is stored at {directory}"
    return mtimes


def in_order(*rows: Iterable) -> list[tuple]:
    """Normalize rows for comparison as sorted tuples with floats rounded to nine decimal places."""
    rounded = (
        (round(v, 9) + 0.0 if isinstance(v, float) else v for v in row) for row in rows
    )
    return sorted(map(tuple, rounded), key=lambda row: list(map(str, row)))


def later(**offset: float) -> datetime:
    """Return the base pickup time plus an offset such as ``days=1``."""
    return BASE_PICKUP_TIME + timedelta(**offset)


def day(day_number: int) -> date:
    """Return the batch date for a 1-based day number."""
    return DAY_1 + timedelta(days=day_number - 1)
