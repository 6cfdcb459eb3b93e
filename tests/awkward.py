"""Synthetic edge-case rows for tests. Many are intentionally invalid or malformed."""

import shutil
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import (
    DAY_1,
    DAY_2,
    DAY_3,
    HEADER,
    BASE_PICKUP_TIME,
    Record,
    line,
    make_report_row,
    trip,
)
from tripforge.schema import (
    BATCH_COL,
    CORRUPT_RECORD_COL,
    DROPOFF_TIME_COL,
    PICKUP_TIME_COL,
    TRIP_SCHEMA,
)

# Vendor codes that are unsafe as directory names, or that a naive reader would alter.
EDGE_CASE_VENDORS = (
    *(
        None,
        "",
        " ",
        "01",
        "1",
        "cmt",
        "CMT ",
        "null",
        "a/b=c%2F",
        "..",
        "_hidden",
        "~x",
    ),
    *("__HIVE_DEFAULT_PARTITION__", "Züri 🚕", "v" * 400),
)

_ONE_MICROSECOND = timedelta(microseconds=1)

_BOUNDARY_TRIPS = [
    trip("free", fare_amount=0.0, trip_distance=0.01, passenger_count=6),
    trip("refund", fare_amount=-0.01),
    trip("creep", trip_distance=0.005),
    trip("parked", trip_distance=0.0),
    trip("empty", passenger_count=0),
    trip("crowd", passenger_count=7),
    trip("instant", minutes=0),
    trip("blink", BASE_PICKUP_TIME + 100_000 * _ONE_MICROSECOND, minutes=0.01),
    trip("eight hours", minutes=480),
    trip("nine hours", minutes=540),
    trip("midnight", BASE_PICKUP_TIME.replace(hour=23, minute=50)),
    trip("before 1970", datetime(1969, 12, 31, 23, 59, 58, 500_000, UTC)),
    trip("next year", BASE_PICKUP_TIME + timedelta(days=400)),
    trip("no fix", pickup_longitude=0.0, pickup_latitude=0.0),
    trip(""),
    trip(None) | dict.fromkeys(TRIP_SCHEMA),
    trip("cut off", **{CORRUPT_RECORD_COL: "cut off,CMT"}),
    *(trip(f"no {column}") | {column: None} for column in TRIP_SCHEMA),
]

_UNUSUAL_VALUE_TRIPS = [
    *(trip(f"vendor {i}", vendor_id=code) for i, code in enumerate(EDGE_CASE_VENDORS)),
    trip(
        "quotes",
        pickup_zone='the "old", port\\',
        dropoff_zone=" #1 ",
        payment_type="chèque",
    ),
    trip("spaces", pickup_zone="", payment_type=" card", trip_type="Street"),
    trip(
        "half cent a",
        pickup_zone="Half",
        trip_distance=1.0,
        fare_amount=0.005,
        vendor_id="half",
    ),
    trip(
        "half cent b",
        pickup_zone="Half",
        trip_distance=1.01,
        fare_amount=1.0,
        vendor_id="half",
    ),
    trip("no tips", vendor_id="tipless", tip_amount=None),
    trip("negative tip", tip_amount=-1.005),
]

_VERSIONED_TRIPS = [
    *[trip("copied")] * 300,
    trip("revised"),
    trip("revised", minutes=31, fare_amount=22.0),
    trip("revised", minutes=32, fare_amount=-1.0),
    trip("tied", fare_amount=21.0, payment_type="CASH"),
    trip("tied", fare_amount=21.0, payment_type="card"),
    trip("tied", fare_amount=99.0, vendor_id=None),
    trip("moved", vendor_id="only once"),
    trip("moved", BASE_PICKUP_TIME + timedelta(days=1), batch_date=DAY_2),
    trip("moved", batch_date=DAY_3, vendor_id="too old"),
    trip("restamped"),
    trip("restamped", batch_date=DAY_2, ingestion_date=DAY_2),
    trip("released", vendor_id="displaced"),
    trip("released", minutes=40, passenger_count=8),
    trip("repaired", fare_amount=None),
    *(trip("repaired", batch_date=DAY_1 + timedelta(days=delay)) for delay in (3, 4)),
    *(
        trip(f"chain {n}", BASE_PICKUP_TIME + n * timedelta(seconds=120), vendor_id="R")
        for n in range(4)
    ),
    trip(
        "chain apart",
        BASE_PICKUP_TIME + 4 * timedelta(seconds=120) + _ONE_MICROSECOND,
        vendor_id="R",
    ),
    trip("back to back", BASE_PICKUP_TIME + timedelta(minutes=30), vendor_id="R"),
]

TRIPS = [*_BOUNDARY_TRIPS, *_UNUSUAL_VALUE_TRIPS, *_VERSIONED_TRIPS]

_FILES = {
    "odd name=1 ü%.csv": [
        HEADER.upper(),
        line("plain"),
        line('"quoted"', pickup_zone='"Port, ""Old"" Town"', fare_amount='"7.5"'),
        line("signs", passenger_count="+2", trip_distance=".5", extra="1e0"),
        line("fraction", **{PICKUP_TIME_COL: "2025-03-03 08:00:00.25"}),
        line("float riders", passenger_count="2.0"),
        line("many riders", passenger_count="99999999999"),
        line("dollars", fare_amount="$14.20", tolls_amount="n/a"),
        line("padded", fare_amount=" 14.20"),
        line("february", **{DROPOFF_TIME_COL: "2025-02-30 08:00:00"}),
        line("short date", ingestion_date="2025-3-3"),
        line("surplus") + ",",
        "#not,a,comment",
        "," * 19,
        "",
        " \t",
        HEADER.upper(),
    ],
    "_reordered.csv": [",".join(reversed(TRIP_SCHEMA)), line("plain")],
    "headless.csv": [None, line("first"), line("second")],
    "blank header.csv": ["", line("after a blank")],
}

LINES = [
    *(
        {
            BATCH_COL: date(2025, 3, 17),
            "file_name": file_name,
            "line_no": line_no,
            "raw_line": raw_line,
        }
        for file_name, raw_lines in _FILES.items()
        for line_no, raw_line in enumerate(raw_lines, start=1)
        if raw_line is not None
    ),
    {
        BATCH_COL: date(2025, 4, 2),
        "file_name": "header only.csv",
        "line_no": 1,
        "raw_line": HEADER,
    },
]

_VALIDATION_COUNTS = {
    "valid_rows": 90,
    "invalid_rows": 10,
    "own rule": 3,
    "unset": None,
}
_REPORT_BODIES = [
    {"ingestion_date": "2025-03-01", "stats": {"validation": _VALIDATION_COUNTS}},
    {
        "ingestion_date": "2025-03-05",
        "steps": [{"name": "ingestion"}, {"duration_seconds": 1}],
    },
    {"ingestion_date": "2025-02-30", "stats": {"gold": {}}},
    {
        "ingestion_date": "2025-03-05",
        "steps": [],
        "stats": {"gold": None},
        "other": [1],
    },
    {"stats": {"ingestion": {"records_read": 99}, "validation": _VALIDATION_COUNTS}},
    *(
        None,
        "",
        "null",
        "[{}]",
        "{} {}",
        "{},{}",
        '{"ingestion_date": "2025-03-01"',
        " {} ",
    ),
]
REPORTS = [make_report_row(9001, i, body) for i, body in enumerate(_REPORT_BODIES)]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> str:
    """Copy the tables from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    resent_trips = [
        trip("copied"),
        trip("tied", tip_amount=None),
        trip("new", vendor_id="a/b=c%2F"),
    ]
    rows_by_table: dict[str, list[Record]] = {
        "trips_raw": TRIPS,
        "trips_resent": resent_trips,
        "bronze_lines": LINES,
        "run_reports": REPORTS,
    }
    for name, rows in rows_by_table.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        combined_table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(rows, source_table.schema)]
        )
        pq.write_table(combined_table, target_dir / f"{name}.parquet")
    for name in ("rule_profiles", "known_codes"):
        shutil.copyfile(source_dir / f"{name}.parquet", target_dir / f"{name}.parquet")
    return str(target_dir)
