"""Test reading and writing CSV batches. All malformed lines are synthetic."""

import csv
import gzip
import itertools
import re
from pathlib import Path

import pytest

from tests.awkward import TRIPS
from tests.samples import (
    DAY_1,
    DAY_2,
    HEADER,
    BASE_PICKUP_TIME,
    deliver,
    line,
    table,
    trip,
    values,
)
from tripforge.operators.csv_lines import RAW_LINE_COL, find_corrupt_lines, parse_lines
from tripforge.schema import (
    BATCH_COL,
    CORRUPT_RECORD_COL,
    PICKUP_TIME_COL,
    TRIP_SCHEMA,
    get_declared_schema,
)
from tripforge.sources.batch_table import MissingBatchError
from tripforge.sources.bronze import BronzeTable, ingestion_counts
from tripforge.sources.tables import TABLE_SCHEMAS, create_small_df


@pytest.fixture
def bronze(spark, tmp_path):
    return BronzeTable(spark, str(tmp_path))


def make_lines_df(spark, texts):
    return create_small_df(spark, {RAW_LINE_COL: "string"}, zip(texts))


@pytest.mark.parametrize(
    ("column", "texts"),
    [
        ("passenger_count", ["2.0", "2 ", "two", "0x2", "2147483648", "٢"]),
        (
            "tolls_amount",
            ["n/a", "$14.20", "1d", "0x1p3", "NaN", "Infinity", " 1", "1e", "."],
        ),
        (PICKUP_TIME_COL, ["2025-03-03", "2025-03-03T08:00:00"]),
        (PICKUP_TIME_COL, ["2025-02-30 08:00:00", "2025-03-03 24:00:00"]),
        ("ingestion_date", ["2025-3-3", "2025-13-01", "2025-03-03 00:00:00", "today"]),
    ],
)
def test_type_mismatch_yields_null_and_marks_line_corrupt(spark, column, texts):
    raw_lines = [line(**{column: text}) for text in texts]
    lines_df = make_lines_df(spark, raw_lines)
    parsed_df = parse_lines(lines_df, TRIP_SCHEMA)
    assert values(parsed_df, CORRUPT_RECORD_COL) == sorted(raw_lines, key=repr)
    assert set(values(parsed_df, "trip_id", column, "fare_amount")) == {
        ("a", None, 20.0)
    }
    corrupt_df = find_corrupt_lines(lines_df, TRIP_SCHEMA)
    assert values(corrupt_df, "reason", "first_bad_column") == [
        ("bad_value", column)
    ] * len(texts)


def test_double_parser_accepts_exactly_the_decimal_literals(spark):
    tokens = (
        "",
        "0",
        "7",
        ".",
        "-",
        "+",
        "e",
        "E",
        "x",
        "X",
        "p",
        "d",
        "f",
        " ",
        "\t",
        "/",
        "inf",
    )
    texts = {"".join(parts) for parts in itertools.product(tokens, repeat=4)} | {
        "0x1p3",
        "0X1P3",
    }
    lines_df = make_lines_df(spark, texts).selectExpr(
        RAW_LINE_COL, f"{RAW_LINE_COL} AS text"
    )
    parsed_df = parse_lines(lines_df, {"number": "double"}).filter("number IS NOT NULL")
    decimal_pattern = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
    expected = {text: float(text) for text in texts if decimal_pattern.fullmatch(text)}
    assert dict(values(parsed_df, "text", "number")) == expected


def test_commas_split_only_outside_quotes(spark):
    texts = [
        '"a,b",1',
        '"say ""hi""","2"',
        'plain"quote,3',
        '"",',
        "short",
        "long,4,",
        '"open,5',
    ]
    parsed_df = parse_lines(
        make_lines_df(spark, texts), {"name": "string", "size": "integer"}
    )
    flagged_df = parsed_df.selectExpr("*", f"isnull({CORRUPT_RECORD_COL}) AS ok")
    assert set(values(flagged_df, "name", "size", "ok")) == {
        ("a,b", 1, True),
        ('say "hi"', 2, True),
        ('plain"quote', 3, True),
        (None, None, True),
        ("short", None, False),
        ("long", 4, False),
        ("open,5", None, False),
    }


def test_quote_and_comma_handling_matches_csv_module(spark):
    texts = ["".join(chars) for chars in itertools.product('a,"\\', repeat=6)]
    schema = {f"field_{i}": "string" for i in range(7)}
    parsed_df = parse_lines(
        make_lines_df(spark, texts).selectExpr(RAW_LINE_COL, f"{RAW_LINE_COL} AS text"),
        schema,
    )
    for text, *fields in values(parsed_df.fillna(""), "text", *schema):
        (expected,) = csv.reader([text])
        assert fields == expected + [""] * (len(schema) - len(expected)), text


def test_corrupt_record_detection_is_unaffected_by_column_pruning(bronze):
    deliver(
        f"{bronze.root}/{BATCH_COL}={DAY_1}",
        [line(), line(extra="n/a"), line() + ",", "", " "],
    )
    assert tuple(bronze.read().agg(*ingestion_counts()).first()) == (3, 2)
    assert (
        bronze.read()
        .filter(f"{CORRUPT_RECORD_COL} IS NOT NULL")
        .select("trip_id")
        .count()
        == 2
    )


def test_batch_date_comes_from_partition_path_and_other_batches_are_pruned(bronze):
    deliver(f"{bronze.root}/{BATCH_COL}={DAY_1}", [line("first")])
    deliver(
        f"{bronze.root}/{BATCH_COL}={DAY_2}/from north",
        [line("second")],
        "a+b 5% ü.csv",
    )
    actual = values(
        bronze.read([DAY_2]), BATCH_COL, "trip_id", "ingestion_date", "file_name"
    )
    assert actual == [(DAY_2, "second", DAY_1, "a+b 5% ü.csv")]
    assert bronze.batches() == [DAY_1, DAY_2]


def test_ignores_invalid_partition_directories(bronze, caplog):
    for partition_value in (DAY_1, f"{DAY_1}.bak", "20250310", "2025-02-30"):
        deliver(f"{bronze.root}/{BATCH_COL}={partition_value}", [line()])
    assert bronze.batches() == values(bronze.read(), BATCH_COL) == [DAY_1]
    assert f"{DAY_1}.bak" in caplog.text


def test_reads_gzip_files_with_crlf_line_endings(bronze):
    batch_dir = Path(bronze.root, f"{BATCH_COL}={DAY_1}")
    batch_dir.mkdir()
    (batch_dir / "feed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\r\n{line()}\r\n".encode())
    )
    assert values(bronze.read(), "trip_id", CORRUPT_RECORD_COL) == [("a", None)]


def test_missing_batch_raises_error_with_batch_date(bronze):
    with pytest.raises(MissingBatchError, match=str(DAY_1)):
        bronze.read([DAY_1])


@pytest.mark.usefixtures("distant_time_zone")
def test_rows_round_trip_regardless_of_session_time_zone(spark, bronze):
    trips_df = table(spark, TRIPS).filter(
        f"{CORRUPT_RECORD_COL} IS NULL AND {BATCH_COL} = '{DAY_1}'"
    )
    write_results = bronze.write(trips_df, [DAY_1])
    assert write_results[DAY_1].rows == trips_df.count()
    assert values(bronze.read(), *TRIP_SCHEMA, CORRUPT_RECORD_COL) == values(
        trips_df.replace("", None), *TRIP_SCHEMA, CORRUPT_RECORD_COL
    )
    for path in Path(write_results[DAY_1].path).glob("*.csv"):
        header, *lines = path.read_text("utf-8").splitlines()
        assert header == HEADER
        assert any(BASE_PICKUP_TIME.strftime("%F %T") in text for text in lines)


def test_write_overwrites_only_target_batches(spark, bronze):
    bronze.write(
        table(spark, [trip("old"), trip("kept", batch_date=DAY_2)]), [DAY_1, DAY_2]
    )
    bronze.write(table(spark, [trip("new")]), [DAY_1])
    assert values(bronze.read(), "trip_id") == ["kept", "new"]


def test_write_rejects_embedded_newlines(spark, bronze):
    with pytest.raises(Exception, match="line break"):
        bronze.write(table(spark, [trip("a", pickup_zone="two\nlines")]), [DAY_1])


def test_landing_splits_large_file_into_parts_without_losing_lines(spark, bronze):
    ids = [f"trip {i:02}" for i in range(25)]
    line_rows = [
        (DAY_1, "a b.csv", line_no, text)
        for line_no, text in enumerate([HEADER, *map(line, ids)], 1)
    ]
    bronze.land(
        create_small_df(spark, TABLE_SCHEMAS["bronze_lines"], line_rows),
        lines_per_piece=10,
    )
    assert len(list(Path(bronze.root).rglob("part-*.csv"))) == 3
    assert values(bronze.read(), "trip_id", "file_name") == [
        (trip_id, "a b.csv") for trip_id in ids
    ]
    bronze.land(
        create_small_df(spark, TABLE_SCHEMAS["bronze_lines"], line_rows[:4]),
        lines_per_piece=10,
    )
    assert values(bronze.read(), "trip_id") == ids[:3]


def test_landing_preserves_long_file_names(spark, bronze):
    line_rows = [(DAY_1, "я" * 100 + suffix, 2, line(suffix)) for suffix in "ab"]
    bronze.land(create_small_df(spark, TABLE_SCHEMAS["bronze_lines"], line_rows))
    expected = [("я" * 100 + suffix, suffix, None) for suffix in "ab"]
    assert values(bronze.read(), "file_name", "trip_id", CORRUPT_RECORD_COL) == expected


def test_control_character_lines_are_corrupt_not_blank(spark, bronze):
    # Simulate the bytes left behind by torn writes.
    texts = ["\0\0\0", " \x1a", " \t\f", ""]
    deliver(f"{bronze.root}/{BATCH_COL}={DAY_1}", texts)
    line_rows = [
        (DAY_2, "a.csv", line_no, text)
        for line_no, text in enumerate(["\0", *texts], 1)
    ]
    bronze.land(create_small_df(spark, TABLE_SCHEMAS["bronze_lines"], line_rows))
    expected = [(day, text) for day in (DAY_1, DAY_2) for text in (" \x1a", "\0\0\0")]
    assert values(bronze.read(), BATCH_COL, CORRUPT_RECORD_COL) == expected


def test_resolves_declared_schema_by_name():
    declarations = {
        "fleet": [{"name": "car", "type": "String"}],
        "prices": [{"name": "fare", "type": "decimal"}],
    }
    assert get_declared_schema("fleet", declarations) == {"car": "string"}
    with pytest.raises(KeyError):
        get_declared_schema("drivers", declarations)
    with pytest.raises(ValueError, match="decimal"):
        get_declared_schema("prices", declarations)
