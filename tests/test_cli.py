"""Tests for CLI commands and settings files."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

import tripforge
from tests.samples import DAY_1, DAY_2, deliver, line, table, trip, values
from tripforge.cli import main
from tripforge.jobs.lake import Lake
from tripforge.plans.silver import silver_rows
from tripforge.plans.validation import ValidationLimits
from tripforge.schema import TRIP_SCHEMA
from tripforge.settings import Settings

EXAMPLE_SETTINGS_PATH = Path(tripforge.__file__).parent.parent / "settings.example.yaml"


@pytest.fixture
def command(lake, capsys):
    def run(*args):
        main(["--lake", lake.root, *args])
        return json.loads(capsys.readouterr().out)

    return run


def test_load_test_runs_end_to_end(spark, command, lake, tmp_path):
    source_lake = Lake(spark, str(tmp_path / "source"))
    trips = [trip(str(i), vendor_id="ABC"[i % 3]) for i in range(5000)]
    trips += [trip(str(i), batch_date=DAY_2) for i in range(100)]
    source_lake.silver.replace(silver_rows(table(spark, trips)), [DAY_1, DAY_2])

    def export_batch(batch):
        return command(
            "--lake", source_lake.root, "load-test", batch, "--test-lake", lake.root
        )

    assert export_batch("2025-03-03")["rows"] == 5102
    counts = command("validate", "2025-03-03")["validation"]
    assert counts["valid_rows"] + counts["invalid_rows"] == 5102
    assert counts["schema_corruption"] == 2
    assert command("backfill") == ["2025-03-03"]
    assert command("build-gold", "2025-03-03")["daily_vendor_revenue"]["rows"] == 3

    relaxed_settings_path = tmp_path / "looser.json"
    relaxed_settings_path.write_text(
        json.dumps({"limits": {"passenger_count_max": 12}})
    )
    released_counts = command("--settings", str(relaxed_settings_path), "replay")
    assert released_counts == {"2025-03-03": counts["passenger_count_range"]}

    export_batch("2025-03-04")
    stats = command("run", "2025-03-04")
    assert stats["ingestion"] == {"records_read": 103, "corrupt_records": 1}
    recent_runs = command("recent-runs", "--limit", "3")
    assert [(run["ingestion_date"], run["step_count"]) for run in recent_runs] == [
        ("2025-03-04", 4),
        ("2025-03-03", 2),
        ("2025-03-03", 4),
    ]


def test_streams_merges_audits_compacts_and_salvages_batch(command, lake, tmp_path):
    # The second line has a deliberately malformed fare that violates the schema.
    deliver(
        f"{lake.bronze.root}/batch_date={DAY_1}",
        [line("a"), line("b", fare_amount="$9")],
    )
    assert command("catch-up")["accepted_path"] == lake.live_ingest.accepted.root
    assert values(lake.live_ingest.accepted.read(), "trip_id") == ["a"]
    assert command("merge", str(DAY_1)) == {"refreshed_dates": [str(DAY_1)]}
    assert values(lake.running_revenue.table.read(), "total_fare") == [20.0]

    assert command("run", str(DAY_1))["published"]
    (audit_result,) = command("audit")
    assert (audit_result["batch_date"], audit_result["is_sound"]) == (str(DAY_1), True)
    assert (
        command("compact", "--output", str(tmp_path / "compact"))[0]["row_count"] == 1
    )
    assert (
        command("salvage", str(DAY_1), "--output", str(tmp_path / "mended"))["rows"]
        == 1
    )


def test_commands_use_and_preserve_configured_feed_schema(
    spark, command, lake, tmp_path
):
    column_swaps = {"fare_amount": "tip_amount", "tip_amount": "fare_amount"}
    schema = {
        "car": "string",
        **{column_swaps.get(name, name): dtype for name, dtype in TRIP_SCHEMA.items()},
    }
    settings_path = tmp_path / "feed.json"
    settings_path.write_text(
        json.dumps({"feed": [{"name": n, "type": t} for n, t in schema.items()]})
    )
    lake = Lake(spark, lake.root, Settings.from_file(str(settings_path)))
    # The second line has a deliberately malformed passenger count that violates the schema.
    lines = [f"van,{line('a')}", f"cab,{line('b', passenger_count='2.0')}"]
    deliver(f"{lake.bronze.root}/batch_date={DAY_1}", lines)
    for job_args in (["catch-up"], ["merge", str(DAY_1)], ["validate", str(DAY_1)]):
        command("--settings", str(settings_path), *job_args)
    command(
        "--settings",
        str(settings_path),
        "salvage",
        str(DAY_1),
        "--output",
        f"{tmp_path}/mended",
    )

    columns = ("car", "fare_amount", "tip_amount")
    assert values(lake.live_ingest.accepted.read(), *columns) == [("van", 4.0, 20.0)]
    assert values(lake.running_revenue.trips.silver(), *columns) == [("van", 4.0, 20.0)]
    assert values(spark.read.parquet(f"{tmp_path}/mended"), *columns) == [
        ("cab", 4.0, 20.0)
    ]


def test_query_fails_if_output_path_exists(command, small_data, tmp_path):
    args = (
        "query",
        "validation_report",
        "--data",
        small_data,
        "--output",
        f"{tmp_path}/out",
    )
    assert command(*args)["rows"] > 0
    with pytest.raises(AnalysisException, match="already exists"):
        command(*args)


def test_loads_example_settings():
    pytest.importorskip("yaml")
    settings = Settings.from_file(str(EXAMPLE_SETTINGS_PATH))
    assert settings.limits == ValidationLimits()
    assert [rule.name for rule in settings.rules][-2:] == [
        "schema_corruption",
        "modest_tip",
    ]


@pytest.mark.parametrize(
    ("given", "error"),
    [
        ({"limit": {}}, TypeError),
        ({"limits": {"max_fare": 1}}, TypeError),
        ({"feed": [{"name": "trip_id", "type": "string"}]}, ValueError),
        (
            {"extra_rules": [{"name": "schema_corruption", "predicate": "true"}]},
            ValueError,
        ),
        ({"gold_partitions": {"no_such_table": []}}, ValueError),
        ({"gold_partitions": {"pickup_hour_trends": ["vendor_id"]}}, ValueError),
    ],
)
def test_rejects_invalid_settings(given, error):
    with pytest.raises(error):
        Settings.from_mapping(given)
