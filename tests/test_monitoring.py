"""Tests for run report monitoring. The reports are synthetic, and some are deliberately malformed."""

import json
from pathlib import Path

from tests.samples import DAY_1, make_report_row, table, values
from tripforge.monitoring import health
from tripforge.monitoring.reports import (
    summarize_latest_runs,
    parse_reports,
    build_run_history,
)
from tripforge.sources.tables import TABLE_SCHEMAS


def files(spark, *bodies):
    rows = [make_report_row(1, i, body) for i, body in enumerate(bodies)]
    return table(spark, rows, TABLE_SCHEMAS["run_reports"])


def make_validation_report(day, valid_count, invalid_count):
    counts = {"valid_rows": valid_count, "invalid_rows": invalid_count}
    return {"ingestion_date": f"2025-03-{day:02}", "stats": {"validation": counts}}


def test_parses_only_complete_json_objects(spark):
    invalid_bodies = [
        None,
        "",
        "null",
        "7",
        "[]",
        "[{}]",
        '{"steps": [',
        "{} x",
        "{}{}",
        "{},null",
    ]
    history_df = build_run_history(
        parse_reports(files(spark, "\n{}\n", *invalid_bodies))
    )
    assert values(history_df, "step_names", "gold_rows", "outcome") == [
        ([], None, "failed")
    ]


def test_parses_corrupted_report_iff_it_is_valid_json_object(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except json.JSONDecodeError:
            return False

    report = make_validation_report(1, 90, 10) | {
        "steps": [{"name": "gold", "duration_seconds": 1.5}]
    }
    report["stats"] |= {
        "gold": {"table": {"path": "a/b", "rows": 3}},
        "unknown": [{"x": None}],
    }
    payload = json.dumps(report, indent=1)
    offsets = range(len(payload))
    bodies = [payload[:i] for i in offsets]
    bodies += [
        payload[:i] + char + payload[i + 1 :]
        for i in offsets
        for char in ("", *'x",:{}[]')
    ]
    valid_indices = [i for i, text in enumerate(bodies) if is_json_object(text)]
    expected = [make_report_row(1, i, "")["file_name"] for i in valid_indices]
    assert values(parse_reports(files(spark, *bodies)), "file_name") == expected


def test_field_type_mismatch_does_not_affect_other_fields(spark):
    counts = {"valid_rows": 5, "invalid_rows": "many"}
    body = {
        "steps": "none",
        "end_time": 2.5,
        "stats": {"validation": counts, "silver": []},
    }
    history_df = build_run_history(parse_reports(files(spark, body)))
    assert values(history_df, "end_time", "valid_rows", "invalid_rows", "outcome") == [
        (2.5, 5, None, "validate_only")
    ]


def test_counter_overflow_does_not_fail_jobs(spark):
    overflow_report = make_validation_report(1, 2**63 - 1, 1)
    overflow_report["stats"]["gold"] = {
        "a": {"rows": 2**63 - 1},
        "b": {"rows": 1},
        "c": {"rows": 1},
    }
    reports_df = parse_reports(
        files(spark, overflow_report, make_validation_report(2, 9, 1))
    )
    assert values(build_run_history(reports_df), "gold_rows") == [None, None]
    assert values(health.detect_quality_alerts(reports_df), "checked_rows") == [10]
    assert health.find_consistency_violations(reports_df).isEmpty()


def test_malformed_report_counts_toward_latest_runs_limit(spark):
    runs_df = summarize_latest_runs(
        files(
            spark, make_validation_report(1, 1, 0), make_validation_report(2, 2, 0), "{"
        ),
        limit=2,
    )
    assert values(runs_df, "valid_rows", "report_count") == [(2, 1)]


def test_alerts_require_baseline_history_and_large_deviation(spark):
    days = [(1, 90, 10), (2, 90, 10), (3, 10, 10), (4, 80, 20), (5, 10, 30), (6, 20, 1)]
    alerts_df = health.detect_quality_alerts(
        parse_reports(files(spark, *(make_validation_report(*day) for day in days)))
    )
    triggered_df = alerts_df.filter("quality_alert OR volume_alert")
    assert values(triggered_df, "ingestion_date", "quality_alert", "volume_alert") == [
        ("2025-03-05", True, False),
        ("2025-03-06", False, True),
    ]


def test_parses_reports_written_by_run_log(lake):
    assert summarize_latest_runs(lake.run_log.files()).isEmpty()
    with lake.run_log.record("validate", [DAY_1]) as run, run.step("validation"):
        run.note("validation", {DAY_1: {"valid_rows": 3, "invalid_rows": 1}})
    Path(lake.run_log.root, "run_metrics_cut_off.json").write_text('{"stats": ')
    Path(lake.run_log.root, "notes.txt").write_text("{}")

    history_df = build_run_history(parse_reports(lake.run_log.files()))
    assert values(
        history_df, "ingestion_date", "step_names", "valid_rows", "outcome"
    ) == [(str(DAY_1), ["validation"], 3, "validate_only")]


def test_rejects_reports_with_trailing_content(spark):
    bodies = [
        "{}]",
        "{},1]",
        "{},{}] x",
        '{"stats": {"gold": {"t": {"rows": 3}}}}] junk',
        "{}",
    ]
    actual = values(parse_reports(files(spark, *bodies)), "file_name")
    assert actual == [make_report_row(1, 4, "")["file_name"]]
