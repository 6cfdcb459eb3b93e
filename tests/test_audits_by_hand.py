"""Test trip, file and run report audits on small synthetic inputs with hand-computed results."""

import math

from tests.samples import (
    DAY_1,
    DAY_2,
    DAY_3,
    HEADER,
    BASE_PICKUP_TIME,
    day,
    in_order,
    later,
    line,
    make_report_row,
    trip,
)
from tripforge.monitoring import queries as monitoring
from tripforge.plans import queries as plans
from tripforge.quality import queries
from tripforge.schema import CORRUPT_RECORD_COL, TRIP_SCHEMA
from tripforge.sources.tables import TABLE_SCHEMAS

FARE = "fare_non_negative"
DISTANCE = "positive_distance"
RIDERS = "passenger_count_range"


def refund(trip_id, **overrides):
    return trip(trip_id, fare_amount=-1.0, **overrides)


def make_table_rows(name, *rows):
    return {name: [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows]}


def reports(*runs):
    """Build ``run_reports`` rows from (site ID, batch date, extra fields) tuples, oldest first."""
    rows = [
        make_report_row(
            site_id, run_number, {"ingestion_date": batch and str(batch), **fields}
        )
        for run_number, (site_id, batch, fields) in enumerate(runs)
    ]
    return {"run_reports": rows}


def test_step_duration_stats_interpolate_and_break_ties_by_lowest_site_id(answer):
    def make_steps(*durations):
        return {
            "steps": [
                {"name": "gold", "duration_seconds": value} for value in durations
            ]
        }

    runs = reports(
        (7, "d", make_steps(5, 1, None)),
        (3, "d", make_steps(5, 2)),
        (9, None, make_steps(1, 3)),
    )
    assert answer(monitoring.step_duration_stats, **runs) == in_order(
        ("d", "gold", 4, 13.0, 3.5, 5.0, 5.0, 3),
        (None, "gold", 2, 4.0, 2.0, 2.9, 3.0, 9),
    )


def test_validate_only_run_does_not_mask_failure_and_days_without_runs_are_missing(
    answer,
):
    complete = {"stats": {"gold": {}}}
    validate_only = {"stats": {"validation": {}}}
    failed = {"steps": [{"name": "ingestion"}, {"name": "validation"}]}
    runs = [(1, DAY_1, run) for run in (complete, failed, validate_only)]
    runs += [
        (1, DAY_3, validate_only),
        (1, "2025-02-30", complete),
        (2, DAY_1, {}),
        (2, DAY_1, complete),
    ]
    assert answer(monitoring.batch_run_health, **reports(*runs)) == [
        (1, DAY_1, 3, 1, "failed", "validation"),
        (1, DAY_2, 0, 0, "missing", None),
        (1, DAY_3, 1, 0, "validate_only", None),
        (2, DAY_1, 2, 1, "complete", None),
    ]


def test_consistency_check_is_skipped_when_metric_is_missing(answer):
    def make_run(records_read, silver_rows, **validation):
        ingestion = {"records_read": records_read, "corrupt_records": 1}
        stats = {
            "ingestion": ingestion,
            "validation": validation,
            "silver": {"rows": silver_rows},
        }
        return 1, None, {"stats": stats}

    consistent_run = make_run(10, 8, valid_rows=8, invalid_rows=2, schema_corruption=1)
    inconsistent_run = make_run(
        11, 9, valid_rows=8, invalid_rows=2, schema_corruption=0
    )
    runs = reports(consistent_run, inconsistent_run, make_run(99, None, valid_rows=8))
    assert [row[2:] for row in answer(monitoring.run_report_consistency, **runs)] == [
        ("corrupt_agrees", None, 1, 0),
        ("rows_conserved", None, 11, 10),
        ("silver_within_valid", None, 9, 8),
    ]


def test_rule_failure_history_uses_latest_usable_run_per_site(answer):
    def make_run(site_id, valid_rows, invalid_rows, **rule_failures):
        counts = {
            "valid_rows": valid_rows,
            "invalid_rows": invalid_rows,
            **rule_failures,
        }
        return site_id, "d", {"stats": {"validation": counts}}

    runs = [
        make_run(1, 1, 9, a=9),
        make_run(1, 8, 2, a=2, b=None),
        make_run(1, 5, None, a=7),
    ]
    runs += [make_run(2, 10, 0, a=0), make_run(3, 0, 0, c=0)]
    assert answer(monitoring.rule_failure_history, **reports(*runs)) == [
        ("d", "a", 2, 20, 0.1, 1),
        ("d", "c", 0, 0, None, 0),
    ]


def test_run_details_flatten_nested_numeric_and_string_values(answer):
    nested = {"a b": {"c": {"d": {"rows": -2.5, "text": "7", "json": '{"x": 1}'}}}}
    stats = {
        "zero": 0,
        "empty": "",
        "none": None,
        "flag": True,
        "list": [1],
        "bare": {},
        **nested,
    }
    runs = reports(
        (1, "d", {"stats": stats, "steps": [{}, {}]}), (2, None, {"stats": 5})
    )
    runs["run_reports"] += [
        make_report_row(3, 0, {}),
        *(make_report_row(3, n, "{") for n in range(1, 6)),
    ]
    rows = answer(monitoring.recent_run_details, **runs)
    assert all(
        path == f"{site_id}/{file_name}" for site_id, file_name, path, *_ in rows
    )
    assert [row[3:] for row in rows] == [
        ("d", 2, "a b.c.d.json", None, '{"x": 1}'),
        ("d", 2, "a b.c.d.rows", -2.5, None),
        ("d", 2, "a b.c.d.text", None, "7"),
        ("d", 2, "empty", None, ""),
        ("d", 2, "zero", 0.0, None),
        (None, 0, "", None, None),
    ]


def test_rule_profile_thresholds_are_inclusive(answer):
    trips = [trip(str(count), passenger_count=count) for count in (None, 1, 2, 7, 8)]
    trips += [
        trip("short", passenger_count=2, trip_distance=4.99),
        trip(None, passenger_count=2),
    ]
    profiles = make_table_rows("rule_profiles", ("vans", 2, 7, 5.0, 20.0))
    assert answer(queries.rule_profile_impact, trips, **profiles) == [
        ("vans", DAY_1, 3, 4, 2, 1)
    ]


def test_every_row_and_fare_is_quarantined_superseded_or_published(answer):
    trips = [
        trip("a"),
        trip("a"),
        trip("a", minutes=40, fare_amount=1.005),
        refund("a"),
    ]
    trips += [trip("b", fare_amount=None, batch_date=DAY_2)]
    trips += [trip("c", fare_amount=fare, batch_date=DAY_3) for fare in (2e18, 5.25)]
    assert answer(queries.layer_reconciliation, trips) == [
        (DAY_1, 4, 1, 2, 1, 40.01, -1.0, 40.0, 1.01),
        (DAY_2, 1, 1, 0, 0, 0.0, 0.0, 0.0, 0.0),
        (DAY_3, 2, 0, 1, 1, 2e18, 0.0, 5.25, 2e18),
    ]


def test_scorecard_ranks_equal_rates_equally_and_breaks_rule_ties_by_rule_order(answer):
    trips = [
        trip("1", vendor_id=None),
        trip("2", vendor_id="cmt"),
        trip("3"),
        trip("3"),
    ]
    trips += [trip("4", passenger_count=0), trip("5", trip_distance=0.0)]
    assert answer(queries.vendor_quality_scorecard, trips) == in_order(
        (DAY_1, "CMT", 4, 2, 0.5, DISTANCE, 1, 3),
        (DAY_1, "cmt", 1, 0, 0.0, None, 0, 1),
        (DAY_1, None, 1, 0, 0.0, None, 0, 1),
    )


def test_row_failing_three_rules_yields_three_pairs_and_three_violations(answer):
    trips = [
        refund("a", trip_distance=0.0, passenger_count=7),
        refund("b"),
        refund("b"),
        trip("c"),
    ]
    assert answer(queries.rule_cooccurrence, trips) == in_order(
        (FARE, DISTANCE, 3, 1, 1, 1 / 3),
        (FARE, RIDERS, 3, 1, 1, 1 / 3),
        (DISTANCE, RIDERS, 1, 1, 1, 1.0),
    )
    violations = [(row[1], row[-1]) for row in answer(plans.rule_violations, trips)]
    assert violations == [
        ("a", FARE),
        ("a", RIDERS),
        ("a", DISTANCE),
        ("b", FARE),
        ("b", FARE),
    ]


def test_classifies_quarantined_trips_by_resolution_status(answer):
    trips = [refund(trip_id, batch_date=DAY_2) for trip_id in (*"aabcd", None)]
    trips += [trip(trip_id, batch_date=day(n)) for n, trip_id in enumerate("bcd", 1)]
    trips.append(trip(None, batch_date=day(9)))
    assert answer(queries.quarantine_resolution, trips) == [
        ("a", 2, DAY_2, None, "open", 7),
        ("b", 1, DAY_2, DAY_1, "accepted_before", 0),
        ("c", 1, DAY_2, DAY_2, "same_batch", 0),
        ("d", 1, DAY_2, DAY_3, "repaired", 1),
    ]


def test_column_profile_counts_code_points_and_aggregates_only_finite_numbers(answer):
    zones = ["😀😀", "a", "A", None]
    fares = [1.0, 4.0, math.inf, None]
    trips = [
        trip("a", pickup_zone=z, fare_amount=f, extra=None)
        for z, f in zip(zones, fares)
    ]
    profile = {row[1]: row[2:] for row in answer(queries.column_profile, trips)}
    assert profile.keys() == TRIP_SCHEMA.keys()
    assert profile["pickup_zone"] == (4, 1, 3, None, None, None, 2)
    assert profile["fare_amount"] == (4, 1, 3, 1.0, 4.0, 2.5, None)
    assert profile["extra"] == (4, 4, 0, None, None, None, None)
    assert profile["ingestion_date"] == (4, 0, 1, None, None, None, None)


def test_unknown_codes_suggest_smallest_normalized_match(answer):
    null_fields = {"pickup_zone": None, "dropoff_zone": None, "trip_type": None}
    trips = [
        trip("a", vendor_id=" cmt", batch_date=batch, **null_fields)
        for batch in (DAY_1, DAY_3)
    ]
    trips += [
        trip("b", payment_type="gold", **null_fields),
        trip("c", **{CORRUPT_RECORD_COL: "made up"}),
    ]
    vendor_codes = [("vendor_id", code) for code in ("Cmt", "CMT", "CMT")]
    known_codes = make_table_rows(
        "known_codes", *vendor_codes, ("payment_type", "Card")
    )
    assert answer(queries.unknown_codes, trips, **known_codes) == [
        ("payment_type", "gold", 1, DAY_1, DAY_1, None),
        ("vendor_id", " cmt", 2, DAY_1, DAY_3, "CMT"),
    ]


def test_drift_uses_seven_day_lookback_and_clamps_to_last_bin(answer):
    trips = [
        trip("a", fare_amount=3.99, trip_distance=15.0),
        trip("b", fare_amount=4.0, trip_distance=900.0, batch_date=day(8)),
        trip("c", batch_date=day(16)),
    ]
    assert answer(queries.batch_drift, trips) == in_order(
        (day(8), "fare_amount", 1, 1, 2 / 17 * math.log(2)),
        (day(8), "trip_distance", 1, 1, 0.0),
    )


def test_flags_only_trips_exceeding_plausibility_thresholds(answer):
    trips = [
        trip(
            "on the limits",
            later(hours=15.99),
            480,
            trip_distance=800.0,
            tip_amount=0.0,
        ),
        trip(
            "all",
            later(hours=16),
            481,
            trip_distance=900.0,
            pickup_latitude=0,
            tip_amount=-1,
        ),
        trip(
            "short cut",
            dropoff_longitude=-73.98,
            dropoff_latitude=41.75,
            tip_amount=None,
        ),
    ]
    flags = ["too_long", "too_fast", "future_pickup", "no_position", "negative_tip"]
    assert answer(queries.implausible_trips, trips) == in_order(
        ("all", DAY_1, 28_860, None, flags),
        ("short cut", DAY_1, 1800, math.radians(3958.8), ["shorter_than_straight"]),
    )


def test_fare_outliers_exclude_boundary_values_and_small_groups(answer):
    rates = [6, 7, 10, 10, 10, 11, 11, 11, 11, 11, 14, 15, 10]
    trips = [
        trip(str(n), fare_amount=5.0 * rate, vendor_id=None)
        for n, rate in enumerate(rates)
    ]
    trips += [trip(f"few {n}", fare_amount=20.0 if n else 999.0) for n in range(9)]
    assert answer(queries.fare_outliers, trips) == [
        ("0", None, 5, 6.0, 10.0, 11.0, "low"),
        ("11", None, 5, 15.0, 10.0, 11.0, "high"),
    ]


def test_lateness_uses_first_valid_arrival(answer):
    trips = [
        trip("a"),
        trip("a", batch_date=DAY_3),
        trip("b"),
        trip("early", later(days=1)),
    ]
    trips += [refund("c"), trip("c", batch_date=DAY_3), trip("d", vendor_id=None)]
    assert answer(queries.late_arrival_profile, trips) == in_order(
        ("CMT", -1, 1, 0.25, 0.25),
        ("CMT", 0, 2, 0.5, 0.75),
        ("CMT", 2, 1, 0.25, 1.0),
        (None, 0, 1, 1.0, 1.0),
    )


def test_feed_gap_requires_two_full_hours_between_valid_trips_in_period(answer):
    trips = [
        trip("a", later(minutes=minutes))
        for minutes in (-900, 0, 0, 120, 239.999, 2000)
    ]
    trips += [
        refund("b", start=later(hours=1)),
        trip("c", later(hours=1), vendor_id=None),
    ]
    assert answer(queries.vendor_feed_gaps, trips) == [
        ("CMT", BASE_PICKUP_TIME, later(hours=2), 120.0)
    ]


def test_file_audit_classifies_headers_and_counts_each_line_once(answer):
    headers = {
        "ok": HEADER,
        "case_only": HEADER.upper(),
        "reordered": ",".join(reversed(TRIP_SCHEMA)).upper(),
        "different": HEADER.replace(",", ", "),
    }
    lines = [(DAY_1, status, 1, header) for status, header in headers.items()]
    lines += [
        (DAY_1, "ok", line_no, text)
        for line_no, text in enumerate([line(), HEADER, " ", "\0"], 2)
    ]
    lines.append((DAY_1, "headless", 2, line()))
    audit = answer(queries.bronze_file_audit, **make_table_rows("bronze_lines", *lines))
    assert [row[1:] for row in audit] == [
        ("case_only", "case_only", 0, 0, 0, 0),
        ("different", "different", 0, 0, 0, 0),
        ("headless", "different", 0, 1, 0, 0),
        ("ok", "ok", 1, 3, 2, 1),
        ("reordered", "reordered", 0, 0, 0, 0),
    ]
