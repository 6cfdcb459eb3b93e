"""Test revenue, route, demand and history reports on small inputs with hand-computed results."""

from tests.samples import (
    DAY_1,
    DAY_2,
    DAY_3,
    BASE_PICKUP_TIME,
    day,
    in_order,
    later,
    trip,
)
from tripforge.analytics import queries
from tripforge.history import queries as history


def route(trip_id, origin, destination, **overrides):
    return trip(trip_id, pickup_zone=origin, dropoff_zone=destination, **overrides)


def test_revenue_cube_distinguishes_null_vendor_from_subtotal_and_starts_weeks_on_monday(
    answer,
):
    rows = answer(
        queries.revenue_cube,
        [
            trip("monday", fare_amount=10.0025),
            trip(
                "sunday",
                later(days=6),
                vendor_id=None,
                fare_amount=10.0025,
                tip_amount=None,
            ),
            trip("next week", later(days=7), payment_type="Card", extra=None),
        ],
    )
    assert [row for row in rows if row[0] in (3, 4, 7)] == in_order(
        (3, DAY_1, None, None, 2, 20.01, 4.0, 27.01),
        (3, day(8), None, None, 1, 20.0, 4.0, 24.5),
        (4, None, "CMT", "CARD", 2, 30.0, 8.0, 40.0),
        (4, None, None, "CARD", 1, 10.0, 0.0, 11.5),
        (7, None, None, None, 3, 40.01, 8.0, 51.51),
    )
    assert [sum(row[4] for row in rows if row[0] == level) for level in range(8)] == [
        3
    ] * 8


def test_revenue_trend_uses_calendar_days_and_avoids_division_by_zero(answer):
    fares = {0: 10.0, 6: 5.0, 7: 0.0, 14: 8.0}
    trips = [trip(str(n), later(days=n), fare_amount=fare) for n, fare in fares.items()]
    trips.append(trip("other", vendor_id=None, fare_amount=30.0))
    assert answer(queries.vendor_revenue_trend, trips) == in_order(
        ("CMT", DAY_1, 10.0, 10.0, 10.0, None, 0.25),
        ("CMT", day(7), 5.0, 15.0, 15.0, None, 1.0),
        ("CMT", day(8), 0.0, 5.0, 15.0, 0.0, None),
        ("CMT", day(15), 8.0, 8.0, 23.0, None, 1.0),
        (None, DAY_1, 30.0, 30.0, 30.0, None, 0.75),
    )


def test_payment_mix_ignores_case_but_not_whitespace_and_skips_null_tips(answer):
    payment_types = ["CARD", "card ", None, "Cash", "no_charge", "dispute"]
    trips = [
        trip(str(i), payment_type=payment) for i, payment in enumerate(payment_types)
    ]
    trips += [
        trip("untipped", tip_amount=None),
        trip("free", pickup_zone=None, fare_amount=0.0),
    ]
    assert answer(queries.zone_payment_mix, trips) == in_order(
        ("Midtown", 2, 1, 1, 1, 2, 0.2), (None, 1, 0, 0, 0, 0, None)
    )


def test_flow_matrix_includes_self_loops_and_one_way_routes(answer):
    trips = [
        route("1", "A", "B"),
        route("2", "A", "B", minutes=10, trip_distance=2.0),
        route("3", "B", "A"),
        route("4", "A", "A"),
        route("5", "A", "C"),
        route("6", "A", None),
    ]
    assert answer(queries.zone_flow_matrix, trips) == in_order(
        ("A", "B", 2, 3.5, 20.0, 40.0, 0.5, 1),
        ("B", "A", 1, 5.0, 30.0, 20.0, 1.0, 2),
        ("A", "A", 1, 5.0, 30.0, 20.0, 0.25, 1),
        ("A", "C", 1, 5.0, 30.0, 20.0, 0.25, 0),
    )


def test_top_routes_break_ties_by_trip_count_then_byte_order(answer):
    trips = [route(zone, zone, "end") for zone in "éabcdefghiZ"]
    trips += [route(trip_id, "x", "end", fare_amount=10.0) for trip_id in "12"]
    trips.append(route("no zone", None, "end", fare_amount=99.0))
    zone_by_rank = {row[1]: row[2] for row in answer(queries.top_routes_per_day, trips)}
    assert zone_by_rank == dict(enumerate("xZabcdefgh", 1))


def test_speed_percentiles_interpolate_and_skip_subsecond_trips(answer):
    speeds = [10.0, 10.0, 20.0, 40.0]
    trips = [
        trip(str(n), minutes=60, trip_distance=speed) for n, speed in enumerate(speeds)
    ]
    trips += [
        trip("late", later(hours=1), 60, trip_distance=30.0),
        trip("blink", minutes=0.01),
    ]
    trips.append(trip("nowhere", pickup_zone=None))
    assert answer(queries.zone_speed_profile, trips) == in_order(
        ("Midtown", 8, 4, 10.0, 15.0, 34.0, 0.75),
        ("Midtown", 9, 1, 30.0, 30.0, 30.0, 1.5),
        (None, 8, 1, 10.0, 10.0, 10.0, 1.0),
    )


def test_demand_grid_covers_every_hour_and_excludes_events_outside_grid(answer):
    trips = [route("1", "A", "B", minutes=60), route("2", "A", "never a pickup")]
    trips.append(trip("3", later(hours=-9), 60, pickup_zone="B", dropoff_zone="A"))
    rows = answer(queries.hourly_demand_grid, trips)
    assert {row[:2] for row in rows} == {
        (z, later(hours=h)) for z in "AB" for h in range(-8, 16)
    }
    assert [row for row in rows if row[2:] != (0, 0, 0)] == in_order(
        ("A", BASE_PICKUP_TIME, 2, 0, -2),
        ("A", later(hours=-8), 0, 1, 1),
        ("B", later(hours=1), 0, 1, 1),
    )


def test_back_to_back_trips_are_not_concurrent(answer):
    trips = [
        trip("first"),
        trip("second", later(minutes=30), 150),
        trip("beside it", later(minutes=130), 10),
        trip("too long", minutes=481),
        trip("no vendor", minutes=60, vendor_id=None),
    ]
    assert answer(queries.peak_concurrent_trips, trips) == in_order(
        ("CMT", BASE_PICKUP_TIME, 2, 1, 60.0),
        ("CMT", later(hours=1), 1, 1, 60.0),
        ("CMT", later(hours=2), 2, 2, 70.0),
        (None, BASE_PICKUP_TIME, 1, 1, 60.0),
    )


def test_hotspot_cells_connect_diagonally_but_not_through_sparse_cells(answer):
    pickups_by_cell = {(-3, 6): 3, (-2, 5): 4, (-1, 5): 2, (0, 5): 3}
    trips = [
        trip(f"{x} {n}", pickup_longitude=(x + 0.5) / 256, pickup_latitude=y / 256)
        for (x, y), count in pickups_by_cell.items()
        for n in range(count)
    ]
    trips.append(trip("no position", pickup_longitude=0.0, pickup_latitude=5 / 256))
    assert answer(queries.pickup_hotspot_regions, trips) == in_order(
        (-3, 6, 3, -3, 6, 2, 7), (-2, 5, 4, -3, 6, 2, 7), (0, 5, 3, 0, 5, 1, 3)
    )


def test_version_history_ignores_unchanged_resend_but_records_revert(answer):
    tips = [None, None, 1.0, None]
    trips = [
        trip("a", batch_date=day(n), ingestion_date=day(n), tip_amount=tip)
        for n, tip in enumerate(tips, 1)
    ]
    unchanged_fields = ("CMT", later(minutes=30), 20.0)
    assert answer(history.trip_version_history, trips) == [
        ("a", 1, DAY_1, DAY_3, False, *unchanged_fields, None),
        ("a", 2, DAY_3, day(4), False, *unchanged_fields, 1.0),
        ("a", 3, day(4), None, True, *unchanged_fields, None),
    ]


def test_redelivery_diff_compares_raw_values_in_redelivered_batches_only(answer):
    unchanged = trip("same", tip_amount=None)
    original = [
        unchanged,
        trip("changed"),
        trip("gone"),
        trip("other batch", batch_date=DAY_2),
    ]
    changed = trip("changed", payment_type="CARD", vendor_id=None)
    resent = [
        unchanged,
        changed,
        trip("gone", fare_amount=-1.0),
        trip("new", fare_amount=7.0),
    ]
    assert answer(history.redelivery_diff, original, trips_resent=resent) == [
        (DAY_1, "changed", "changed", ["vendor_id", "payment_type"], 20.0, 20.0),
        (DAY_1, "gone", "removed", [], 20.0, None),
        (DAY_1, "new", "added", [], None, 7.0),
    ]


def test_revenue_is_restated_for_date_changes_but_not_resends_or_stale_versions(answer):
    trips = [
        trip("moves", fare_amount=10.005),
        trip("moves", fare_amount=10.005, batch_date=DAY_2),
        trip("moves", later(days=1), fare_amount=12.0, batch_date=DAY_3),
        trip("moves", fare_amount=99.0, batch_date=day(4)),
    ]
    assert answer(history.revenue_restatements, trips) == [
        (DAY_1, DAY_1, 1, 10.01, 1, 10.01),
        (DAY_1, DAY_3, 0, 0.0, -1, -10.01),
        (DAY_2, DAY_3, 1, 12.0, 1, 12.0),
    ]
