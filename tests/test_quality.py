"""Tests for audits that SQL cannot express or whose algorithm differs greatly from their definition."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests import brute_force
from tests.samples import DAY_1, DAY_2, BASE_PICKUP_TIME, records, table, trip, values
from tripforge.operators.rules import ERRORS_COL, REASON_COL, check
from tripforge.plans.validation import invalid_rows, valid_rows
from tripforge.quality import queries
from tripforge.quality.duplicates import find_double_billed_trips
from tripforge.quality.rejections import sample_rejected_rows
from tripforge.quality.suggestions import suggest_rules
from tripforge.schema import DROPOFF_TIME_COL, PICKUP_TIME_COL
from tripforge.sources.tables import TABLE_SCHEMAS, read_table, create_small_df


@pytest.mark.parametrize("tolerance_seconds", [1, 120])
def test_double_billing_matches_pairwise_comparison(spark, tolerance_seconds):
    # Coarse-grained timestamps put many pairs exactly on the tolerance boundary.
    rng = random.Random(6)
    step = timedelta(seconds=tolerance_seconds / 4)
    trips = []
    for i in range(1500):
        start = BASE_PICKUP_TIME + rng.randrange(1400) * step
        end = start + rng.randint(1, 16) * step
        trips.append(
            trip(
                f"{i:04}", start, vendor_id=rng.choice("AB"), **{DROPOFF_TIME_COL: end}
            )
        )

    edges = [
        ((a[PICKUP_TIME_COL], a["trip_id"]), (b[PICKUP_TIME_COL], b["trip_id"]))
        for a, b in itertools.combinations(trips, 2)
        if a["vendor_id"] == b["vendor_id"]
        and max(
            abs(a[PICKUP_TIME_COL] - b[PICKUP_TIME_COL]),
            abs(a[DROPOFF_TIME_COL] - b[DROPOFF_TIME_COL]),
        )
        <= 4 * step
    ]
    canonical_ids = {
        node[1]: root[1]
        for node, root in brute_force.find_component_roots(edges).items()
    }
    group_sizes = Counter(canonical_ids.values())
    duplicates_df = find_double_billed_trips(table(spark, trips), tolerance_seconds)
    assert values(duplicates_df, "trip_id", "kept_trip_id", "group_size") == [
        (trip_id, canonical_ids[trip_id], group_sizes[canonical_ids[trip_id]])
        for trip_id in sorted(canonical_ids)
    ]


def test_double_billing_groups_transitively_across_days(spark):
    chained_trips = [
        trip(f"{n:04}", BASE_PICKUP_TIME + n * timedelta(seconds=119))
        for n in range(2000)
    ]
    duplicates_df = find_double_billed_trips(table(spark, chained_trips))
    assert (
        values(duplicates_df, "kept_trip_id", "group_size") == [("0000", 2000)] * 2000
    )


def test_review_sample_covers_every_rejection_reason(spark, medium_data):
    raw_df = read_table(spark, medium_data, "trips_raw")
    strata = defaultdict(set)
    for *row, reason in invalid_rows(raw_df).drop(ERRORS_COL).collect():
        strata[reason].add(tuple(row))

    sample_df = queries.quarantine_review_sample(spark, medium_data)
    samples_by_reason = defaultdict(dict)
    for reason, sample_no, stratum_size, *row in sample_df.collect():
        assert stratum_size == len(strata[reason])
        samples_by_reason[reason][sample_no] = tuple(row)
    for reason, rows in strata.items():
        assert sorted(samples_by_reason[reason]) == list(
            range(1, min(len(rows), 20) + 1)
        )
        assert len(rows.intersection(samples_by_reason[reason].values())) == len(
            samples_by_reason[reason]
        )

    key_cols = (REASON_COL, "sample_no", "trip_id")
    assert values(sample_rejected_rows(raw_df.repartition(5)), *key_cols) == values(
        sample_df, *key_cols
    )
    assert values(sample_rejected_rows(raw_df, seed=1), *key_cols) != values(
        sample_df, *key_cols
    )


def test_suggested_rules_accept_history_and_reject_new_anomalies(spark):
    history_trips = [
        trip(str(n), fare_amount=10.0 + n % 20, tip_amount=None) for n in range(300)
    ]
    history_trips += [trip(f"quay {n}", pickup_zone="King's Quay") for n in range(5)]
    trial_trips = [
        trip(str(n), batch_date=DAY_2, ingestion_date=DAY_2) for n in range(3)
    ]
    trial_trips[0] |= {"fare_amount": 900.0}
    trial_trips[1] |= {"vendor_id": "XYZ", "extra": None}
    known_codes_df = create_small_df(
        spark, TABLE_SCHEMAS["known_codes"], [("vendor_id", "VTS")]
    )
    suggestions = records(
        suggest_rules(
            table(spark, history_trips + trial_trips), known_codes_df, trial_start=DAY_2
        )
    )
    by_name = {row["rule_name"]: row for row in suggestions}

    assert {row["history_rejected"] for row in suggestions} == {0}
    assert "required_tip_amount" not in by_name and "required_trip_id" not in by_name
    for name in (
        "usual_fare_amount",
        "usual_fare_per_mile",
        "known_vendor_id",
        "required_extra",
    ):
        assert (by_name[name]["trial_rejected"], by_name[name]["holds_up"]) == (
            1,
            False,
        )
    assert by_name["known_pickup_zone"]["holds_up"]
    unseen_vendor_df = table(spark, [trip("a", vendor_id="VTS", batch_date=DAY_1)])
    assert unseen_vendor_df.filter(by_name["known_vendor_id"]["condition"]).count() == 1


def test_suggested_rules_report_accurate_rejection_counts(spark, medium_data):
    suggestions = records(queries.suggest_quality_rules(spark, medium_data))
    kinds = {row["kind"] for row in suggestions}
    assert kinds == {"required", "range", "relation", "allowed_values"}
    rules = [check(row["rule_name"], row["condition"]) for row in suggestions]
    valid_df = valid_rows(read_table(spark, medium_data, "trips_raw"))
    actual_counts = valid_df.selectExpr(
        *(f"count_if({rule.failure})" for rule in rules)
    ).first()
    reported_counts = [
        row["history_rejected"] + row["trial_rejected"] for row in suggestions
    ]
    assert list(actual_counts) == reported_counts
