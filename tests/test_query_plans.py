"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.samples import DAY_1, table, trip, values
from tripforge.models.places import nearest_centre
from tripforge.operators.graphs import pagerank
from tripforge.operators.lookup import join_lookup
from tripforge.plans import gold, queries
from tripforge.plans.silver import current_trips, silver_rows
from tripforge.quality.duplicates import repeated_ids
from tripforge.quality.files import audit_files
from tripforge.schema import BATCH_COL, CORRUPT_RECORD_COL
from tripforge.sketches.resends import ResendBloomFilters
from tripforge.sources.tables import read_table, create_small_df
from tripforge.sources.workspace import ScratchTables


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def raw(spark, small_data):
    return read_table(spark, small_data, "trips_raw")


@pytest.fixture
def cluster(spark):
    """Return a cluster-like session: many partitions, no auto-broadcast and low skew thresholds."""
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def steps(plan_text, operator_name):
    return len(re.findall(rf"^\(\d+\) \w*{operator_name}", plan_text, re.MULTILINE))


def test_validation_uses_one_scan_and_no_shuffle(spark, small_data, plan):
    plan_text = plan(queries.validate_trips(spark, small_data))
    assert (
        steps(plan_text, "Scan"),
        steps(plan_text, "Exchange"),
        steps(plan_text, "Python"),
    ) == (1, 0, 0)


def test_filters_are_pushed_down_and_unused_columns_pruned(raw, plan):
    plan_text = plan(current_trips(raw, ["vendor_id"]))
    assert (
        f"IsNull({CORRUPT_RECORD_COL})" in re.search("PushedFilters: .*", plan_text)[0]
    )
    assert "pickup_zone" not in re.search("ReadSchema: .*", plan_text)[0]


def test_silver_deduplicates_map_side_before_single_shuffle(raw, plan):
    plan_text = plan(silver_rows(raw))
    assert (steps(plan_text, "Exchange"), steps(plan_text, "Python")) == (1, 0)
    assert plan_text.index("partial_max") < plan_text.index("hashpartitioning")


def test_gold_tables_share_one_scan_and_one_extra_shuffle(raw, plan):
    plan_text = plan(gold.aggregate_gold_tables(silver_rows(raw)))
    assert (steps(plan_text, "Scan"), steps(plan_text, "Exchange")) == (1, 2)


def test_lines_are_split_once_for_all_rules(spark, lake, plan):
    lake.bronze.write(table(spark, [trip("a")]), [DAY_1])
    plan_text = plan(silver_rows(lake.bronze.read().drop("file_name")))
    assert (plan_text.count("split(raw_line"), steps(plan_text, "Python")) == (1, 0)


def test_parser_codegen_stays_under_jit_method_size_limit(spark, lake, capsys):
    # The JVM does not JIT-compile methods over 8000 bytes; interpreting them halves ingestion speed.
    lake.bronze.write(table(spark, [trip("a")]), [DAY_1])
    lake.bronze.read(allow_non_finite=True).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_join_lookup_does_not_broadcast_underestimated_input(spark, plan):
    df = spark.range(1).selectExpr("explode(sequence(1, 1000000000 + id)) AS key")
    lookup_df = spark.range(10**9).selectExpr("id AS key", "id AS figure")
    assert steps(plan(df.join(lookup_df, "key")), "BroadcastExchange") == 1
    assert steps(plan(join_lookup(df, lookup_df, ["key"])), "BroadcastExchange") == 0


def test_join_lookup_uses_skew_join_for_hot_key(cluster, plan):
    df = cluster.range(0, 60_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 999) AS key"
    )
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan(joined_df)


def test_duplicate_audit_uses_skew_join_for_hot_id(cluster, plan):
    columns = {name: F.lit(value) for name, value in trip("hot").items()}
    columns |= {
        "trip_id": F.expr("IF(id % 3 = 0, 'hot', string(id))"),
        "extra": F.rand(1),
    }
    audit_df = repeated_ids(cluster.range(0, 60_000, 1, 8).withColumns(columns))
    assert audit_df.collect() == [("hot", 20_000, 1, 20_000, "conflict", ["extra"])]
    assert "skew=true" in plan(audit_df)


def test_file_audit_uses_skew_join_for_large_file(cluster, plan):
    lines_df = cluster.range(0, 60_000, 1, 8).selectExpr(
        f"DATE'{DAY_1}' AS {BATCH_COL}",
        "IF(id % 3 = 1, 'huge', string(id % 999)) AS file_name",
        "id AS line_no",
        "md5(string(id)) AS raw_line",
    )
    audit_df = audit_files(lines_df)
    assert sum(row.corrupt_records for row in audit_df.collect()) == 59_999
    assert "skew=true" in plan(audit_df)


def test_nearest_centre_uses_no_python_udf(raw, plan):
    assert (
        steps(plan(raw.select(nearest_centre([(0.0, 0.0), (1.0, -1e-05)]))), "Python")
        == 0
    )


def test_bloom_filter_screening_uses_one_equi_join(spark, raw, plan, tmp_path):
    bloom_filters = ResendBloomFilters(spark, str(tmp_path), capacity=1000)
    bloom_filters.remember(raw)
    plan_text = plan(bloom_filters.screen(raw))
    assert (
        steps(plan_text, "Join"),
        steps(plan_text, "NestedLoopJoin"),
        steps(plan_text, "Python"),
    ) == (1, 0, 0)
    assert "bitmap_or_agg" in plan_text


def test_pagerank_avoids_broadcasts_and_iterates_without_string_columns(
    spark, plan, monkeypatch
):
    plans, original_store = [], ScratchTables.store

    def capture_plan_and_store(scratch, df):
        df.collect()
        plans.append(plan(df))
        return original_store(scratch, df)

    monkeypatch.setattr(ScratchTables, "store", capture_plan_and_store)
    # Use synthetic free text as a node name.
    long_name = "behind the station " * 100
    edges = [("a", long_name, 3), (long_name, "a", 1), (long_name, "b", 2)]
    edges_df = create_small_df(
        spark, {"source": "string", "target": "string", "weight": "bigint"}, edges
    )
    scores = dict(values(pagerank(edges_df, damping=0.1), "node", "score"))
    assert scores == pytest.approx(brute_force.pagerank(edges, damping=0.1), abs=1e-10)
    assert sum(steps(plan_text, "BroadcastExchange") for plan_text in plans) == 0
    assert "chance" in plans[-1] and ":string" not in plans[-1]
