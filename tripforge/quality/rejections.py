"""Analyze rejected rows: their sources, their resolution and the impact of alternative limits."""

from datetime import date
from functools import reduce
from itertools import batched, combinations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tripforge.functions.amounts import Total
from tripforge.operators.rules import (
    ERRORS_COL,
    REASON_COL,
    Rules,
    failure_counts,
    passes_all,
)
from tripforge.operators.sampling import sample_per_stratum
from tripforge.plans.silver import batch_trips
from tripforge.plans.validation import (
    STANDARD_RULES,
    ValidationLimits,
    invalid_rows,
    build_trip_rules,
)
from tripforge.schema import BATCH_COL, Schema
from tripforge.sources.tables import create_empty_df

_PROFILES_PER_SCAN = 20
_IMPACT_SCHEMA: Schema = {
    "profile_name": "string",
    BATCH_COL: "date",
    **dict.fromkeys(
        ("valid_rows", "invalid_rows", "newly_rejected", "newly_accepted"), "bigint"
    ),
}


def evaluate_limit_profiles(
    raw_df: DataFrame, profiles_df: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare the results of each named ``ValidationLimits`` profile with ``rules``, per batch.

    Profiles are configuration, so they are collected and turned into conditional counts in a
    shared aggregation. This avoids a join and the resulting row fan-out.
    """

    def count_outcomes(profile: Row) -> Column:
        limits = profile.asDict()
        name = limits.pop("profile_name")
        is_valid = passes_all(build_trip_rules(ValidationLimits(**limits)))
        was_valid = passes_all(rules)
        outcomes = (is_valid, ~is_valid, was_valid & ~is_valid, is_valid & ~was_valid)
        return F.struct(F.lit(name), *map(F.count_if, outcomes))

    def evaluate_chunk(profiles: tuple[Row, ...]) -> DataFrame:
        counts_df = raw_df.groupBy(BATCH_COL).agg(
            F.array(*map(count_outcomes, profiles)).alias("verdicts")
        )
        per_profile = F.inline("verdicts").alias(
            *(name for name in _IMPACT_SCHEMA if name != BATCH_COL)
        )
        return counts_df.select(BATCH_COL, per_profile)

    chunk_dfs = map(evaluate_chunk, batched(profiles_df.collect(), _PROFILES_PER_SCAN))
    return reduce(
        DataFrame.unionByName,
        chunk_dfs,
        create_empty_df(raw_df.sparkSession, _IMPACT_SCHEMA),
    )


def reconcile_layers(raw_df: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Break down each batch's row count and fare total into quarantined, superseded and silver."""
    is_valid = passes_all(rules)
    raw_totals_df = (
        raw_df.withColumn("rejected_fare", F.when(~is_valid, F.col("fare_amount")))
        .groupBy(BATCH_COL)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(~is_valid).alias("quarantined_rows"),
            Total.of("fare_amount").alias("raw_fare"),
            Total.of("rejected_fare").alias("quarantined_fare"),
        )
    )
    silver_totals_df = (
        batch_trips(raw_df, [BATCH_COL, "fare_amount"], rules)
        .groupBy(BATCH_COL)
        .agg(
            F.count("*").alias("silver_rows"),
            Total.of("fare_amount").alias("silver_fare"),
        )
    )
    layers = ("raw", "quarantined", "superseded", "silver")
    fares = {layer: Total.stored(f"{layer}_fare").or_zero() for layer in layers}
    fares["superseded"] = fares["raw"] - fares["quarantined"] - fares["silver"]
    return (
        raw_totals_df.join(silver_totals_df, BATCH_COL, "left")
        .fillna(0)
        .withColumn(
            "superseded_rows", F.expr("raw_rows - quarantined_rows - silver_rows")
        )
        .select(
            BATCH_COL,
            *(f"{layer}_rows" for layer in layers),
            *(fares[layer].money().alias(f"{layer}_fare") for layer in layers),
        )
    )


def build_vendor_scorecard(
    raw_df: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Rank each batch's vendors by rejection rate and report the rule each fails most often."""
    failures = F.array(*(rule.name for rule in rules))
    max_count = F.array_max(failures)
    rule_names = F.lit([rule.name for rule in rules])
    top_rule = F.when(
        max_count > 0,
        F.element_at(rule_names, F.array_position(failures, max_count).cast("int")),
    )
    return (
        raw_df.groupBy(BATCH_COL, "vendor_id")
        .agg(F.count("*").alias("row_count"), *failure_counts(rules))
        .withColumn("invalid_share", F.col("invalid_rows") / F.col("row_count"))
        .select(
            BATCH_COL,
            "vendor_id",
            "row_count",
            "invalid_rows",
            "invalid_share",
            top_rule.alias("top_rule"),
            max_count.alias("top_rule_rows"),
            F.rank()
            .over(Window.partitionBy(BATCH_COL).orderBy("invalid_share"))
            .alias("quality_rank"),
        )
    )


def compute_rule_cooccurrence(
    raw_df: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Find rule pairs that fail on the same rows, suggesting a shared cause or a redundant rule."""
    patterns_df = raw_df.groupBy(
        *(F.expr(rule.failure).alias(rule.name) for rule in rules)
    ).count()

    def build_count_sql(condition: str) -> str:
        return f"sum(IF({condition}, count, 0))"

    pairs_sql = ", ".join(
        f"struct('{a}' AS rule_a, '{b}' AS rule_b, {build_count_sql(a)} AS a_rows,"
        f" {build_count_sql(b)} AS b_rows, {build_count_sql(f'{a} AND {b}')} AS both_rows)"
        for a, b in combinations((rule.name for rule in rules), 2)
    )
    return (
        patterns_df.selectExpr(f"inline(array({pairs_sql}))")
        .filter("both_rows > 0")
        .selectExpr("*", "both_rows / (a_rows + b_rows - both_rows) AS overlap")
    )


def track_rejection_resolution(
    raw_df: DataFrame, as_of: date, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Report whether each rejected trip has a valid version and how many days it was unresolved."""
    is_valid = passes_all(rules)
    lag_days = F.datediff("first_accepted", "first_rejected")
    status = F.when(lag_days < 0, "accepted_before").when(lag_days == 0, "same_batch")
    end_date = F.coalesce("first_accepted", F.lit(as_of))
    return (
        raw_df.filter("trip_id IS NOT NULL")
        .groupBy("trip_id")
        .agg(
            F.count_if(~is_valid).alias("rejected_rows"),
            F.min(F.when(~is_valid, F.col(BATCH_COL))).alias("first_rejected"),
            F.min(F.when(is_valid, F.col(BATCH_COL))).alias("first_accepted"),
        )
        .filter("rejected_rows > 0")
        .withColumn("status", status.when(lag_days > 0, "repaired").otherwise("open"))
        .withColumn(
            "days_open", F.greatest(F.datediff(end_date, "first_rejected"), F.lit(0))
        )
    )


def sample_rejected_rows(
    raw_df: DataFrame,
    rows_per_reason: int = 20,
    seed: int = 0,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Randomly sample distinct rejected rows, stratified by combination of failed rules."""
    return sample_per_stratum(
        invalid_rows(raw_df, rules).drop(ERRORS_COL), REASON_COL, rows_per_reason, seed
    )
