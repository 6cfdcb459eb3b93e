"""Column profiling, unknown code detection and distribution drift across batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.functions.amounts import finite_or_null
from tripforge.plans.silver import CATEGORY_COLUMNS
from tripforge.schema import (
    BATCH_COL,
    CORRUPT_RECORD_COL,
    ROUTE_COLUMNS,
    TRIP_SCHEMA,
    Schema,
    quoted,
)

# The fields whose values should come from a configured list.
CODED_FIELDS = ("vendor_id", *ROUTE_COLUMNS, *CATEGORY_COLUMNS)

# Bin count and per-feature bin widths for the drift histograms. The last bin is open-ended.
DRIFT_BINS = 16
DRIFT_BIN_WIDTHS = {"fare_amount": 4, "trip_distance": 1}

# SQL templates that map each data type to the unpivoted (number, text, time) columns.
_UNPIVOT_TEMPLATES = {
    "integer": "double({}), NULL, NULL",
    "double": "{}, NULL, NULL",
    "string": "NULL, {}, NULL",
    "timestamp": "NULL, NULL, unix_micros({})",
    "date": "NULL, NULL, bigint(unix_date({}))",
}


def profile_columns(raw_df: DataFrame, schema: Schema = TRIP_SCHEMA) -> DataFrame:
    """Compute null and exact distinct counts, min, max, mean and max length per batch and column.

    All columns are unpivoted and counted by value in one shuffle; every metric uses those counts.
    """
    stack_args = (
        f"{position}, {_UNPIVOT_TEMPLATES[data_type].format(quoted(name))}"
        for position, (name, data_type) in enumerate(schema.items())
    )
    unpivot_sql = (
        f"stack({len(schema)}, {', '.join(stack_args)}) AS (field, number, text, time)"
    )
    unpivoted_df = raw_df.selectExpr(BATCH_COL, unpivot_sql)
    value_counts_df = unpivoted_df.groupBy(unpivoted_df.columns).count()

    is_null = F.expr("number IS NULL AND text IS NULL AND time IS NULL")
    number = finite_or_null("number")
    row_count = F.col("count")
    return (
        value_counts_df.groupBy(BATCH_COL, "field")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(is_null, row_count).otherwise(0)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            (
                F.sum(number * row_count) / F.sum(F.when(number.isNotNull(), row_count))
            ).alias("mean_value"),
            F.max(F.length("text")).alias("max_length"),
        )
        .withColumn("field", F.get(F.lit(list(schema)), "field"))
        .withColumnRenamed("field", "column_name")
    )


def count_coded_values(raw_df: DataFrame) -> DataFrame:
    """Return the row count and the first and last batch for each value of each coded field."""
    return (
        raw_df.unpivot(BATCH_COL, list(CODED_FIELDS), "column_name", "found_value")
        .filter("found_value IS NOT NULL")
        .groupBy("column_name", "found_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min(BATCH_COL).alias("first_batch"),
            F.max(BATCH_COL).alias("last_batch"),
        )
    )


def normalize_code(code_col: str) -> Column:
    """Uppercase a code for comparison if its ``column_name`` is one of the ``CATEGORY_COLUMNS``."""
    return F.when(
        F.col("column_name").isin(*CATEGORY_COLUMNS), F.upper(code_col)
    ).otherwise(F.col(code_col))


def find_unknown_codes(raw_df: DataFrame, known_codes_df: DataFrame) -> DataFrame:
    """Find values not in ``known_codes_df``, suggesting a code if only case or padding differs."""

    def add_join_keys(df: DataFrame, code_col: str) -> DataFrame:
        return df.withColumns(
            {"exact": normalize_code(code_col), "loose": F.lower(F.trim(code_col))}
        )

    observed_df = count_coded_values(raw_df.filter(F.isnull(CORRUPT_RECORD_COL)))
    lookup_df = add_join_keys(known_codes_df, "code")
    suggestions_df = lookup_df.groupBy("column_name", "loose").agg(
        F.min("code").alias("suggested_code")
    )
    return (
        add_join_keys(observed_df, "found_value")
        .join(lookup_df, ["column_name", "exact"], "left_anti")
        .join(suggestions_df, ["column_name", "loose"], "left")
        .select(*observed_df.columns, "suggested_code")
    )


def compute_drift(valid_df: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute the population stability index (PSI) of each batch's fares and distances.

    Expects validated rows and uses the preceding ``baseline_days`` as the baseline. Add-one
    smoothing keeps the result finite when a bin is empty.
    """
    stack_args = ", ".join(
        f"'{name}', floor(least({name} / {width}, {DRIFT_BINS - 1}))"
        for name, width in DRIFT_BIN_WIDTHS.items()
    )
    bins = range(DRIFT_BINS)
    histograms_df = (
        valid_df.selectExpr(
            BATCH_COL, f"stack({len(DRIFT_BIN_WIDTHS)}, {stack_args}) AS (feature, bin)"
        )
        .groupBy(BATCH_COL, "feature")
        .agg(F.expr(f"array({', '.join(f'count_if(bin = {n})' for n in bins)}) AS own"))
    )
    window_sql = (
        f"OVER (PARTITION BY feature ORDER BY unix_date({BATCH_COL})"
        f" RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"
    )
    baseline_sql = (
        f"array({', '.join(f'sum(own[{n}]) {window_sql}' for n in bins)}) AS baseline"
    )

    def sum_array(values: Column | str, data_type: str) -> Column:
        return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)

    def compute_bin_psi(batch_count: Column, baseline_count: Column) -> Column:
        p = (batch_count + 1) / (F.col("batch_rows") + DRIFT_BINS)
        q = (baseline_count + 1) / (F.col("baseline_rows") + DRIFT_BINS)
        return (p - q) * F.log(p / q)

    row_counts = {
        "batch_rows": sum_array("own", "bigint"),
        "baseline_rows": sum_array("baseline", "bigint"),
    }
    psi = sum_array(F.zip_with("own", "baseline", compute_bin_psi), "double")
    return (
        histograms_df.selectExpr("*", baseline_sql)
        .withColumns(row_counts)
        .filter("baseline_rows > 0")
        .select(BATCH_COL, "feature", *row_counts, psi.alias("psi"))
    )
