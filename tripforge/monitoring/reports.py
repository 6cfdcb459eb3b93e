"""Parse JSON run reports. The input has one row per file, with ``file_name`` and ``body``.

Truncated, empty, missing and unrelated files are skipped without failing the job. Other input
columns, such as ``site_id``, are passed through.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripforge.schema import Schema, to_ddl

DEFAULT_PREFIX = "run_metrics"

# Schemas for a report and its ``stats``. All fields are optional, and unknown fields are ignored.
REPORT_SCHEMA: Schema = {
    "run_id": "string",
    "job": "string",
    "status": "string",
    "error": "string",
    "ingestion_date": "string",
    "start_time": "double",
    "end_time": "double",
    "steps": "array<struct<name: string, duration_seconds: double, tries: int>>",
}
# Read rule counters as strings and cast later, as one bad value would null a whole numeric map.
STATS_SCHEMA: Schema = {
    "ingestion": "struct<records_read: bigint, corrupt_records: bigint>",
    "validation": "map<string, string>",
    "quarantine_path": "string",
    "silver": "struct<path: string, rows: bigint>",
    "gold": "map<string, struct<path: string, rows: bigint>>",
}

COMPLETE = "complete"
VALIDATE_ONLY = "validate_only"
FAILED = "failed"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INPUT_COUNT_FIELDS = (
    "stats.ingestion.records_read",
    "stats.ingestion.corrupt_records",
    "stats.validation.valid_rows",
    "stats.validation.invalid_rows",
)


def parse_reports(files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Replace ``body`` with the parsed report fields and a derived ``outcome``.

    Not all sites report a status, so the outcome is inferred from the statistics: ``complete`` if
    the run reached gold, ``validate_only`` if it has validation counts but no ingestion counts,
    and ``failed`` otherwise.
    """
    # from_json tolerates some syntax errors and ignores trailing content. Checking the length of an
    # array of the body plus a sentinel catches both, as well as a body that closes the array early.
    is_valid_json = F.json_array_length(F.concat(F.lit("["), "body", F.lit(",0]"))) == 2
    json_array = F.concat(F.lit("["), "body", F.lit("]"))
    schema = (
        f"array<struct<{to_ddl(REPORT_SCHEMA)}, stats struct<{to_ddl(STATS_SCHEMA)}>>>"
    )
    parsed = F.from_json(json_array, schema, _STRICT_JSON_OPTIONS)
    counters = F.transform_values(
        "stats.validation", lambda _, value: value.try_cast("bigint")
    )

    is_validate_only = F.isnotnull("stats.validation") & F.isnull("stats.ingestion")
    outcome = F.when(F.isnotnull("stats.gold"), COMPLETE).when(
        is_validate_only, VALIDATE_ONLY
    )
    return (
        files.filter(_is_report(prefix) & is_valid_json)
        # Using explode stops the optimizer from inlining from_json into every downstream filter.
        .select("*", F.explode(F.array(parsed)).alias("_objects"))
        .filter("size(_objects) = 1 AND get(_objects, 0) IS NOT NULL")
        .select(*files.drop("body").columns, F.inline("_objects"))
        .withColumn("outcome", outcome.otherwise(FAILED))
        .withColumn("stats", F.col("stats").withField("validation", counters))
    )


def build_run_history(reports: DataFrame) -> DataFrame:
    """Flatten each report into one row of timings, step names, layer counts, paths and outcome."""
    return reports.select(
        "site_id",
        "file_name",
        "ingestion_date",
        "start_time",
        "end_time",
        F.coalesce("steps.name", F.array()).alias("step_names"),
        *_INPUT_COUNT_FIELDS,
        "stats.quarantine_path",
        F.col("stats.silver.path").alias("silver_path"),
        *_output_counts(),
        "outcome",
    )


def summarize_latest_runs(
    files: DataFrame, limit: int = 5, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Parse and summarize only the latest ``limit`` report files for each site.

    Unparseable files are not replaced by older ones, so they show up as a lower ``report_count``.
    """
    return parse_reports(_get_latest_report_files(files, limit, prefix), prefix).select(
        "site_id",
        "file_name",
        "ingestion_date",
        F.zeroifnull(F.array_size("steps")).alias("step_count"),
        *_INPUT_COUNT_FIELDS,
        *_output_counts(),
        F.count("*").over(Window.partitionBy("site_id")).alias("report_count"),
    )


def get_run_details(
    files: DataFrame, limit: int = 5, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Return one row per report and ``statistic``, including the report path.

    Covers the same reports as ``summarize_latest_runs``. A statistic is any number or string nested
    in ``stats``, named by its dotted path. A report with none yields one row with an empty name.
    """
    latest_files = _get_latest_report_files(files, limit, prefix).withColumn(
        "text", F.col("body")
    )
    stats = F.try_variant_get(F.try_parse_json("text"), "$.stats", "variant")
    flattened_stats = _flatten_variant(
        stats, most_levels=F.regexp_count("text", F.lit(r"\{"))
    )
    is_text = F.to_json("value").startswith('"')
    return (
        parse_reports(latest_files, prefix)
        .select("*", F.inline_outer(flattened_stats))
        .select(
            "site_id",
            "file_name",
            F.concat_ws("/", "site_id", "file_name").alias("report_path"),
            "ingestion_date",
            F.zeroifnull(F.array_size("steps")).alias("step_count"),
            F.coalesce(F.substr("name", F.lit(2)), F.lit("")).alias("statistic"),
            F.when(~is_text, F.col("value").cast("double")).alias("number_value"),
            F.when(is_text, F.col("value").cast("string")).alias("text_value"),
        )
    )


def last_step() -> Column:
    """Return the name of the last step started, or null if the run has no steps."""
    return F.try_element_at("steps.name", F.lit(-1))


def reported_batch_date() -> Column:
    """Parse ``ingestion_date``, returning null unless it is a valid ``yyyy-MM-dd`` date."""
    raw_date = F.col("ingestion_date")
    return F.when(raw_date.rlike(r"\A\d{4}-\d\d-\d\d\z"), raw_date.try_cast("date"))


def _get_latest_report_files(files: DataFrame, limit: int, prefix: str) -> DataFrame:
    recency_rank = F.row_number().over(
        Window.partitionBy("site_id").orderBy(F.desc("file_name"))
    )
    return (
        files.filter(_is_report(prefix))
        .withColumn("age", recency_rank)
        .filter(F.col("age") <= limit)
    )


def _flatten_variant(variant: Column, most_levels: Column) -> Column:
    """Flatten nested objects into a dotted ``name`` and a ``value`` per numeric or string leaf."""

    def get_children(path: Column, value: Column) -> Column:
        return F.transform(
            F.map_entries(F.try_variant_get(value, "$", "map<string, variant>")),
            lambda entry: F.struct(
                F.concat(path, F.lit("."), entry["key"]).alias("name"),
                entry["value"].alias("value"),
            ),
        )

    def flatten_level(nodes: Column, _level: Column) -> Column:
        return F.flatten(
            F.transform(
                nodes,
                lambda node: F.coalesce(
                    get_children(node["name"], node["value"]), F.array(node)
                ),
            )
        )

    top_nodes = get_children(F.lit(""), variant).cast(
        "array<struct<name: string, value: variant>>"
    )
    leaves = F.aggregate(
        F.array_repeat(F.lit(0), most_levels), top_nodes, flatten_level
    )
    return F.filter(leaves, lambda leaf: F.to_json(leaf["value"]).rlike(r'\A["\d-]'))


def _is_report(prefix: str) -> Column:
    file_name = F.col("file_name")
    return file_name.startswith(f"{prefix}_") & file_name.endswith(".json")


def _output_counts() -> list[Column]:
    counts = F.array_compact(F.map_values("stats.gold")["rows"])
    gold_rows = F.when(
        F.size(counts) > 0, F.aggregate(counts, F.lit(0).cast("bigint"), F.try_add)
    )
    return [
        F.col("stats.silver.rows").alias("silver_rows"),
        gold_rows.alias("gold_rows"),
    ]
