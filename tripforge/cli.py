"""The jobs as commands for ``spark-submit`` or a scheduler. Each prints its result as JSON."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripforge.catalog import discover_queries
from tripforge.jobs import daily
from tripforge.jobs.audit import audit_lake
from tripforge.jobs.compaction import compact_silver
from tripforge.jobs.erasure import ErasureCounts, erase_trips
from tripforge.jobs.lake import Lake
from tripforge.jobs.replay import replay_quarantine
from tripforge.monitoring.reports import summarize_latest_runs, get_run_details
from tripforge.quality.salvage import salvage_trips
from tripforge.schema import BATCH_COL
from tripforge.settings import LayerPaths, Settings
from tripforge.sources.batch_table import WriteResult
from tripforge.synthetic.dirt import export_dirty_batches


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the Spark session configured by the submitting environment."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command, root, settings_file = (
        options.pop(key) for key in ("command", "lake", "settings")
    )
    if root is None and command is not _query:
        parser.error("this command needs --lake")
    settings = Settings.from_file(settings_file) if settings_file else Settings()

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    if options.pop("verbose"):
        logging.getLogger("tripforge").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("tripforge").getOrCreate()
    result = command(
        spark if command is _query else Lake(spark, root, settings), **options
    )
    print(json.dumps(result, indent=2, default=_json_default))


def _run(lake: Lake, batch: date) -> dict[str, Any]:
    run = daily.run_batch(lake, batch)
    return {"published": batch not in run.held, **run.stats[batch]}


def _validate(lake: Lake, batch: date) -> dict[str, Any]:
    stats = daily.validate_batch(lake, batch).stats[batch]
    return {**stats, "quarantine_path": lake.quarantine.folder(batch)}


def _replay(lake: Lake) -> dict[str, int]:
    return {
        str(batch): row_count
        for batch, row_count in sorted(replay_quarantine(lake).items())
    }


def _salvage(lake: Lake, batch: date, output: str) -> WriteResult:
    recovered_trips = salvage_trips(
        lake.bad_records.read([batch]), lake.settings.rules, lake.settings.feed
    )
    return _save(recovered_trips, output)


def _merge(lake: Lake, batch: date) -> dict[str, list[str]]:
    return {
        "refreshed_dates": sorted(lake.running_revenue.apply(lake.bronze.read([batch])))
    }


def _catch_up(lake: Lake) -> dict[str, str]:
    job = lake.live_ingest
    job.catch_up(lake.bronze.stream())
    return {"accepted_path": job.accepted.root, "quarantine_path": job.quarantine.root}


def _compact(lake: Lake, output: str) -> list[dict[str, Any]]:
    return _collect_records(compact_silver(lake, output).orderBy("route_date"))


def _load_test(
    lake: Lake, batch: date, test_lake: str, seed: int
) -> WriteResult | None:
    bronze = replace(lake.bronze, root=f"{test_lake}/{LayerPaths().bronze}")
    return export_dirty_batches(bronze, lake.silver.read([batch]), seed).get(batch)


def _audit(lake: Lake, batches: list[date]) -> list[dict[str, Any]]:
    return _collect_records(audit_lake(lake, batches or None).orderBy(BATCH_COL))


def _erase(lake: Lake, ids: str) -> dict[str, ErasureCounts]:
    counts_by_batch = erase_trips(lake, lake.spark.read.parquet(ids))
    return {str(batch): counts for batch, counts in counts_by_batch.items()}


def _recent_runs(lake: Lake, limit: int) -> list[dict[str, Any]]:
    run_log = lake.run_log
    files = run_log.files()
    summaries = summarize_latest_runs(files, limit, run_log.prefix).drop("site_id")
    runs = {
        run["file_name"]: {
            **run,
            "path": f"{run_log.root}/{run['file_name']}",
            "stats": {},
        }
        for run in _collect_records(summaries.orderBy("file_name", ascending=False))
    }
    for row in (
        get_run_details(files, limit, run_log.prefix)
        .filter("statistic != ''")
        .collect()
    ):
        value = row.text_value if row.number_value is None else row.number_value
        runs[row.file_name]["stats"][row.statistic] = value
    return list(runs.values())


def _query(spark: SparkSession, name: str, data: str, output: str) -> WriteResult:
    return _save(discover_queries()[name](spark, data), output)


def _save(df: DataFrame, output_dir: str) -> WriteResult:
    df.write.parquet(output_dir)
    return WriteResult(output_dir, df.sparkSession.read.parquet(output_dir).count())


def _collect_records(summary: DataFrame) -> list[dict[str, Any]]:
    """Collect a small result (at most one row per calendar day) as dicts for printing."""
    return [row.asDict() for row in summary.collect()]


def _json_default(value: date | WriteResult | ErasureCounts) -> str | dict[str, Any]:
    return value.isoformat() if isinstance(value, date) else vars(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripforge", description=__doc__)
    parser.add_argument("--lake", help="the folder or URI that holds all layers")
    parser.add_argument(
        "--settings", help="a YAML or JSON file with the lake's settings"
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log every step and stored batch"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    arg_specs: dict[str, dict[str, Any]] = {
        "batch": {"type": date.fromisoformat, "help": "the batch date, YYYY-MM-DD"},
        "batches": {
            "type": date.fromisoformat,
            "nargs": "*",
            "help": "batch dates; default: all",
        },
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "--data": {"required": True, "help": "the folder of the input tables"},
        "--output": {
            "required": True,
            "help": "a new folder for the result, as Parquet",
        },
        "--test-lake": {"required": True, "help": "the root of a lake for load tests"},
        "--ids": {"required": True, "help": "a Parquet table with a column trip_id"},
        "--seed": {"type": int, "default": 0},
        "--limit": {"type": int, "default": 5},
    }

    def add_command(usage: str, handler: Callable[..., Any], help_text: str) -> None:
        name, *arg_names = usage.split()
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])

    add_command("run batch", _run, "publish a batch to quarantine, silver and gold")
    add_command("validate batch", _validate, "check a batch without publishing it")
    add_command(
        "build-gold batch", daily.build_gold, "rebuild a batch's gold from its silver"
    )
    add_command(
        "backfill",
        daily.backfill,
        "publish all batches that are new, held or unfinished",
    )
    add_command("replay", _replay, "release the quarantined rows that now pass")
    add_command(
        "salvage batch --output",
        _salvage,
        "win trips back from a batch's corrupt lines",
    )
    add_command(
        "merge batch", _merge, "merge a batch into the current trips and their revenue"
    )
    add_command(
        "catch-up", _catch_up, "check the bronze files that landed since the last call"
    )
    add_command(
        "compact --output", _compact, "copy silver into few files per trip date"
    )
    add_command(
        "load-test batch --test-lake --seed",
        _load_test,
        "export silver as a dirty delivery",
    )
    add_command(
        "erase --ids",
        _erase,
        "erase trips from quarantine and silver, and restate gold",
    )
    add_command("audit batches", _audit, "check the stored layers against each other")
    add_command(
        "recent-runs --limit",
        _recent_runs,
        "show the newest run reports with all statistics",
    )
    add_command(
        "query name --data --output", _query, "run a query over a folder of tables"
    )
    return parser
