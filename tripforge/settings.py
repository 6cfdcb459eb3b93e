"""Pipeline settings, defined in code or loaded from a YAML or JSON file."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from tripforge.monitoring.reports import DEFAULT_PREFIX
from tripforge.operators.rules import Rules, check
from tripforge.plans.gold import GOLD_TABLES
from tripforge.plans.validation import ValidationLimits, build_trip_rules
from tripforge.retry import RetryPolicy
from tripforge.schema import (
    BATCH_COL,
    CORRUPT_RECORD_COL,
    TRIP_SCHEMA,
    Schema,
    get_declared_schema,
)

try:
    import yaml
except ImportError:
    yaml = None


@dataclass(frozen=True)
class LayerPaths:
    """Storage path of each layer: relative to the lake root, or an absolute path or URI."""

    bronze: str = "bronze/trips"
    quarantine: str = "quarantine"
    silver: str = "silver/trips"
    gold: str = "gold"
    current: str = "current"
    streams: str = "streams"
    reports: str = "reports"


@dataclass(frozen=True)
class Settings:
    """Configuration for the daily jobs.

    ``feed`` lists the CSV fields in order; it may reorder the trip fields and add others, which
    pass through to quarantine and silver. A batch with more than ``max_invalid_share`` of its rows
    rejected is blocked; the default never blocks. ``bronze_folder_key`` is the partition key in the
    bronze landing directories, and ``folder_key`` is the partition key in the other layers.
    ``gold_partitions`` overrides the ``route_date`` partitioning per table. ``batches_per_run``
    limits how much a job caches at once and must reprocess after a failure. Only ingestion and
    gold are retried.
    """

    paths: LayerPaths = LayerPaths()
    limits: ValidationLimits = ValidationLimits()
    extra_rules: Rules = ()
    max_invalid_share: float = 1.0
    feed: Schema = field(default_factory=lambda: get_declared_schema("trip_schema"))
    batches_per_run: int = 31
    bronze_folder_key: str = BATCH_COL
    folder_key: str = BATCH_COL
    gold_partitions: Mapping[str, Sequence[str]] = field(default_factory=dict)
    report_prefix: str = DEFAULT_PREFIX
    ingestion_retry: RetryPolicy = RetryPolicy(retries=3, wait_seconds=0.75)
    gold_retry: RetryPolicy = RetryPolicy(retries=2, wait_seconds=1.0)

    def __post_init__(self) -> None:
        if missing_fields := sorted(TRIP_SCHEMA.items() - self.feed.items()):
            raise ValueError(f"the feed lacks the trip fields {missing_fields}")
        if not 0 <= self.max_invalid_share <= 1:
            raise ValueError(
                f"max_invalid_share must lie from 0 to 1: {self.max_invalid_share}"
            )
        rule_names = [rule.name for rule in self.rules]
        if len(set(rule_names)) < len(rule_names):
            raise ValueError(f"rule names must differ: {rule_names}")
        gold_columns = {
            table.name: table.schema.keys() - {BATCH_COL} for table in GOLD_TABLES
        }
        for table, columns in self.gold_partitions.items():
            if table not in gold_columns or not set(columns) < gold_columns[table]:
                raise ValueError(
                    f"cannot partition the gold table {table!r} by {list(columns)}"
                )

    @property
    def rules(self) -> Rules:
        """The standard validation rules built from ``limits``, followed by ``extra_rules``."""
        return (*build_trip_rules(self.limits), *self.extra_rules)

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> "Settings":
        """Build settings from a mapping of plain values. Unknown keys raise an error."""
        converters = {
            "paths": lambda value: LayerPaths(**value),
            "limits": lambda value: ValidationLimits(**value),
            "extra_rules": lambda value: tuple(check(**rule) for rule in value),
            "feed": _build_feed_schema,
            "ingestion_retry": lambda value: RetryPolicy(**value),
            "gold_retry": lambda value: RetryPolicy(**value),
        }
        converted = {
            key: converters[key](config[key])
            for key in converters.keys() & config.keys()
        }
        return cls(**{**config, **converted})

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Read settings from a local JSON file or, if PyYAML is installed, a YAML file."""
        text = Path(path).read_text(encoding="utf-8")
        if path.endswith(".json"):
            return cls.from_mapping(json.loads(text))
        if yaml is None:
            raise ImportError(
                f"install PyYAML to read {path}, or give the settings as JSON"
            )
        return cls.from_mapping(yaml.safe_load(text) or {})


def _build_feed_schema(fields: Sequence[Mapping[str, Any]]) -> Schema:
    """Build the feed schema. Ignore any declared corrupt-record column, as the reader adds it."""
    return get_declared_schema(
        "feed",
        {"feed": [item for item in fields if item["name"] != CORRUPT_RECORD_COL]},
    )
