"""Match URLs against allow and block rules using a sort-merge range join.

Reversing the labels of ``blog.example.org`` gives the key ``org.example.blog.``, so a host and its
subdomains form one key interval, and intervals are either nested or disjoint. URLs and rules are
range-partitioned and sorted together, then matched in a single pass with a stack of active rules.
Rules are never broadcast, so this scales to millions of them.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.llm.expressions import count_below, let

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 32


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), ASCII-lowercased."""
    return _lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return _extract_url_part(url, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages`` (``page_id``, ``url``).

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` of allow or block. A rule matches its host
    and all subdomains if its path is a prefix of the URL's path. The longest rule (host plus path)
    wins; ties go to the longer host, then to block. If no rule matches, ``rule`` is null and the
    verdict is ``default``. A port or username is treated as part of the host.

    URLs that are null or lack ``://`` have an empty host and path, and match no rule. A null rule
    path matches every path, rules without a host or verdict are ignored, and an unknown verdict
    raises an error. Every page row is evaluated regardless of id, and duplicate rules count once.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}, not {default!r}")
    parsed = pages.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    # Salt the key so that the pages of a hot host can span multiple partitions.
    salt = F.concat(F.lit("/"), F.hex(F.hash("page_id", "url"))).cast("binary")
    keyed_pages = parsed.select(
        F.concat(_reversed_host_key(F.col("host")), salt).alias("key"),
        "path",
        F.struct("*").alias("page"),
    )
    boundaries = _sample_range_boundaries(keyed_pages)
    boundary_array = F.array(*map(F.lit, boundaries)).cast("array<binary>")

    def get_range_id(key: Column) -> Column:
        return let(key, lambda value: count_below(boundary_array, value))

    key = F.col("key")
    overlapping_ranges = F.sequence(
        get_range_id(key), get_range_id(F.concat(key, F.lit(b"\xff")))
    )
    intervals = _build_rule_intervals(rules).withColumn(
        "range", F.explode(overlapping_ranges)
    )
    merged = (
        keyed_pages.withColumn("range", get_range_id(key))
        .unionByName(intervals, allowMissingColumns=True)
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("key")
    )
    evaluated = merged.mapInArrow(
        _match_sorted_batches, merged.select("page", "rule", "verdict").schema
    )
    verdict = F.coalesce("verdict", F.lit(default))
    page = F.col("page").withField("rule", F.col("rule")).withField("verdict", verdict)
    return evaluated.select(page.alias("page")).select("page.*")


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(host: Column) -> Column:
    labels = F.reverse(F.split(host, r"\."))
    return F.concat(F.array_join(labels, "."), F.lit(".")).cast("binary")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Validate and normalise ``rules``, adding the start ``key`` of each rule's interval."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    verdict_error = F.raise_error(
        F.concat(F.lit("unknown verdict in a URL rule: "), "verdict")
    )
    verdict = F.when(F.col("verdict").isin(*VERDICTS), F.col("verdict")).otherwise(
        verdict_error
    )
    return rules.filter("host != '' AND verdict IS NOT NULL").select(
        _reversed_host_key(host).alias("key"),
        path.alias("path"),
        F.concat(host, path).alias("rule"),
        verdict.alias("verdict"),
    )


def _sample_range_boundaries(keyed_pages: DataFrame) -> list[bytes]:
    """Sample boundary keys that split ``keyed_pages`` into about one range per shuffle partition."""
    sample_size = (
        int(keyed_pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SAMPLES_PER_RANGE
    )
    sample = keyed_pages.select("key").sample(
        sample_size / max(keyed_pages.count(), sample_size), seed=0
    )
    keys = sorted(bytes(key) for (key,) in sample.collect())
    return keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


@dataclass
class _HostRules:
    """Rules for a single host, indexed by path prefix."""

    key: bytes
    rules: dict[str, tuple[str, str]] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, rule: str, verdict: str) -> None:
        if verdict == "block" or path not in self.rules:
            self.rules[path] = rule, verdict
            self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        return filter(
            None, (self.rules.get(path[:length]) for length in self.path_lengths)
        )


def _match_sorted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan rules and pages in key order, emitting each page with its winning rule and verdict."""
    stack: list[_HostRules] = []
    for batch in batches:
        columns = batch.select(["key", "path", "rule", "verdict"]).columns
        rules, verdicts = [], []
        for key, path, rule, verdict in zip(
            *(c.to_numpy(zero_copy_only=False) for c in columns)
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if rule is None:
                matches = (
                    match for host in reversed(stack) for match in host.fitting(path)
                )
                best_match = max(
                    matches, key=lambda match: len(match[0]), default=(None, None)
                )
                rules.append(best_match[0])
                verdicts.append(best_match[1])
            else:
                if not stack or stack[-1].key != key:
                    stack.append(_HostRules(key))
                stack[-1].add(path, rule, verdict)
        yield pa.record_batch(
            {
                "page": batch["page"].filter(pc.is_null(batch["rule"])),
                "rule": pa.array(rules, pa.string()),
                "verdict": pa.array(verdicts, pa.string()),
            }
        )
