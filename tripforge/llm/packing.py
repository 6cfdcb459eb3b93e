"""Bin packing of document chunks into as few training sequences as possible.

Sequences are filled one at a time by minimum bin slack (Gupta and Ho, 1999). As in the variant of
Fleszar and Hindi (2002), each starts with the longest remaining chunk, so that short chunks remain
available to fill the gaps left by long ones.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.llm.documents import unique_column_name
from tripforge.sources.workspace import materialize


def pack_pieces(
    chunks: DataFrame, capacity: int, chunks_per_group: int = 50_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a zero-based ``offset``, leaving no gaps.

    ``chunks`` needs ``doc_id``, ``piece`` and ``length`` columns, as from ``tokenize_into_chunks``.
    Rows are hash-partitioned into groups of about ``chunks_per_group``. Each group is packed by one
    task using only the lengths, and has at most one sequence that is less than half full.

    Every row is assigned once, including duplicates and rows with a null id. Ties in length are
    broken by hash, so input order does not matter. Rows whose length is null, below 1 or above
    ``capacity`` cannot be packed and get nulls.
    """
    key_col = unique_column_name(chunks, "key")
    assignment_col = unique_column_name(chunks, "place")
    keyed_chunks = materialize(
        chunks.withColumn(key_col, F.monotonically_increasing_id()), "pieces"
    )
    num_groups = max(1, math.ceil(keyed_chunks.count() / chunks_per_group))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "ascending"), ("draw", "ascending"), ("key", "ascending")]
        )
        bin_ids, offsets = _assign_bins_and_offsets(
            group["length"].to_numpy(), capacity
        )
        sequence_ids = bin_ids * num_groups + group["pool"].to_numpy()
        return pa.table(
            {"key": group["key"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        keyed_chunks.filter(F.col("length").between(1, capacity))
        .select(key_col, "length", F.xxhash64("doc_id", "piece", "length"))
        .toDF("key", "length", "draw")
        .withColumn("pool", F.pmod("draw", F.lit(num_groups)))
        .groupBy("pool")
        .applyInArrow(pack_group, "key bigint, sequence_id bigint, offset bigint")
        .select(
            F.col("key").alias(key_col),
            F.struct("sequence_id", "offset").alias(assignment_col),
        )
    )
    output_columns = {
        name: F.col(assignment_col)[name] for name in ("sequence_id", "offset")
    }
    return (
        keyed_chunks.join(assignments, key_col, "left")
        .withColumns(output_columns)
        .drop(key_col, assignment_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and chunk ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def minimum_slack_bins(lengths: Iterable[int], capacity: int) -> Iterator[list[int]]:
    """Yield each bin's lengths: the longest remaining one plus the subset that minimizes slack."""
    counts = Counter(lengths)
    available = sorted(counts)

    def consume(length: int) -> int:
        counts[length] -= 1
        if not counts[length]:
            del available[bisect_left(available, length)]
        return length

    while available:
        longest = consume(available[-1])
        remaining_capacity = capacity - longest
        candidates = (
            available[i]
            for i in reversed(range(bisect_right(available, remaining_capacity)))
        )
        yield [
            longest,
            *map(consume, solve_subset_sum(candidates, counts, remaining_capacity)),
        ]


def solve_subset_sum(
    lengths: Iterable[int], counts: Mapping[int, int], capacity: int
) -> list[int]:
    """Select ``lengths``, each at most ``counts`` times, with the largest sum within ``capacity``.

    Uses an integer bitset in which bit ``n`` is set if a sum of ``n`` is reachable. The search stops
    at the first exact fit, so earlier lengths are preferred.
    """
    capacity_mask = (2 << capacity) - 1
    reachable, history = 1, []
    for length in lengths:
        for _ in range(min(counts[length], capacity // length)):
            history.append((length, reachable))
            reachable = (reachable | reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected


def _assign_bins_and_offsets(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin id and offset for each of ``lengths``, which must be sorted ascending."""
    assignments = []
    for bin_id, bin_lengths in enumerate(
        minimum_slack_bins(lengths.tolist(), capacity)
    ):
        offset = 0
        for length in bin_lengths:
            assignments.append((length, bin_id, offset))
            offset += length
    _, bin_ids, offsets = np.array(sorted(assignments), np.int64).T
    return bin_ids, np.ascontiguousarray(offsets)
