"""Assign documents to size-balanced shards, keeping each group in a single shard.

Groups are assigned with the multiway differencing method of Karmarkar and Karp (1982).
"""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripforge.sources.workspace import ScratchTables, scratch_tables

# Storage overhead per record, in addition to its text: an id and a length.
RECORD_OVERHEAD_BYTES = 16

_HEAVY_GROUPS_PER_SHARD = 16
_STRIPE_BYTES = 64 << 20
_MIN_STRIPES = 16


def record_size(text: Column) -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the per-record overhead."""
    return (
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
        + RECORD_OVERHEAD_BYTES
    )


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of ``text``, treating null as an empty string."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    size: Column | None = None,
    group: Column | None = None,
    groups_per_task: int = 50_000,
) -> DataFrame:
    """Add ``shard`` (0 to ``num_shards - 1``) and ``slot``, a contiguous 0-based index per shard.

    Rows with the same ``group`` (default: identical text) go to the same shard, and shards are
    balanced by total ``size`` (default: ``record_size``). A group larger than the average shard
    gets a dedicated shard, and the other groups are spread across the remaining shards.

    Null is a valid group key, and a null or negative size counts as 0. Every row gets a unique
    slot, including duplicates and rows with a null id. Ties are broken by group and ``doc_id``,
    so the result is independent of input order. Some shards stay empty if there are few groups.
    """
    if num_shards < 1:
        raise ValueError(f"at least one shard is needed, not {num_shards}")
    size = record_size(F.col("text")) if size is None else size
    group = text_digest(F.col("text")) if group is None else group
    rows = docs.select(
        "doc_id",
        F.struct(group.alias("value")).alias("group"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        F.struct("*").alias("row"),
    )
    with scratch_tables(docs.sparkSession, "sharding") as scratch:
        groups = scratch.store(rows.groupBy("group").agg(F.sum("size").alias("size")))
        assignments = scratch.result(
            _assign_groups_to_shards(groups, num_shards, groups_per_task, scratch)
        )
    num_stripes = max(
        _MIN_STRIPES,
        max(_compute_shard_loads(assignments, num_shards)) // _STRIPE_BYTES,
    )
    slotted = _with_slots(rows.join(assignments.drop("size"), "group"), num_stripes)
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return slotted.select(output_row.alias("row")).select("row.*")


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new ``output_dir``, with one ``shard=N`` partition per shard.

    Multiple tasks write a large shard; reading its files in name order yields rows in slot order.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def difference(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Return a shard index for each item in ``sizes``, given the existing shard ``loads``.

    Uses Karmarkar-Karp differencing. Each item starts as its own partial partition, and ``loads``
    forms another. The two with the largest spread are merged, pairing the heaviest subset of one
    with the lightest of the other, until one remains. A partial partition lists its non-empty
    subsets as ``(load, id)`` in ascending order. Shards have the highest ids and a merge keeps the
    higher id, so every subset ends up with the id of its shard.
    """
    num_items, num_shards = len(sizes), len(loads)
    parent = list(range(num_items + num_shards))

    def make_heap_entry(
        subsets: list[tuple[float, int]],
    ) -> tuple[float, int, list[tuple[float, int]]]:
        subsets.sort()
        min_load = subsets[0][0] if len(subsets) == num_shards else 0
        return min_load - subsets[-1][0], subsets[-1][1], subsets

    heap = [make_heap_entry([(size, item)]) for item, size in enumerate(sizes)]
    heap.append(
        make_heap_entry([(load, num_items + shard) for shard, load in enumerate(loads)])
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        left = heapq.heappop(heap)[2]
        right = heapq.heappop(heap)[2]
        overlap = max(0, len(left) + len(right) - num_shards)
        subsets = left[overlap:] + right[overlap:]
        for (left_load, left_id), (right_load, right_id) in zip(
            left, reversed(right[:overlap])
        ):
            parent[min(left_id, right_id)] = max(left_id, right_id)
            subsets.append((left_load + right_load, max(left_id, right_id)))
        heapq.heappush(heap, make_heap_entry(subsets))
    for item in reversed(range(num_items)):
        parent[item] = parent[parent[item]]
    return [root_id - num_items for root_id in parent[:num_items]]


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, groups_per_task: int, scratch: ScratchTables
) -> DataFrame:
    """Assign the heaviest groups first, then use the remaining groups to balance the shards."""
    heaviest = groups.orderBy(F.desc("size")).limit(
        num_shards * _HEAVY_GROUPS_PER_SHARD
    )
    is_heavy = F.col("size") > (heaviest.agg(F.min("size")).first()[0] or 0)
    heavy = scratch.store(
        _place(groups.filter(is_heavy), [0] * num_shards, groups_per_task)
    )
    light = _place(
        groups.filter(~is_heavy),
        _compute_shard_loads(heavy, num_shards),
        groups_per_task,
    )
    return heavy.unionByName(light)


def _place(groups: DataFrame, loads: list[int], groups_per_task: int) -> DataFrame:
    """Hash ``groups`` into chunks and balance each against its proportional share of ``loads``."""
    num_groups, total_size = groups.agg(F.count("*"), F.sum("size")).first()
    chunk_size = max(groups_per_task, len(loads) * _HEAVY_GROUPS_PER_SHARD)
    num_chunks = max(1, math.ceil(num_groups / chunk_size))

    def assign_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("draw")
        sizes = chunk["size"].to_numpy()
        share = sizes.sum() / total_size if total_size else 1
        shard_ids = difference(sizes.tolist(), (np.array(loads) * share).tolist())
        return chunk.select(["group", "size"]).append_column(
            "shard", pa.array(shard_ids, pa.int32())
        )

    return (
        groups.withColumn("draw", F.xxhash64("group"))
        .withColumn("chunk", F.pmod("draw", F.lit(num_chunks)))
        .groupBy("chunk")
        .applyInArrow(assign_chunk, f"{groups.schema.toDDL()}, shard int")
    )


def _compute_shard_loads(assignments: DataFrame, num_shards: int) -> list[int]:
    totals = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    return [totals.get(shard, 0) for shard in range(num_shards)]


def _with_slots(rows: DataFrame, num_stripes: int) -> DataFrame:
    """Add ``slot`` by numbering rows in hashed stripes, so that no task sorts an entire shard."""
    striped = rows.withColumn(
        "stripe", F.pmod(F.xxhash64("doc_id", "group"), F.lit(num_stripes))
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("stripe"))
    stripe_offsets = (
        striped.groupBy("shard", "stripe")
        .count()
        .select("shard", "stripe", (running_count - F.col("count")).alias("first_slot"))
    )
    stripe_window = Window.partitionBy("shard", "stripe").orderBy("doc_id", "group")
    return striped.join(stripe_offsets, ["shard", "stripe"]).withColumn(
        "slot", F.col("first_slot") + F.row_number().over(stripe_window) - 1
    )
