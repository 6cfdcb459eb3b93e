"""Test Karmarkar-Karp differencing and the shard assignment built on it."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from tests.llm import corpus
from tests.llm.corpus import to_multiset, documents, generate_text
from tests.samples import records
from tripforge.llm.sharding import assign_shards, difference, write_shards


def compute_shard_loads(sizes, assignments):
    loads = Counter()
    for size, shard in zip(sizes, assignments, strict=True):
        loads[shard] += size
    return sorted(loads.values())


def compute_shard_bytes(rows):
    sizes = [len((row["text"] or "").encode()) + 16 for row in rows]
    return compute_shard_loads(sizes, [row["shard"] for row in rows])


def assert_groups_colocated_and_slots_contiguous(rows):
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in rows:
        shards_by_text[row["text"]].add(row["shard"])
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_differencing_matches_known_partitions():
    sizes = [8, 7, 6, 5, 4]
    assert compute_shard_loads(sizes, difference(sizes, [0, 0])) == [14, 16]
    assert compute_shard_loads(sizes, difference(sizes, [0, 0, 0])) == [8, 11, 11]
    assert difference([3, 2], [0, 9, 1]) == [0, 2]


def test_differencing_balances_better_than_greedy_assignment():
    sizes = sorted(random.Random(0).sample(range(10**6), 500), reverse=True)
    greedy_loads = [0] * 8
    for size in sizes:
        greedy_loads[greedy_loads.index(min(greedy_loads))] += size
    loads = compute_shard_loads(sizes, difference(sizes, [0] * 8))
    assert loads[-1] - loads[0] < (max(greedy_loads) - min(greedy_loads)) / 10


def test_chunked_assignment_balances_skewed_group_regardless_of_row_order(
    spark, tmp_path
):
    docs = [(n, generate_text(n, 5 + n % 90)) for n in range(2000)]
    docs += [(n, generate_text(0, 50)) for n in range(2000, 2400)]
    sharded_df = assign_shards(documents(spark, docs), 4, groups_per_task=500)
    rows = records(sharded_df)
    assert_groups_colocated_and_slots_contiguous(rows)
    loads = compute_shard_bytes(rows)
    assert len(loads) == 4 and loads[-1] <= 1.001 * loads[0]
    reversed_input_rows = records(
        assign_shards(documents(spark, docs[::-1]), 4, groups_per_task=500)
    )
    assert to_multiset(reversed_input_rows, "doc_id", "shard", "slot") == to_multiset(
        rows, "doc_id", "shard", "slot"
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted(Path(tmp_path, "shards", "shard=2").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(to_multiset(rows, "shard")[2,]))


def test_handles_edge_case_rows_oversized_group_and_conflicting_columns(spark):
    docs = corpus.make_edge_case_docs()
    rows = records(
        assign_shards(
            corpus.with_conflicting_columns(documents(spark, docs), "shard"), 40
        )
    )
    assert to_multiset(rows, "doc_id", "text") == Counter(docs)
    assert_groups_colocated_and_slots_contiguous(rows)
    assert compute_shard_bytes(rows)[-1] == len(generate_text(1, 150_000)) + 16
    corpus.assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert records(assign_shards(documents(spark, []), 3)) == []
