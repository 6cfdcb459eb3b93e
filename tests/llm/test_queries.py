"""Test the corpus queries on the sample tables."""

import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql
from tests.llm import test_jaccard_join, test_line_dedup
from tests.llm.corpus import to_multiset
from tests.samples import records
from tripforge.llm import queries


def read_rows_by_id(data_dir, table_name):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.substring_dedup])
def test_query_matches_reference_sql(spark, small_data, query):
    assert_matches_sql(query, spark, small_data)


@pytest.mark.parametrize(
    ("query", "brute_force"),
    [
        (queries.line_dedup, test_line_dedup.brute_force),
        (queries.near_duplicate_classes, test_jaccard_join.brute_force),
    ],
)
def test_query_matches_brute_force(spark, small_data, query, brute_force):
    docs = [
        (doc_id, row["text"])
        for doc_id, row in read_rows_by_id(small_data, "documents").items()
    ]
    result_df = query(spark, small_data)
    assert to_multiset(records(result_df), *result_df.columns) == brute_force(docs)


def test_only_documents_containing_benchmark_text_are_contaminated(spark, medium_data):
    benchmark_texts = pq.read_table(f"{medium_data}/benchmark.parquet")[
        "text"
    ].to_pylist()
    docs = read_rows_by_id(medium_data, "documents")
    expected = {
        doc_id: any(text in row["text"] for text in benchmark_texts)
        for doc_id, row in docs.items()
    }
    rows = records(queries.benchmark_contamination(spark, medium_data))
    assert any(expected.values())
    assert {row["doc_id"]: row["contaminated"] for row in rows} == expected


def test_predicts_language_of_held_out_documents(spark, medium_data):
    docs = read_rows_by_id(medium_data, "documents")
    rows = records(queries.language_predictions(spark, medium_data))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        n: assign_fold(n, 4) == 2 for n in docs
    }
    is_correct = [
        row["lang_pred"] == docs[row["doc_id"]]["lang"]
        for row in rows
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_predicts_quality_of_held_out_documents(spark, medium_data):
    labels = read_rows_by_id(medium_data, "labels")
    rows = records(queries.quality_scores(spark, medium_data))
    assert all(row["held_out"] == (assign_fold(row["doc_id"], 5) == 0) for row in rows)
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    confusion = Counter(
        (labels[row["doc_id"]]["quality"], row["predicted"]) for row in eval_rows
    )
    assert (
        confusion[0, 0] > 9 * confusion[0, 1] and confusion[1, 1] > 30 * confusion[1, 0]
    )


def test_shard_sizes_are_balanced(spark, medium_data):
    docs = read_rows_by_id(medium_data, "documents")
    loads = Counter()
    for row in records(queries.balanced_shards(spark, medium_data)):
        text = docs.pop(row["doc_id"])["text"].encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        loads[row["shard"]] += row["size"]
    assert not docs and sorted(loads) == list(range(40))
    assert max(loads.values()) <= 1.002 * min(loads.values())


def test_packing_is_within_one_sequence_of_lower_bound(spark, medium_data):
    sequence_lengths = Counter()
    for row in records(queries.packed_sequences(spark, medium_data).orderBy("offset")):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) == 4096
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 4096) + 1
