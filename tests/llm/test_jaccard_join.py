"""Test the near-duplicate join against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    ascii_words,
    to_multiset,
    documents,
    apply_random_edits,
    generate_text,
    shingles,
)
from tests.samples import records
from tripforge.llm.components import connected_components
from tripforge.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tripforge.llm.lsh_forest import LABEL_DIGITS, LSHForest, shingle_hashes
from tripforge.sources.tables import create_small_df
from tripforge.sources.workspace import scratch_tables

COLUMNS = ("doc_id", "class_id", "class_size", "n_links")


def brute_force(docs):
    doc_words = [ascii_words((text or "").lower()) for _, text in docs]
    shingle_sets = [shingles(words) or {tuple(words)} for words in doc_words]
    adjacency = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if i == j or doc_words[i] and 5 * len(a & b) >= 4 * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    rows = Counter()
    for (doc_id, _), neighbors in zip(docs, adjacency, strict=True):
        members = neighbors
        while (
            expanded := set().union(*(adjacency[member] for member in members))
        ) != members:
            members = expanded
        ids = {docs[member][0] for member in members} - {None}
        rows[doc_id, min(ids, default=None), len(members), len(neighbors) - 1] += 1
    return rows


def make_signature_df(spark, signatures):
    return create_small_df(
        spark, {"node": "bigint", "signature": "binary"}, enumerate(signatures)
    )


@pytest.mark.parametrize("block_texts", [512, 7])
def test_counts_each_edge_once_regardless_of_block_size(spark, block_texts):
    rng = random.Random(0)
    texts = [generate_text(seed, rng.choice([60, 150, 1500])) for seed in range(20)]
    texts += [apply_random_edits(texts[0], seed, 1) for seed in range(60)]
    for seed in range(120):
        texts.append(
            apply_random_edits(rng.choice(texts), 100 + seed, rng.randint(0, 3))
        )
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    joined_df = jaccard_join(documents(spark, docs), block_texts=block_texts)
    assert to_multiset(records(joined_df), *COLUMNS) == brute_force(docs)


def test_handles_edge_cases_and_pair_at_threshold(spark):
    docs = [
        *corpus.make_edge_case_docs(),
        (1, "a b c d e f g h"),
        (2, "A B\nc d e f g h i"),
        (3, "ONE"),
        (4, generate_text(4, 60)),
        (5, apply_random_edits(generate_text(1, 150_000), 1, 50)),
    ]
    joined_df = jaccard_join(
        corpus.with_conflicting_columns(documents(spark, docs), "class_id")
    )
    actual = to_multiset(records(joined_df), *COLUMNS)
    assert actual == brute_force(docs)
    assert {(2, 1, 2, 1), (None, 4, 2, 1), (9000, 9000, 1, 0)} <= actual.keys()


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    docs = [
        (3, generate_text(0, 99)),
        (2, generate_text(0, 100)),
        (2, generate_text(0, 100)),
        (4, None),
        (5, "other"),
    ]
    deduped_rows = records(
        drop_near_duplicates(corpus.with_conflicting_columns(documents(spark, docs)))
    )
    assert sorted(row["doc_id"] for row in deduped_rows) == [2, 4, 5]
    corpus.assert_conflicting_columns_preserved(deduped_rows)


def test_empty_input_returns_no_rows(spark):
    assert records(jaccard_join(documents(spark, []))) == []


def test_label_prefix_collision_rate_matches_expected_probability():
    texts = [
        generate_text(seed, num_words) for seed in range(300) for num_words in (84, 104)
    ]
    signatures = LSHForest().signatures(*shingle_hashes(pa.array(texts), 5)).to_pylist()
    labels = np.frombuffer(b"".join(signatures), "<u2").reshape(
        300, 2, -1, LABEL_DIGITS
    )
    prefix_matches = np.logical_and.accumulate(labels[:, 0] == labels[:, 1], axis=2)
    assert prefix_matches.mean(axis=(0, 1)) == pytest.approx(
        0.8 ** np.arange(1, 9), abs=0.02
    )


def test_shortens_prefixes_until_theoretical_and_measured_recall_meet_target(spark):
    forest = LSHForest()
    empty_df = make_signature_df(spark, [])
    assert set(forest.depths(empty_df, 0.8, 0.99)) == {LABEL_DIGITS}
    assert set(forest.depths(empty_df, 0.8, 0.9999)) == {6, 7}
    labels = np.zeros((2, forest.trees + 1, LABEL_DIGITS), "<u2")
    labels[1, :, 3] = 1
    early_mismatch_df = make_signature_df(spark, [label.tobytes() for label in labels])
    assert min(forest.depths(early_mismatch_df, 0.8, 0.99)) == 3
    with pytest.raises(ValueError, match="too few"):
        LSHForest(trees=2).depths(empty_df, 0.5, 0.99)


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), (51, 50), (50, 51), (60, 60)]
    with scratch_tables(spark, "test") as scratch:
        edges_df = create_small_df(spark, {"a": "bigint", "b": "bigint"}, edges)
        actual = dict(connected_components(edges_df, scratch).collect())
    assert actual == {**dict.fromkeys(range(1, 40), 0), 51: 50}
