"""Test tokenization against direct tokenizer output, and packing via brute force and a round trip."""

import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.llm.corpus import to_multiset, documents, generate_text
from tests.samples import records
from tripforge.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    minimum_slack_bins,
    pack_pieces,
)
from tripforge.llm.tokenizing import tokenize_into_chunks
from tripforge.sources.tables import create_small_df


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    edge_case_text = "It's İ e\u0301 \u0301a ΟΔΟΣ ﬁ \x00 a\x1cb \u2003 \u0344x <|endoftext|>y 12,5 ' s 😀"
    docs = [
        (doc_id, text and text[:60_000])
        for doc_id, text in corpus.make_edge_case_docs()
    ] + [(1, edge_case_text)]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = Counter()
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), 100)):
            chunk = token_ids[start : start + 100]
            expected[doc_id, chunk_index, start, len(chunk), chunk.tobytes()] += 1
    input_df = corpus.with_conflicting_columns(documents(spark, docs), "ids", "length")
    chunks_df = tokenize_into_chunks(input_df, tokenizer_file(name), 100, 1)
    assert to_multiset(records(chunks_df), *chunks_df.columns) == expected


@pytest.mark.parametrize("seed", range(20))
def test_subset_sum_matches_brute_force(seed):
    rng = random.Random(seed)
    lengths = rng.choices(range(5, 60, 3), k=9)
    capacity = rng.randint(0, 150)
    counts = Counter(lengths)
    selected = solve_subset_sum(sorted(counts, reverse=True), counts, capacity)
    totals = (
        sum(subset) for size in range(10) for subset in combinations(lengths, size)
    )
    assert sum(selected) == max(total for total in totals if total <= capacity)
    assert Counter(selected) <= counts


def test_minimum_slack_needs_fewer_bins_than_best_fit_decreasing():
    # Best-fit decreasing would pack [5, 4] and [3, 3, 3], then need a third bin for the 2.
    bins = minimum_slack_bins([5, 4, 3, 3, 3, 2], 10)
    assert list(map(sorted, bins)) == [[2, 3, 5], [3, 3, 4]]


def test_packing_is_near_optimal_and_preserves_all_chunks(spark):
    docs = [
        (n, generate_text(n, int(random.Random(n).expovariate(1 / 15))))
        for n in range(900)
    ]
    packed_df = pack_pieces(
        tokenize_into_chunks(documents(spark, docs), tokenizer_file(), 256, 1), 256, 400
    )
    chunks = records(packed_df)
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed_df))
    }
    for chunk in chunks:
        assert sequences[chunk["sequence_id"]][4 * chunk["offset"] :].startswith(
            chunk["ids"]
        )
    total_tokens = sum(chunk["length"] for chunk in chunks)
    assert sum(map(len, sequences.values())) == 4 * total_tokens
    assert max(map(len, sequences.values())) == 4 * 256
    assert len(sequences) <= 1.03 * math.ceil(total_tokens / 256)


def test_handles_edge_case_chunks_and_conflicting_columns(spark):
    rows = [
        (None, 0, 5),
        (None, 0, 5),
        (1, None, 10),
        (2, 0, None),
        (3, 0, 0),
        (4, 0, 11),
    ]
    chunks_df = create_small_df(
        spark, {"doc_id": "bigint", "piece": "int", "length": "bigint"}, rows
    )
    packed_rows = records(
        pack_pieces(corpus.with_conflicting_columns(chunks_df, "offset"), 10)
    )
    assigned = [(1, 0, 0), (None, 1, 0), (None, 1, 5)]
    unassigned = [(doc_id, None, None) for doc_id in (2, 3, 4)]
    assert to_multiset(packed_rows, "doc_id", "sequence_id", "offset") == Counter(
        assigned + unassigned
    )
    corpus.assert_conflicting_columns_preserved(packed_rows)


def test_empty_input_returns_no_rows(spark):
    chunks_df = tokenize_into_chunks(documents(spark, []), tokenizer_file(), 8, 1)
    assert records(assemble_sequences(pack_pieces(chunks_df, 8))) == []
