"""Test the containment search against a brute-force comparison of all item-document pairs."""

import random
import re

import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    to_multiset,
    documents,
    apply_random_edits,
    generate_text,
    shingles,
)
from tests.samples import records
from tripforge.llm.decontamination import find_benchmark_items, mark_contaminated


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def shingle_set(text):
    return shingles(re.findall(r"\w+", text.lower()))


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_both_join_strategies_match_brute_force_across_item_sizes(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("tripforge.llm.decontamination._BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    items = [
        (n, generate_text(-n - 1, num_words))
        for n, num_words in enumerate([5, 9, 14, 20, 37, 70, 400] * 3)
    ]
    instruction = generate_text(999, 30)
    items += [
        (100 + n, f"{instruction} {generate_text(500 + n, n)}") for n in range(20)
    ]
    docs = [(-1, instruction)]
    for n in range(300):
        leaked_text = rng.choice(items)[1]
        leaked_text = apply_random_edits(
            leaked_text, n, rng.randint(0, 1 + len(leaked_text) // 100)
        )
        docs.append(
            (n, f"{generate_text(100 + n, rng.choice([0, 30, 2000]))} {leaked_text}")
        )
    shingled_items = [(item_id, shingle_set(text)) for item_id, text in items]
    expected = {
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles)): 1
        for doc_id, doc_shingles in (
            (doc_id, shingle_set(text)) for doc_id, text in docs
        )
        for item_id, item_shingles in shingled_items
        if 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    }
    matches_df = find_benchmark_items(documents(spark, docs), benchmark(spark, items))
    assert to_multiset(records(matches_df), *matches_df.columns) == expected
    assert 100 < len({doc_id for doc_id, _, _ in expected}) < 270


def test_handles_formatting_ties_edge_cases_and_conflicting_columns(spark):
    # These benchmark items are synthetic.
    question = "What is the boiling point of water in Été?"
    long_doc_suffix = " ".join(generate_text(1, 150_000).split()[-10:])
    items = [(8, question), (7, question), (7, question), (9, long_doc_suffix)]
    items += [(None, generate_text(2, 20)), (10, None), (11, ""), (12, "one")]
    docs = [
        *corpus.make_edge_case_docs(),
        (1, "Quiz: WHAT is the\nboiling-point of water, in ÉTÉ"),
        (2, "what is the boiling point of water in"),
        (3, "what is the boiling point of water"),
    ]
    input_df = corpus.with_conflicting_columns(
        documents(spark, docs), "item_id", "contaminated"
    )
    rows = records(
        mark_contaminated(
            input_df, corpus.with_conflicting_columns(benchmark(spark, items))
        )
    )
    assert len(rows) == len(docs)
    columns = ("n_items", "item_id", "containment")
    assert to_multiset(
        [row for row in rows if row["contaminated"]], "doc_id", *columns
    ) == {
        (1, 2, 7, 1.0): 1,
        (2, 2, 7, 0.8): 1,
        (9006, 1, 9, 1.0): 1,
        (9050, 1, None, 1.0): 2,
    }
    assert set(
        to_multiset([row for row in rows if not row["contaminated"]], *columns)
    ) == {(0, None, 0)}
    corpus.assert_conflicting_columns_preserved(rows)


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(0, 20))]
    assert (
        records(mark_contaminated(documents(spark, []), benchmark(spark, rows))) == []
    )
    assert (
        not mark_contaminated(documents(spark, rows), benchmark(spark, []))
        .first()
        .contaminated
    )
