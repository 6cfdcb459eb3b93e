"""Test substring deduplication against a brute-force count of every word window."""

import random
from collections import Counter

import pytest

from tests.llm import corpus
from tests.llm.corpus import ascii_words, documents, apply_random_edits, generate_text
from tests.samples import records
from tripforge.llm.substring_dedup import remove_repeated_passages


def brute_force(docs, width):
    def get_windows(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    window_counts = Counter(
        window for _, text in docs for window in get_windows(ascii_words(text))
    )
    rows = Counter()
    for doc_id, text in docs:
        words = ascii_words(text)
        starts = (
            i
            for i, window in enumerate(get_windows(words))
            if window_counts[window] > 1
        )
        removed_indices = {i + offset for i in starts for offset in range(width)}
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        rows[doc_id, len(words), len(removed_indices), remaining_words] += 1
    return rows


def outcome(rows):
    return Counter(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            tuple(ascii_words(row["text"])),
        )
        for row in rows
    )


@pytest.mark.parametrize(
    ("width", "bucket_strings"), [(35, 4096), (35, 3), (6, 10), (1, 4096)]
)
def test_window_counts_are_exact_regardless_of_bucket_size(
    spark, width, bucket_strings
):
    rng = random.Random(0)
    passages = [generate_text(-length, length) for length in (10, 34, 35, 36, 120)]
    texts = [
        f"{generate_text(1000 + n, rng.randrange(80))} {rng.choice(passages)}\n{generate_text(2000 + n, n)}"
        for n in range(100)
    ]
    texts += [apply_random_edits(rng.choice(texts), seed, 2) for seed in range(40)]
    texts += [generate_text(seed, 300, vocabulary=3) for seed in range(5)]
    docs = list(enumerate(texts))
    deduplicated_df = remove_repeated_passages(
        documents(spark, docs), width, bucket_strings=bucket_strings
    )
    assert outcome(records(deduplicated_df)) == brute_force(docs, width)


def test_merges_removed_spans_and_preserves_remaining_whitespace(spark):
    docs = [
        (1, "x\ty\na b c d e f z\n a b c"),
        (2, "d  e\nf"),
        (3, " left\talone "),
        (4, None),
    ]
    rows = records(remove_repeated_passages(documents(spark, docs), window_words=3))
    assert {row["doc_id"]: (row["text"], row["removed_spans"]) for row in rows} == {
        1: ("x\ty\nz\n ", [{"start": 2, "end": 8}, {"start": 9, "end": 12}]),
        2: ("", [{"start": 0, "end": 3}]),
        3: (" left\talone ", []),
        4: (None, []),
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = [*corpus.make_edge_case_docs(), (1, generate_text(1, 150_000)[-400:])]
    input_df = corpus.with_conflicting_columns(
        documents(spark, docs), "n_words", "removed_spans"
    )
    rows = records(remove_repeated_passages(input_df))
    assert outcome(rows) == brute_force(docs, 35)
    corpus.assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert records(remove_repeated_passages(documents(spark, []))) == []
