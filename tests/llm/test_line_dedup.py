"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    ascii_words,
    to_multiset,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.samples import records
from tripforge.llm.line_dedup import remove_repeated_lines

COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def brute_force(docs, threshold=Fraction(4, 5)):
    seen_word_sets, results = [], {}
    for doc_id, text in sorted(
        set(docs), key=lambda doc: (doc[0] is not None, doc[0] or 0)
    ):
        lines = text.split("\n") if text else []
        retained_lines = []
        for line in lines:
            words = set(ascii_words(line))
            if not words or all(
                len(words & other) < threshold * len(words | other)
                for other in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        cleaned_text = text and "\n".join(retained_lines)
        results[doc_id, text] = (
            doc_id,
            cleaned_text,
            len(lines),
            len(lines) - len(retained_lines),
        )
    return Counter(results[doc] for doc in docs)


def make_near_threshold_docs():
    """Build docs from repeatedly edited small-vocabulary lines, so many pairs are near the threshold."""
    rng = random.Random(0)
    lines = [
        generate_text(seed, rng.choice([6, 8, 12, 30, 90, 400]), 400)
        for seed in range(40)
    ]
    for seed in range(360):
        lines.append(
            apply_random_edits(rng.choice(lines) + " end", seed, rng.randint(0, 4))
        )
    lines += [generate_text(seed, rng.randint(1, 5), 6) for seed in range(100)]
    rng.shuffle(lines)
    return [(i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)]


@pytest.mark.parametrize(("threshold", "block_lines"), [("4/5", 16_384), ("3/5", 8)])
def test_matches_brute_force_regardless_of_block_size(spark, threshold, block_lines):
    docs = make_near_threshold_docs()
    min_similarity = Fraction(threshold)
    cleaned_df = remove_repeated_lines(
        documents(spark, docs), float(min_similarity), block_lines=block_lines
    )
    assert to_multiset(records(cleaned_df), *COLUMNS) == brute_force(
        docs, min_similarity
    )


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    docs = [
        (1, "a b c d\n\nd\tc b a a\r"),
        (2, "a b c d e\na b c x"),
        (3, "a b c d e f\n "),
        (4, "A B C D"),
    ]
    cleaned_rows = records(
        remove_repeated_lines(documents(spark, docs), drop_emptied=True)
    )
    assert sorted(to_multiset(cleaned_rows, *COLUMNS)) == [
        (1, "a b c d\n", 3, 1),
        (2, "a b c x", 2, 1),
        (4, "A B C D", 1, 0),
    ]


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = [
        *corpus.make_edge_case_docs(),
        (9100, apply_random_edits(generate_text(1, 150_000), 1, 50)),
        (1, generate_text(4, 60)),
    ]
    input_df = corpus.with_conflicting_columns(documents(spark, docs), "n_lines")
    cleaned_rows = records(remove_repeated_lines(input_df))
    assert to_multiset(cleaned_rows, *COLUMNS) == brute_force(docs)
    corpus.assert_conflicting_columns_preserved(cleaned_rows)


def test_empty_input_returns_no_rows(spark):
    assert records(remove_repeated_lines(documents(spark, []))) == []


@pytest.mark.parametrize("threshold", [0, 1.1])
def test_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        remove_repeated_lines(documents(spark, []), threshold)
