"""Helpers for building small synthetic corpora and the edge cases every operator must handle."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.sources.tables import create_small_df

Doc = tuple[int | None, str | None]

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "_doc",
        "_found",
        "_outcome",
        "_words",
        "_language",
        "_key",
        "_place",
        "row",
        "line",
    ),
    *(
        "words",
        "size",
        "group",
        "node",
        "key",
        "page",
        "range",
        "count",
        "a.b",
        "with space",
    ),
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions or deletions to ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        new_word = f"w{rng.randrange(5000)}"
        words[i : i + 1] = rng.choice([[new_word], [new_word, words[i]], []])
    return " ".join(words)


def make_edge_case_docs(first_id: int = 9000) -> list[Doc]:
    """Build docs with null, empty, blank and very long texts, null IDs, and duplicate IDs and rows."""
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "ÉTÉ\u00a0été 😀 漢字",
        "so " * 3000,
        generate_text(1, 150_000),
    ]
    duplicate_doc = (first_id + 50, generate_text(2, 60))
    return [
        *enumerate(texts, first_id),
        duplicate_doc,
        duplicate_doc,
        (first_id + 50, generate_text(3, 60)),
        (None, generate_text(4, 60)),
        (None, generate_text(5, 60)),
        (None, None),
        (-(2**63), generate_text(6, 60)),
    ]


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    return create_small_df(
        spark, {"doc_id": "bigint", "text": "string"}, docs
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS``, a map column, and ``result_columns`` holding stale values."""
    extra_columns = {
        name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *result_columns)
    }
    return df.withColumns({**extra_columns, "tags": F.create_map(F.lit("a"), F.lit(1))})


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def to_multiset(rows: list[dict], *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in rows)


def shingles(words: list[str], width: int = 5) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def ascii_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
