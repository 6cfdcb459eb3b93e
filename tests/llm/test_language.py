"""Test language identification against a reference PPM coder and on held-out synthetic texts."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.corpus import documents
from tests.samples import records
from tripforge.llm.language import fit_language_model, identify_language
from tripforge.sources.tables import create_small_df

ORDER = 3
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ré", "to"],
    "bb": ["ka", "sch", "üt", "ren", "to"],
}


def generate_sentence(lang, seed, num_words):
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


TRAINING_ROWS = [
    (lang, generate_sentence(lang, seed, 40))
    for lang in SYLLABLES
    for seed in range(10)
]


def make_labelled_df(spark, rows):
    return create_small_df(
        spark, {"lang": "string", "text": "string"}, rows
    ).repartition(3)


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "xyz"), ("cc", None), ("cc", "12 !")]
    return fit_language_model(
        make_labelled_df(spark, TRAINING_ROWS + invalid_rows), ORDER
    )


def get_byte_contexts(text):
    """Yield each byte of the normalized text with its contexts, longest first."""
    words = re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    data = b" " * ORDER + b"".join(word + b" " for word in words)
    for i in range(ORDER, len(data)):
        yield data[i], [data[i - length : i] for length in range(ORDER, -1, -1)]


def reference_code_length(lang, text):
    tree = defaultdict(Counter)
    for byte, contexts in (
        pair
        for label, train_text in TRAINING_ROWS
        if label == lang
        for pair in get_byte_contexts(train_text)
    ):
        for context in contexts:
            tree[context][byte] += 1
    bits = 0
    for byte, contexts in get_byte_contexts(text):
        excluded = set()
        for counts in (tree[context] for context in contexts if context in tree):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_coder(model):
    texts = [
        generate_sentence("aa", 99, 30),
        "k",
        "",
        " 1, Schüt -- KALO?",
        "quite 漢字 unknown",
        "7",
    ]
    expected = [
        [reference_code_length(lang, text) for lang in SYLLABLES] for text in texts
    ]
    assert list(model.trees) == list(SYLLABLES)
    assert model.code_lengths(pa.array(texts))[0] == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b" ka", b"zzo", b"zzz"])
def test_next_byte_probabilities_sum_to_one(model, context):
    bits = model.trees["aa"].code_lengths(
        (int.from_bytes(context) << 8) + np.arange(256)
    )
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_long_text_is_scored_without_truncation(model):
    bits_once, bits_twice, bits_long = model.code_lengths(
        pa.array(["kalo " * n for n in (1, 2, 10**6)])
    )[0]
    assert bits_long == pytest.approx(
        bits_once + (10**6 - 1) * (bits_twice - bits_once), rel=1e-9
    )


def test_handles_held_out_texts_edge_cases_and_conflicting_columns(spark, model):
    expected_langs = {
        generate_sentence(lang, seed, 8): lang
        for lang in SYLLABLES
        for seed in range(100, 130)
    }
    docs = [
        *enumerate(expected_langs),
        (100, "12 + 3"),
        (101, "совсем другой язык"),
        *corpus.make_edge_case_docs(),
    ]
    input_df = corpus.with_conflicting_columns(documents(spark, docs), "score", "lang")
    rows = records(identify_language(input_df, model))
    predictions = {row["text"]: (row["lang_pred"], row["score"]) for row in rows}
    assert len(rows) == len(docs) and all(
        0 <= score <= 1 for _, score in predictions.values()
    )
    assert all(
        predictions[text] == (lang, pytest.approx(1, abs=0.01))
        for text, lang in expected_langs.items()
    )
    assert predictions[None] == predictions[""] == predictions["12 + 3"] == ("und", 0)
    assert (
        predictions["совсем другой язык"][0] in SYLLABLES
        and predictions["совсем другой язык"][1] < 0.01
    )
    corpus.assert_conflicting_columns_preserved(rows)


def test_model_respects_max_ngrams_and_breaks_ties_alphabetically(spark):
    text = generate_sentence("aa", 0, 500)
    tied_model = fit_language_model(
        make_labelled_df(spark, [("y", text), ("x", text)]), max_ngrams=200
    )
    assert all(
        90 <= len(tree.levels[-1].ngrams) <= 100 for tree in tied_model.trees.values()
    )
    assert tied_model.predict(pa.array([text])).to_pylist() == [
        {"lang_pred": "x", "score": 0.5}
    ]


def test_handles_empty_inputs(spark, model):
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert identify_language(documents(spark, [(1, "kalo")]), empty_model).first()[
        2:
    ] == ("und", 0)
    assert records(identify_language(documents(spark, []), model)) == []
