"""Test the quality classifier against closed-form results and held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tests.samples import records
from tripforge.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    score_quality,
)
from tripforge.llm.text_statistics import STATISTICS, compute_text_statistics
from tripforge.sources.tables import create_small_df


def labels(spark, rows):
    return create_small_df(spark, {"doc_id": "bigint", "quality": "int"}, rows)


def test_computes_statistics_for_short_text():
    text = "The cat cat sleeps.\n| BUY!!\n| BUY!!"
    actual = compute_text_statistics(pa.array(["", "The", text, ""]))
    expected = [
        *np.log1p([8, 28 / 8, 8 / 3]),
        *np.array([4, 3, 2, 2, 1, 5, 2, 1]) / 8,
        2 / 3,
    ]
    assert actual[2] == pytest.approx(expected)
    assert actual[0].tolist() == actual[3].tolist() == [0] * (len(STATISTICS) - 1) + [1]


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(scales, 20_000, seed=0).of(
        pa.array(points.tolist())
    )
    squared_distances = (((points[:, None] - points) / scales) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_adjacent_violators_are_pooled_by_weight():
    scores, rates = fit_isotonic_curve(
        [(1, 0.1, 0), (1, 0.2, 1), (3, 1.2, 1), (2, 1.8, 2)]
    )
    assert scores == pytest.approx([0.1, 0.35, 0.9])
    assert rates == pytest.approx([0, 0.5, 1])


def test_model_solves_normal_equations_and_is_calibrated_on_circular_boundary(spark):
    rng = np.random.default_rng(0)
    points = np.zeros((30_000, len(STATISTICS)))
    points[:, :2] = rng.normal(size=(len(points), 2))
    true_probs = np.where((points**2).sum(axis=1) < 1.4, 0.9, 0.2)
    targets = (rng.random(len(points)) < true_probs).astype(float)
    table = pa.table(
        {"statistics": points.tolist(), "label": targets, "truth": true_probs}
    )
    train_df = spark.createDataFrame(table)
    model = fit_quality_model(train_df, n_features=64, bandwidth=1.0, ridge=0.5)
    features = model.features.of(table["statistics"].combine_chunks())
    residuals = targets - targets.mean() - features @ model.weights
    assert features.T @ residuals == pytest.approx(0.5 * model.weights, abs=1e-6)
    scored_df = train_df.withColumn("score", model.score(train_df["statistics"]))
    assert scored_df.selectExpr("avg(abs(score - truth))").first()[0] < 0.04


def test_separates_low_quality_text_from_prose_with_edge_case_rows(spark):
    digits_to_letters = str.maketrans("0123456789", "aeioulnrst")
    clean_texts = [
        generate_text(n, 30 + n).translate(digits_to_letters) for n in range(90)
    ]
    # Synthetic low-quality text: navigation menus, all caps and repeated tokens.
    corruptions = [
        lambda t: t.replace(" ", " | "),
        lambda t: t.upper(),
        lambda t: f"{t[:4]} " * 70,
    ]
    texts = [
        text if n % 2 else corruptions[n % 3](text)
        for n, text in enumerate(clean_texts)
    ]
    docs = [*enumerate(texts), *corpus.make_edge_case_docs()]
    label_rows = [(n, n % 2) for n in range(90) if n % 5] + [
        (1, 1),
        (None, 0),
        (5, None),
        (15, -7),
    ]
    input_df = corpus.with_conflicting_columns(
        documents(spark, docs), "score", "statistics", "label", "quality"
    )
    rows = records(score_quality(input_df, labels(spark, label_rows)))
    assert len(rows) == len(docs) and all(0 <= row["score"] <= 1 for row in rows)
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert [round(scores[n]) for n in range(0, 90, 5)] == [
        n % 2 for n in range(0, 90, 5)
    ]


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_insufficient_labels_yield_constant_score(spark, known, score):
    docs_df = documents(spark, [(1, "a text"), (2, None)])
    assert [
        row.score for row in score_quality(docs_df, labels(spark, known)).collect()
    ] == [score] * 2


def test_empty_input_returns_no_rows(spark):
    assert records(score_quality(documents(spark, []), labels(spark, [(1, 1)]))) == []
