"""A quality classifier: kernel ridge regression over text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, giving a linear
model whose normal equations are summed across partitions. Isotonic regression then calibrates the
ridge scores into probabilities. It is fitted on leave-one-out scores, which have a closed form for
ridge regression, so every label is used for both training and calibration without label leakage.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.llm.text_statistics import STATISTICS, with_statistics
from tripforge.sources.workspace import materialize, scratch_tables

_EXAMPLES_PER_TASK = 20_000
# Bin width for leave-one-out scores, which are clipped to [-1, 2] and binned before calibration.
_SCORE_STEP = 1 / 512
# Prevents a near-constant statistic from dominating the others after standardization.
_MIN_STDDEV = 0.1


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on standardized statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample ``n_features`` random features for a kernel with per-statistic ``length_scales``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, statistics: pa.Array) -> np.ndarray:
        """Return a feature matrix with one row per list in ``statistics``."""
        values = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        return np.cos(values @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: ridge ``weights``, a ``base_rate`` intercept and calibration curve points."""

    features: FourierFeatures
    base_rate: float
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the calibrated probability that a text with these ``statistics`` has label 1."""

        @F.arrow_udf("double")
        def predict_probability(values: pa.Array) -> pa.Array:
            ridge_scores = self.base_rate + self.features.of(values) @ self.weights
            return pa.array(
                np.interp(ridge_scores, self.ridge_scores, self.probabilities)
            )

        return F.round(predict_probability(statistics), 9)


def score_quality(docs: DataFrame, labels: DataFrame, **fit_params: float) -> DataFrame:
    """Return ``doc_id``, ``statistics`` and ``score`` for every row, scanning ``docs`` once.

    The model is fitted on documents with a ``quality`` of 0 or 1 in ``labels``; ``fit_params`` are
    passed to ``fit_quality_model``. A document's score depends only on its full text.

    Null text is scored as empty text. Duplicate rows and rows with a null id are scored normally.
    Labels with any other value or a null id are ignored; multiple labels for an id are averaged.
    """
    doc_stats = materialize(
        with_statistics(docs).select("doc_id", "statistics"), "statistics"
    )
    valid_labels = labels.filter(F.col("quality").isin(0, 1))
    targets = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    model = fit_quality_model(doc_stats.join(targets, "doc_id"), **fit_params)
    return doc_stats.withColumn("score", model.score(F.col("statistics")))


def fit_quality_model(
    examples: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all ``examples``, which have ``statistics`` and a ``label`` from 0 to 1.

    ``bandwidth`` is the kernel's length scale in standard deviations. Rows with nulls are dropped.
    With no examples every score is 0.5; if all labels are equal, every score is that label.
    """
    with scratch_tables(examples.sparkSession, "quality") as scratch:
        train_df = examples.select("statistics", F.col("label").cast("double")).dropna()
        train_df = scratch.store(train_df)
        stddevs = [F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS))]
        n_examples, base_rate, *stddevs = train_df.agg(
            F.count("*"), F.avg("label"), *stddevs
        ).first()
        scales = np.array([max(stddev or 0, _MIN_STDDEV) for stddev in stddevs])
        features = FourierFeatures.draw(bandwidth * scales, n_features, seed)
        if not n_examples:
            return QualityModel(
                features, 0.5, np.zeros(n_features), np.zeros(1), np.full(1, 0.5)
            )

        train_df = train_df.repartition(math.ceil(n_examples / _EXAMPLES_PER_TASK))
        gram, moments = _compute_normal_equations(train_df, features, base_rate)
        # Avoid ``inv``: it hangs on some OpenBLAS builds after the process forks to start Spark.
        inverse = np.linalg.pinv(gram + ridge * np.eye(n_features), hermitian=True)
        weights = inverse @ moments
        score_bins = _compute_leave_one_out_scores(
            train_df, features, base_rate, weights, inverse
        )
    return QualityModel(features, base_rate, weights, *fit_isotonic_curve(score_bins))


def fit_isotonic_curve(
    score_bins: Sequence[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression by pool adjacent violators; return each block's mean score and label.

    ``score_bins`` holds (count, score sum, label sum) tuples in ascending order of score.
    """
    blocks: list[np.ndarray] = []
    for score_bin in score_bins:
        block = np.array(score_bin, float)
        while blocks and blocks[-1][2] / blocks[-1][0] > block[2] / block[0]:
            block += blocks.pop()
        blocks.append(block)
    counts, score_sums, label_sums = np.array(blocks).T
    return score_sums / counts, label_sums / counts


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y`` by aggregating per-partition partial sums element-wise."""
    n_features = len(features.phases)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for batch in batches:
            feature_matrix = features.of(batch["statistics"])
            sums += feature_matrix.T @ np.column_stack(
                [feature_matrix, batch["label"].to_numpy() - base_rate]
            )
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    )
    cells = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    sums = cells["value"].to_numpy().reshape(n_features, n_features + 1)
    return sums[:, :n_features], sums[:, n_features]


def _compute_leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    base_rate: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, float, float]]:
    """Compute each example's leave-one-out score and bin the scores for calibration."""

    @F.arrow_udf("double")
    def predict_leave_one_out(statistics: pa.Array, label: pa.Array) -> pa.Array:
        feature_matrix = features.of(statistics)
        leverage = ((feature_matrix @ inverse) * feature_matrix).sum(axis=1)
        self_influence = leverage * (label.to_numpy() - base_rate)
        return pa.array(
            np.clip(
                base_rate
                + (feature_matrix @ weights - self_influence) / (1 - leverage),
                -1,
                2,
            )
        )

    score_bins = (
        examples.select(
            predict_leave_one_out("statistics", "label").alias("score"), "label"
        )
        .groupBy(F.floor(F.col("score") / _SCORE_STEP))
        .agg(F.count("*"), F.sum("score"), F.sum("label"))
    )
    return [tuple(row[1:]) for row in sorted(score_bins.collect())]
