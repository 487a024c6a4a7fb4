"""A kernel-based text quality classifier.

Random Fourier features approximate a Gaussian kernel over document statistics with an inner product
(Rahimi and Recht, 2007). Ridge regression on these features needs only the normal equations, which
are accumulated per partition. Isotonic regression then calibrates ridge scores into probabilities.
Training uses every labelled row, and only fixed-size aggregates leave the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import checkpoint_and_clean_shuffle, sum_arrays
from tallyhouse.llm.statistics import STATISTICS

# Ridge targets are 0 and 1. Scores are binned for calibration; the outer two bins are unbounded.
_SCORE_EDGES = np.linspace(-0.5, 1.5, 1023)
_OUTLIER_STDDEVS = 6.0
_MIN_STDDEV = 0.01


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        stddev: np.ndarray,
        features: int,
        bandwidth: float,
        seed: int,
    ) -> FourierFeatures:
        """Sample features for ``exp(-d^2 / (2 bandwidth^2))``, with ``d`` in standard deviations."""
        normal_samples = np.random.default_rng(seed).standard_normal(
            (len(mean), features // 2)
        )
        return cls(mean, stddev, normal_samples / bandwidth)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = (statistics - self.mean) / self.deviation
        phases = z_scores.clip(-_OUTLIER_STDDEVS, _OUTLIER_STDDEVS) @ self.frequencies
        return np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(phases.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression on Fourier features, with an isotonic calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    curve: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        statistics: Column | str,
        label: Column | str,
        *,
        features: int = 512,
        bandwidth: float = 5.0,
        ridge: float = 0.05,
        seed: int = 0,
    ) -> QualityModel:
        """Fit on ``text_statistics`` and a 0/1 label, ignoring rows with any other label.

        Rows are not deduplicated. If there is only one class, every score equals its label. If
        there are no labelled rows, every score is 0.5.
        """
        train_df = examples.select(statistics, label).toDF("statistics", "label")
        train_df = train_df.withColumn("label", F.col("label").cast("double"))
        is_valid = F.col("label").isin(0, 1) & F.isnotnull("statistics")
        train_df = checkpoint_and_clean_shuffle(
            train_df.filter(is_valid), "quality-examples"
        )

        mean, stddev, base_rate = _compute_moments(train_df)
        feature_map = FourierFeatures.draw(mean, stddev, features, bandwidth, seed)
        gram, target = _normal_equations(train_df, feature_map, base_rate)
        # Use pinv: OpenBLAS's general solver can deadlock after a fork, and PySpark forks.
        gram_inverse = np.linalg.pinv(gram + ridge * np.eye(len(gram)), hermitian=True)
        weights = gram_inverse @ target
        return cls(
            feature_map,
            weights,
            base_rate,
            _fit_calibration(train_df, feature_map, weights, base_rate, gram_inverse),
        )

    def score(self, statistics: Column | str) -> Column:
        """Predict the probability of label 1 from ``text_statistics``, which is never null."""

        def predict_proba(values: pa.Array) -> pa.Array:
            raw_scores = (
                self.features(_to_feature_matrix(values)) @ self.weights
                + self.base_rate
            )
            return pa.array(np.interp(raw_scores, *self.curve).clip(0, 1))

        return F.arrow_udf(predict_proba, "double")(statistics)


def fit_isotonic_curve(
    counts: np.ndarray, score_sums: np.ndarray, label_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on the bins; return each pool's mean score and label."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, score_sums, label_sums])[counts > 0]:
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, scores, labels = np.array(pools).T
    return scores / sizes, labels / sizes


def _compute_moments(train_df: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the mean and standard deviation of each statistic, and the positive label rate."""
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    mean, stddev, base_rate = train_df.agg(
        F.array(*[F.zeroifnull(F.avg(column)) for column in columns]),
        F.array(*[F.zeroifnull(F.stddev_pop(column)) for column in columns]),
        F.coalesce(F.avg("label"), F.lit(0.5)),
    ).first()
    return np.array(mean), np.maximum(stddev, _MIN_STDDEV), base_rate


def _normal_equations(
    train_df: DataFrame, feature_map: FourierFeatures, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    def compute_partial_sums(batch):
        features = feature_map(_to_feature_matrix(batch["statistics"]))
        yield "gram", features.T @ features
        yield "target", features.T @ (batch["label"].to_numpy() - base_rate)

    dim = 2 * feature_map.frequencies.shape[1]
    sums = sum_arrays(train_df, compute_partial_sums) or {
        "gram": np.zeros(dim * dim),
        "target": np.zeros(dim),
    }
    return sums["gram"].reshape(dim, dim), sums["target"]


def _fit_calibration(
    train_df: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    base_rate: float,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the calibration curve on leave-one-out ridge scores."""

    def compute_partial_sums(batch):
        features = feature_map(_to_feature_matrix(batch["statistics"]))
        labels = batch["label"].to_numpy()
        leverage = np.einsum("ij,ij->i", features @ gram_inverse, features)
        scores = labels - (labels - base_rate - features @ weights) / (1 - leverage)
        bins = np.searchsorted(_SCORE_EDGES, scores)
        for name, values in {
            "counts": None,
            "score_sums": scores,
            "label_sums": labels,
        }.items():
            yield name, np.bincount(bins, values, len(_SCORE_EDGES) + 1)

    sums = sum_arrays(train_df, compute_partial_sums)
    return (
        fit_isotonic_curve(**sums)
        if sums
        else (np.array([base_rate]), np.array([base_rate]))
    )


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(len(statistics), len(STATISTICS))
