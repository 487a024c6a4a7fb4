"""Test the kernel quality classifier against its closed-form solution and on held-out data."""

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality import FourierFeatures, QualityModel, fit_isotonic_curve
from tallyhouse.llm.statistics import STATISTICS, text_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, table


def test_text_statistics_match_expected_values(spark):
    docs = documents(spark, [(0, "Go go go home!\n#1"), (1, None), (2, "home! #1")])
    rows = sorted(docs.coalesce(1).select("doc_id", text_statistics("text")).collect())
    stats = dict(zip(STATISTICS, rows[0][1], strict=True))
    log_stats = [stats.pop("word_count"), stats.pop("word_length")]
    assert np.expm1(log_stats) == pytest.approx([5, 2.6])
    byte_ratios = np.array([9, 1, 1, 3, 1, 0, 1, 1]) / 17
    word_ratios = np.array([4, 2, 2, 1, 2]) / 5
    assert np.square(list(stats.values())) == pytest.approx(
        [*byte_ratios, *word_ratios]
    )
    assert rows[1][1] == [0] * len(STATISTICS)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((30, 4))
    features = FourierFeatures.draw(
        np.zeros(4), np.ones(4), 8192, bandwidth=2.0, seed=0
    )(points)
    squared_distances = np.square(points[:, None] - points).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.05
    )


def test_isotonic_fit_pools_decreasing_bins():
    counts, scores, labels = np.array(
        [[2, 0, 2, 6, 1], [0, 0, 2, 12, 3], [0, 0, 2, 2, 1.0]]
    )
    assert np.array(fit_isotonic_curve(counts, scores, labels)).tolist() == [
        [0, 1.75, 3],
        [0, 0.5, 1],
    ]


def test_fit_solves_ridge_normal_equations_and_learns_circular_boundary(spark):
    points = np.zeros((900, len(STATISTICS)))
    points[:, :2] = np.random.default_rng(2).standard_normal((900, 2))
    labels = (np.linalg.norm(points, axis=1) < 1.1).astype(int)
    rows = list(zip(points.tolist(), labels.tolist(), strict=True))
    schema = {"statistics": pa.list_(pa.float64()), "label": pa.int32()}
    invalid_rows = [(rows[0][0], None), (rows[0][0], 7), (None, 1)]
    train_df = table(spark, rows[:600] + invalid_rows, **schema)
    model = QualityModel.fit(
        train_df, "statistics", "label", features=64, bandwidth=1.0, ridge=0.1
    )

    features = model.features(points[:600])
    residuals = labels[:600] - labels[:600].mean() - features @ model.weights
    assert features.T @ residuals == pytest.approx(0.1 * model.weights, abs=1e-8)
    scored = (
        table(spark, rows[600:], **schema)
        .select("label", model.score("statistics"))
        .collect()
    )
    assert np.mean([(score >= 0.5) == label for label, score in scored]) > 0.95


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([1], 1.0), ([0, 0, None], 0.0)]
)
def test_scores_edge_case_texts_with_degenerate_training_data(spark, labels, expected):
    train_df = table(
        spark, [("same", n) for n in labels], text=pa.string(), label=pa.int32()
    )
    model = QualityModel.fit(train_df, text_statistics("text"), "label", features=16)
    score = model.score(text_statistics("text"))
    docs = documents(spark, enumerate([*EDGE_CASE_TEXTS, random_text(1, 50_000)]))
    assert [row[0] for row in docs.select(score).collect()] == [expected] * (
        len(EDGE_CASE_TEXTS) + 1
    )
    assert documents(spark, []).select(score).collect() == []


def test_held_out_accuracy_and_calibration_on_sample_data(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    eval_df = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    y_true, y_pred, scores = np.array(
        eval_df.select("quality", "predicted", "score").collect()
    ).T
    assert np.mean(y_true == y_pred) > 0.96
    assert np.mean(np.square(scores - y_true)) < 0.03
