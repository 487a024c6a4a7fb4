"""Tests for sketches, quantiles and models against exact results and holdout labels."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse import Between, LiveStar
from tallyhouse.analytics.queries import approx_rfm_cutpoints
from tallyhouse.definitions import with_warehouse_ctes
from tallyhouse.models import churn, clusters, queries
from tests.comparison import assert_matches_sql, connect, sort_rows, rows_of

RFM_SCHEMA = (
    "customer_id bigint, recency_days int, frequency bigint, monetary decimal(38,4)"
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(source_dir, sql):
    with connect(source_dir) as conn:
        return sort_rows(conn.sql(with_warehouse_ctes(sql)).fetchall())


def area_under_curve(scores, labels):
    positives = scores[labels][:, None]
    negatives = scores[~labels]
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def assert_converged(clustered, k):
    data = np.array([row[1:] for row in clustered.collect()], dtype=float)
    points = np.column_stack([data[:, 0], np.log1p(data[:, 1:3].clip(0))])
    points = (points - points.mean(0)) / np.where(
        np.ptp(points, 0) > 0, points.std(0), 1
    )
    labels = data[:, 3].astype(int)
    assert set(labels) == set(range(1, k + 1))

    centroids = np.array([points[labels == n].mean(0) for n in range(1, k + 1)])
    nearest_labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(1) + 1
    assert (nearest_labels == labels).mean() >= 0.99
    mean_spends = [data[labels == n, 2].mean() for n in range(1, k + 1)]
    assert mean_spends == sorted(mean_spends, reverse=True)


def test_cutpoints_are_observed_values_within_rank_tolerance(spark, source_dir):
    cutpoints = approx_rfm_cutpoints(spark, source_dir).collect()
    assert len(cutpoints) == 12
    for cutpoint in cutpoints:
        rows = run_reference_sql(
            source_dir, f"SELECT {cutpoint.metric_name} FROM customer_figures"
        )
        values = [value for (value,) in rows]
        rank = cutpoint.percent_point / 100 * len(values)
        tolerance = 1 + len(values) / 1000
        assert cutpoint.customers == len(values)
        assert cutpoint.cut_value in values
        assert sum(value < cutpoint.cut_value for value in values) <= rank + tolerance
        assert sum(value <= cutpoint.cut_value for value in values) >= rank - tolerance


def test_clusters_converge_and_cover_all_buyers(spark, source_dir):
    clustered = queries.rfm_clusters(spark, source_dir)
    assert_converged(clustered, k=5)
    all_buyers_sql = with_warehouse_ctes("SELECT * FROM customer_figures")
    assert_matches_sql(clustered.drop("cluster_no"), all_buyers_sql, source_dir)


@pytest.mark.parametrize("distinct_points", [1, 3, 5, 6])
def test_duplicate_points_produce_no_empty_clusters(spark, distinct_points):
    spends = [0] * 2000 + list(range(distinct_points))
    rfm_df = spark.createDataFrame(
        [(i, 9, 1, Decimal(spend)) for i, spend in enumerate(spends)], RFM_SCHEMA
    )
    assert_converged(clusters.cluster_customers(rfm_df), k=min(5, distinct_points))


def test_clustering_recovers_from_poor_initial_centroids(spark, monkeypatch):
    rfm_df = spark.createDataFrame(
        [(i, i % 7, 1 + i % 3, Decimal(i)) for i in range(60)], RFM_SCHEMA
    )
    monkeypatch.setattr(
        clusters, "_fit_centres", lambda *_: [[0.0, 0.0, 0.0], [99.0, 99.0, 99.0]]
    )
    assert_converged(clusters.cluster_customers(rfm_df), k=5)


def test_churn_scores_auc_and_calibration_on_holdout_year(spark, sample_dir):
    features = queries.churn_features(spark, sample_dir)
    holdout = features.where("calendar_year = 2013").drop("churned")
    scored = (
        queries.churn_scores(spark, sample_dir)
        .join(holdout, "customer_id", "full")
        .toPandas()
    )
    labels = scored.churned.to_numpy(bool)
    probabilities = scored.churn_probability.to_numpy()
    assert ((probabilities > 0) & (probabilities < 1)).all()
    baseline_auc = area_under_curve(scored.recency_days.to_numpy(), labels)
    assert area_under_curve(probabilities, labels) >= baseline_auc - 0.01
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.08)


def test_churn_scores_do_not_leak_future_data(spark, sample_dir):
    def compute_scores(star):
        scored = churn.churn_scores(
            churn.churn_features(star, date(2014, 12, 31)), 2013
        )
        return [
            row.churn_probability for row in scored.orderBy("customer_id").collect()
        ]

    star = LiveStar.over(spark, sample_dir)
    assert compute_scores(
        star.slice(full_date=Between.years(2010, 2013))
    ) == pytest.approx(compute_scores(star))


def test_churn_scores_with_insufficient_training_data(spark, shop, as_source):
    shop.order("2013-05-01", 10)
    assert rows_of(queries.churn_scores(spark, as_source(shop).folder)) == [
        (1, 0.5, True)
    ]
    shop.order("2012-05-01", 10)
    assert rows_of(queries.churn_scores(spark, as_source(shop).folder)) == [
        (1, 0.0, True)
    ]


def test_churn_label_is_null_until_following_year_ends(spark, sample_dir):
    features = churn.churn_features(
        LiveStar.over(spark, sample_dir), date(2014, 12, 30)
    )
    assert (
        features.where("churned IS NULL").agg(F.min("calendar_year")).first()[0] == 2013
    )
