"""Entry points for running the customer models on a directory of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics.rfm import customer_figures
from tallyhouse.cube import LiveStar
from tallyhouse.defaults import AS_OF
from tallyhouse.models import churn, clusters


def churn_features(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each customer's year-end features and whether they churned the following year."""
    return churn.churn_features(LiveStar.over(spark, source_dir), as_of)


def churn_scores(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF, scored_year: int = 2013
) -> DataFrame:
    """Return the churn probability and actual label for each customer active in a holdout year."""
    return churn.churn_scores(churn_features(spark, source_dir, as_of), scored_year)


def rfm_clusters(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into five segments, as an alternative to rule-based segmentation."""
    return clusters.cluster_customers(
        customer_figures(LiveStar.over(spark, source_dir), as_of)
    )
