"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.errors import WarehouseError
from tallyhouse.sources.store import materialize

# Clustering has converged when at most this fraction of customers is closer to another centroid.
MAX_MISASSIGNED_FRACTION = 0.01
MAX_CONVERGENCE_ITERATIONS = 100

Centroids = Sequence[Sequence[float]]


def cluster_customers(rfm_metrics: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Add ``cluster_no`` to customer RFM metrics, numbered from 1 by descending mean spend.

    Produces ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.
    """
    customers = materialize(rfm_metrics, "rfm-figures")
    features = _standardised_features(customers)
    if features is None:
        return customers.withColumn("cluster_no", F.lit(1))
    points = customers.withColumn("point", features)
    centroids, clusters = _refine_clusters(points, _fit_centres(points, k, seed), k)

    ids_by_spend = [
        row.cluster for row in sorted(clusters, key=lambda row: -row.mean_spend)
    ]
    cluster_no = F.array_position(
        F.lit(ids_by_spend), _nearest_centroid_index(centroids)
    ).cast("int")
    return points.select(*rfm_metrics.columns, cluster_no.alias("cluster_no"))


def _standardised_features(customers: DataFrame) -> Column | None:
    """Return an array of the three RFM z-scores, or ``None`` if no feature has any variance.

    Order counts and spend are long-tailed, so they are log-transformed first.
    """
    features = [
        F.col("recency_days").cast("double"),
        F.log1p("frequency"),
        F.log1p(F.greatest("monetary", F.lit(0))),
    ]
    stats = customers.agg(
        *[F.array(F.avg(x), F.stddev_pop(x)) for x in features]
    ).collect()[0]
    if not any(stddev for _, stddev in stats):
        return None
    scaled = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]
    return F.array(*scaled)


def _fit_centres(points: DataFrame, k: int, seed: int) -> Centroids:
    vectors = points.select(array_to_vector("point").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.01).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _refine_clusters(
    points: DataFrame, centroids: Centroids, k: int
) -> tuple[Centroids, list[Row]]:
    """Iterate until clusters are non-empty and converged, neither of which MLlib guarantees.

    The first iteration usually confirms both. Otherwise a cluster is split to replace an empty
    one, or the centroids are updated to the cluster means.
    """
    for _ in range(MAX_CONVERGENCE_ITERATIONS):
        assigned = points.withColumn("cluster", _nearest_centroid_index(centroids))
        clusters = _collect_cluster_stats(assigned)
        means = [row.mean for row in clusters]
        splittable = [row for row in clusters if row.lowest != row.highest]
        if len(clusters) < k and splittable:
            largest = max(splittable, key=lambda row: row.size)
            other_means = [row.mean for row in clusters if row is not largest]
            centroids = [largest.lowest, largest.highest, *other_means]
            continue
        num_misassigned = assigned.filter(
            F.col("cluster") != _nearest_cluster_id(clusters)
        ).count()
        if num_misassigned <= MAX_MISASSIGNED_FRACTION * sum(
            row.size for row in clusters
        ):
            return centroids, clusters
        centroids = means
    raise WarehouseError(
        f"the clusters did not settle in {MAX_CONVERGENCE_ITERATIONS} steps"
    )


def _collect_cluster_stats(assigned: DataFrame) -> list[Row]:
    clusters = assigned.groupBy("cluster").agg(
        F.expr("count(*) AS size"),
        F.expr("array(avg(point[0]), avg(point[1]), avg(point[2])) AS mean"),
        F.expr("min(point) AS lowest"),
        F.expr("max(point) AS highest"),
        F.expr("avg(monetary) AS mean_spend"),
    )
    return sorted(clusters.collect())


def _nearest_centroid_index(centroids: Centroids) -> Column:
    """Return the index of the centroid nearest to ``point``."""

    def squared_distance(centroid: Sequence[float]) -> str:
        deltas = [
            f"(point[{axis}] - ({value!r}D))" for axis, value in enumerate(centroid)
        ]
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    distances = ", ".join(map(squared_distance, centroids))
    return F.expr(
        f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
    )


def _nearest_cluster_id(clusters: Sequence[Row]) -> Column:
    return F.get(
        F.lit([row.cluster for row in clusters]),
        _nearest_centroid_index([row.mean for row in clusters]),
    )
