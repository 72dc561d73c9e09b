"""Cluster patients with k-means on their standardised typical vitals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardpulse.sources.scratch import materialise

# K-means is sensitive to initialisation, so fit several models and keep the lowest-cost one.
_NUM_INITS = 3
_MAX_ATTEMPTS = 10


def cluster_rows(
    df: DataFrame, feature_cols: Sequence[str], num_clusters: int = 6
) -> DataFrame:
    """Add a zero-based ``cluster_no``, using fewer clusters only if too few points are distinct."""
    points = _with_point(materialise(df), feature_cols)
    distinct_points = sorted(
        point for (point,) in points.select("point").distinct().take(num_clusters + 1)
    )
    if len(distinct_points) <= num_clusters:
        centroids = F.array(*map(F.lit, distinct_points)).cast("array<array<double>>")
        cluster_index = F.array_position(centroids, F.col("point")).cast("int") - 1
        return points.select(*df.columns, cluster_index.alias("cluster_no"))

    vectors = points.withColumn("features", array_to_vector("point"))
    models = list(islice(_fit_candidate_models(vectors, num_clusters), _NUM_INITS))
    if not models:
        raise RuntimeError(
            f"Found no {num_clusters} non-empty groups in {_MAX_ATTEMPTS} attempts"
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).select(*df.columns, "cluster_no")


def _fit_candidate_models(
    vectors: DataFrame, num_clusters: int
) -> Iterator[KMeansModel]:
    for seed in range(_MAX_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=300, tol=1e-3, predictionCol="cluster_no"
        )
        model = kmeans.fit(vectors)
        # A cluster can become empty during training.
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            yield model


def _with_point(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    stats = df.agg(
        *(
            F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c))
            for c in feature_cols
        )
    ).first()
    z_scores = (
        (F.col(column) - mean) / stddev if has_variance else F.lit(0.0)
        for column, (mean, stddev, has_variance) in zip(feature_cols, stats)
    )
    return df.withColumn("point", F.array(*z_scores))
