"""Shared k-means configuration for all jobs."""

from typing import Any

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame


def fit_clusters(
    points: DataFrame, count: int, seed: int = 1, **kmeans_params: Any
) -> KMeansModel:
    """Fit a k-means model with up to ``count`` clusters, on the ``features`` column by default.

    The solver is pinned because the one Spark may select automatically fails on data with fewer
    distinct points than clusters.
    """
    return KMeans(k=count, seed=seed, solver="row", **kmeans_params).fit(points)
