"""K-means clustering of customers on recency, frequency and spend (RFM).

Restarts help k-means avoid poor local optima, but each needs dozens of passes over the data. They
therefore run on data pre-aggregated to a fixed grid, and only the best result is refined on the
full dataset. The grid also makes the clusters independent of row order and partitioning.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftlab.session import materialize

_FEATURE_EXPRESSIONS = {
    "recency": "ln(weeks_since)",
    "frequency": "ln(1 + orders)",
    "spend": "ln(1 + greatest(round(gmv, 9), 0))",
}

# Cells are 0.25 standard deviations wide, with 12 on each side of the mean; outliers are clipped to
# the outermost cells. Three features give at most 25**3 cells, regardless of the customer count.
_CELLS_PER_STD = 4
_CELLS_PER_SIDE = 12
_RESTARTS = 10
_MAX_STEPS = 50
# Refinement stops when every centroid coordinate moves less than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.005


def behaviour_clusters(
    watchlist: DataFrame,
    num_clusters: int = 5,
    seed: int = 1,
    max_steps: int = _MAX_STEPS,
) -> DataFrame:
    """Assign a ``cluster_no`` to each customer in a churn watchlist; cluster 0 ordered most recently.

    Warns if the centroids have not converged after ``max_steps`` passes over the customers.
    """
    customers = materialize(
        watchlist.select("customer_id", "weeks_since", "orders", "gmv")
    )
    features = _standardize_features(customers)
    centroids = _refine_centroids(
        features,
        _init_centroids_from_grid(features, num_clusters, seed),
        num_clusters,
        max_steps,
    )
    return _assign_clusters(features, sorted(centroids.tolist())).select(
        *customers.columns, "cluster_no"
    )


def _standardize_features(customers: DataFrame) -> DataFrame:
    raw_features = customers.withColumns(
        {name: F.expr(sql) for name, sql in _FEATURE_EXPRESSIONS.items()}
    )
    feature_stats = raw_features.selectExpr(
        *(
            f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), NULL))"
            for name in _FEATURE_EXPRESSIONS
        )
    ).first()
    return raw_features.withColumns(
        {
            name: F.expr(f"({name} - {mean:.12e}) / {std:.12e}" if std else "0D")
            for name, (mean, std) in zip(_FEATURE_EXPRESSIONS, feature_stats)
        }
    )


def _centroid_sql() -> str:
    return (
        f"array({', '.join(f'round(avg({name}), 9)' for name in _FEATURE_EXPRESSIONS)})"
    )


def _init_centroids_from_grid(
    features: DataFrame, num_clusters: int, seed: int
) -> np.ndarray:
    max_index = _CELLS_PER_SIDE
    cell_keys = [
        F.expr(
            f"greatest(-{max_index}, least(rint({name} * {_CELLS_PER_STD}), {max_index}))"
        )
        for name in _FEATURE_EXPRESSIONS
    ]
    cell_stats = features.groupBy(*cell_keys).agg(
        F.expr(f"{_centroid_sql()} AS mean"), F.count("*").alias("n")
    )
    cells = sorted(cell_stats.select("mean", "n").collect())
    if not cells:
        return np.zeros((1, len(_FEATURE_EXPRESSIONS)))
    means = np.array([c.mean for c in cells])
    weights = np.array([c.n for c in cells], dtype=float)
    rng = np.random.default_rng(seed)
    runs = (
        _weighted_k_means(means, weights, num_clusters, rng) for _ in range(_RESTARTS)
    )
    return min(runs, key=lambda run: run[0])[1]


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm once with k-means++ initialization and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = points[:0], weights
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_MAX_STEPS):
        labels = squared_distances(centroids).argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        previous, centroids = centroids, member_weights @ points / member_weights.sum(
            axis=1, keepdims=True
        )
        if np.array_equal(previous, centroids):
            break
    return weights @ squared_distances(centroids).min(axis=1), centroids


def _refine_centroids(
    features: DataFrame, centroids: np.ndarray, num_clusters: int, max_steps: int
) -> np.ndarray:
    """Run Lloyd's algorithm on the full dataset, reseeding missing centroids at the farthest point."""
    farthest_sql = (
        f"max(struct(distance, array({', '.join(_FEATURE_EXPRESSIONS)}) AS point))"
    )
    for _ in range(max_steps):
        cluster_stats = sorted(
            _assign_clusters(features, centroids.tolist())
            .groupBy("cluster_no")
            .agg(
                F.expr(f"{_centroid_sql()} AS mean"),
                F.expr(f"{farthest_sql} AS farthest"),
            )
            .collect()
        )
        if not cluster_stats:
            break
        previous = centroids
        centroids = np.array([row.mean for row in cluster_stats])
        max_distance, farthest_point = max(row.farthest for row in cluster_stats)
        if len(centroids) < num_clusters and max_distance > 1e-12:
            centroids = np.vstack([centroids, farthest_point])
        elif (
            centroids.shape == previous.shape
            and np.abs(centroids - previous).max() < _CONVERGENCE_TOLERANCE
        ):
            break
    else:
        warnings.warn(
            f"The cluster centres have not settled in {max_steps} steps.", stacklevel=3
        )
    return centroids


def _assign_clusters(
    features: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the nearest centroid's index as ``cluster_no`` and the squared ``distance`` to it."""
    distances_sql = ", ".join(
        " + ".join(
            f"pow({name} - {coord!r}D, 2)"
            for name, coord in zip(_FEATURE_EXPRESSIONS, centroid)
        )
        for centroid in centroids
    )
    return features.withColumn(
        "distances", F.expr(f"array({distances_sql})")
    ).selectExpr(
        "*",
        "array_min(distances) AS distance",
        "int(array_position(distances, array_min(distances))) - 1 AS cluster_no",
    )
