"""K-means with multiple restarts to reduce sensitivity to initialization.

Spark first summarizes all rows as a few dozen weighted centres. The restarts then run on that
fixed-size summary, so they need no additional pass over the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    from_json,
    lit,
    struct,
    transform,
    zip_with,
)

SUMMARY_CENTRES_PER_CLUSTER = 16
SUMMARY_PASSES = 3
NUM_STARTS = 40
MAX_ITERATIONS = 100
SEED = 7

# Round coordinates to this many decimals so that floating-point error from summation order
# cannot separate equal points.
DECIMALS = 9


def assign_clusters(df: DataFrame, point: Column, k: int, output_col: str) -> DataFrame:
    """Cluster the ``point`` arrays into at most ``k`` groups; add 0-based IDs as ``output_col``.

    ``df`` is scanned more than once, so it should be materialized.
    """
    if df.isEmpty():
        return df.withColumn(output_col, lit(0))
    point = transform(point, lambda coordinate: F.round(coordinate, DECIMALS))
    # The default solver fails when there are fewer distinct points than centres.
    kmeans = KMeans(
        k=k * SUMMARY_CENTRES_PER_CLUSTER,
        maxIter=SUMMARY_PASSES,
        seed=SEED,
        solver="row",
    )
    model = kmeans.fit(df.select(array_to_vector(point).alias("features")))
    summary = np.array(model.clusterCenters())
    weights = np.array(model.summary.clusterSizes[: len(summary)], dtype=float)
    centres = _fit_centres(summary[weights > 0], weights[weights > 0], k)
    return df.withColumn(output_col, _nearest_centre(point, centres))


def _fit_centres(points: np.ndarray, weights: np.ndarray, k: int) -> list[list[float]]:
    rng = np.random.default_rng(SEED)
    initializations = (
        _init_kmeans_plus_plus(points, weights, k, rng) for _ in range(NUM_STARTS)
    )
    runs = (
        _run_kmeans(points, weights, initial_centres)
        for initial_centres in initializations
    )
    _, centres = min(runs, key=lambda run: run[0])
    return sorted(centres.tolist())


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample k-means++ centres by weighted squared distance to the nearest one already chosen."""
    centre_indices: list[int] = []
    sampling_weights = weights
    while len(centre_indices) < k and sampling_weights.sum() > 0:
        centre_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[centre_indices]
        ).min(axis=1)
    return points[centre_indices]


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd's algorithm for up to ``MAX_ITERATIONS``; return the cost and centres."""
    for _ in range(MAX_ITERATIONS):
        labels = _squared_distances(points, centres).argmin(axis=1)
        masks = [labels == cluster for cluster in np.unique(labels)]
        new_centres = np.array(
            [np.average(points[m], axis=0, weights=weights[m]) for m in masks]
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return float(weights @ _squared_distances(points, centres).min(axis=1)), centres


def _nearest_centre(point: Column, centres: list[list[float]]) -> Column:
    def distance_with_index(centre: Column, index: Column) -> Column:
        squared_diffs = zip_with(point, centre, lambda x, y: F.pow(x - y, 2))
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(squared_distance.alias("distance"), index.alias("number"))

    centres_col = from_json(lit(str(centres)), "array<array<double>>")
    return array_min(transform(centres_col, distance_with_index))["number"]
