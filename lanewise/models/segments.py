"""Sender segmentation using k-means on transfer frequency, mean amount and failure rate."""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    max_by,
    rint,
    stddev_pop,
    struct,
)

from lanewise.functions.columns import alias_columns, build_struct
from lanewise.functions.numbers import FLOAT_TOLERANCE
from lanewise.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Initialisations are compared on a grid of 17 x 17 x 17 cells, each half a standard deviation wide.
GRID_STEP, GRID_REACH = 0.5, 8
NUM_INITIALIZATIONS = 8
MAX_PASSES = 100
# The fit has converged when at most this fraction of senders changes cluster in an iteration.
CONVERGENCE_TOLERANCE = 0.01

_FEATURE_EXPRESSIONS = {
    "frequency": "ln(transfers)",
    "size": "ln(mean_amount_usd)",
    "failures": "failure_share",
}

Centroids = list[list[float]]


def segment_senders(facts: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return one row per sender with its behaviour metrics and its ``segment``, numbered from 1.

    Senders are first binned into a coarse, fixed-size grid, where trying several initialisations is cheap. The
    best centroids are then refined on the individual senders, which takes a few passes rather than dozens.
    """
    senders = materialize(
        facts.filter("sender_id IS NOT NULL AND amount_is_valid AND amount_usd > 0")
        .groupBy("sender_id")
        .agg(
            count("*").alias("transfers"),
            avg("amount_usd").alias("mean_amount_usd"),
            expr("avg(int(is_failed)) AS failure_share"),
        )
    )
    points = _standardise_features(senders)
    grid = _aggregate_to_grid(points).collect()
    if not grid:
        return senders.withColumn("segment", lit(1))
    cell_means, weights = (
        np.array([cell[name] for cell in sorted(grid)]) for name in ("mean", "members")
    )
    centroids = _refine_centroids(
        points, _init_centroids(cell_means, weights, num_segments), num_segments
    )
    return points.select(
        *senders.columns, (_nearest_centroid(centroids)["index"] + 1).alias("segment")
    )


def _standardise_features(senders: DataFrame) -> DataFrame:
    """Add feature columns scaled to zero mean and unit variance. Constant features are set to 0."""
    unscaled = senders.withColumns(
        {name: expr(expression) for name, expression in _FEATURE_EXPRESSIONS.items()}
    )
    moments = unscaled.agg(
        *(
            array(avg(name), stddev_pop(name)).alias(name)
            for name in _FEATURE_EXPRESSIONS
        )
    ).first()
    scaled = {
        name: (
            (col(name) - mean) / stddev
            if stddev and stddev > FLOAT_TOLERANCE
            else lit(0.0)
        )
        for name, (mean, stddev) in moments.asDict().items()
    }
    return unscaled.withColumns(scaled)


def _aggregate_to_grid(points: DataFrame) -> DataFrame:
    """Return the count and mean of the points in each grid cell; the outermost cells are unbounded."""
    bin_indices = (
        greatest(least(rint(col(name) / GRID_STEP), lit(GRID_REACH)), lit(-GRID_REACH))
        for name in _FEATURE_EXPRESSIONS
    )
    return points.groupBy(*bin_indices).agg(*_count_and_mean_aggregates())


def _count_and_mean_aggregates() -> list[Column]:
    return alias_columns(
        {"members": count("*"), "mean": array(*map(avg, _FEATURE_EXPRESSIONS))}
    )


def _refine_centroids(
    points: DataFrame, centroids: Centroids, num_segments: int
) -> Centroids:
    """Run Lloyd's algorithm on all points and return the centroids, logging a warning if it does not converge."""
    prev_centroids = None
    for _ in range(MAX_PASSES):
        is_reassigned = (
            col("nearest.index") != _nearest_centroid(prev_centroids)["index"]
            if prev_centroids
            else lit(True)
        )
        aggregates = (
            *_count_and_mean_aggregates(),
            count_if(is_reassigned).alias("moved"),
        )
        assignments = points.withColumn("nearest", _nearest_centroid(centroids))
        clusters = sorted(
            assignments.groupBy("nearest.index").agg(*aggregates).collect()
        )
        means = [cluster.mean for cluster in clusters]
        new_centroid = (
            _find_farthest_point(assignments) if len(means) < num_segments else None
        )
        num_reassigned, num_points = (
            sum(cluster[name] for cluster in clusters) for name in ("moved", "members")
        )
        if new_centroid:
            prev_centroids = None
            centroids = [*means, new_centroid]
        elif num_reassigned <= CONVERGENCE_TOLERANCE * num_points:
            return prev_centroids
        else:
            prev_centroids, centroids = centroids, means
    logger.warning("The segments had not settled after %d passes", MAX_PASSES)
    return centroids


def _find_farthest_point(assignments: DataFrame) -> list[float] | None:
    """Return the point farthest from its centroid to seed an empty cluster, or None if all lie on their centroids."""
    candidates = assignments.filter(col("nearest.distance") > FLOAT_TOLERANCE)
    return candidates.agg(
        max_by(array(*_FEATURE_EXPRESSIONS), struct("nearest.distance", "sender_id"))
    ).first()[0]


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and that centroid's ``index``."""

    def squared_distance(centroid: list[float]) -> Column:
        terms = (
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(_FEATURE_EXPRESSIONS, centroid, strict=True)
        )
        return expr(" + ".join(terms))

    return array_min(
        array(
            *(
                build_struct(distance=squared_distance(centroid), index=index)
                for index, centroid in enumerate(centroids)
            )
        )
    )


def _init_centroids(
    cell_means: np.ndarray, weights: np.ndarray, num_segments: int
) -> Centroids:
    """Return the lowest-inertia centroids from several weighted k-means++ grid runs, sorted for stable numbering."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return np.stack(
            [((cell_means - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    def run_kmeans() -> list[np.ndarray]:
        centroids = [rng.choice(cell_means, p=weights / weights.sum())]
        while len(centroids) < min(num_segments, len(cell_means)):
            costs = weights * squared_distances(centroids).min(axis=0)
            centroids.append(rng.choice(cell_means, p=costs / costs.sum()))
        for _ in range(25):
            labels = squared_distances(centroids).argmin(axis=0)
            centroids = [
                np.average(cell_means, axis=0, weights=weights * (labels == label))
                for label in np.unique(labels)
            ]
        return centroids

    best_centroids = min(
        (run_kmeans() for _ in range(NUM_INITIALIZATIONS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=0),
    )
    return sorted(centroid.tolist() for centroid in best_centroids)
