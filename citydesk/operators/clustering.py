"""K-means clustering of coordinates with multiple restarts, selecting the lowest-cost fit on the full dataset."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions.chance import SEED
from citydesk.session import (
    fixed_layout,
    run_in_parallel,
    materialize,
    materialize_columns,
)

AXES = ("longitude", "latitude")
MAX_ITERATIONS = 300
# A restart has converged once no centroid moves by more than this many standard deviations.
TOLERANCE = 1e-3
# Each restart caches its own copy of the input. Above this many distinct points, aggregate to a grid first.
MAX_PLACES = 200_000

Point = tuple[float, float]


@dataclass(frozen=True)
class Clustering:
    """Sorted (longitude, latitude) centroids and the standard deviations used to scale distances."""

    centres: tuple[Point, ...]
    deviations: Point

    def centre(self, axis: str) -> Column:
        """Return the centroid coordinate along ``axis`` for each row's ``cluster_id``."""
        return F.lit([centroid[AXES.index(axis)] for centroid in self.centres]).cast(
            "array<double>"
        )[F.col("cluster_id")]

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the nearest centroid's ``cluster_id`` and the squared standardized distance to it as ``cost``."""
        distances = F.array(
            *[self._squared_distance(centroid) for centroid in self.centres]
        ).cast("array<double>")
        cost = F.array_min(distances)
        return points.withColumns(
            {
                "cluster_id": (F.array_position(distances, cost) - 1).cast("int"),
                "cost": cost,
            }
        )

    def _squared_distance(self, centroid: Point) -> Column:
        x, y = (
            (F.col(axis) - coord) / stddev
            for axis, coord, stddev in zip(AXES, centroid, self.deviations)
        )
        return x * x + y * y


def fit_clusters(
    points: DataFrame, k: int = 8, starts: int = 10, seed: int = SEED
) -> Clustering:
    """Fit ``k`` clusters on ``latitude`` and ``longitude``, or one per distinct point if there are fewer than ``k``."""
    stddev_exprs = [
        F.when(F.min(axis) < F.max(axis), F.stddev_pop(axis)).otherwise(1.0)
        for axis in AXES
    ]
    stats = points.agg(
        F.struct(*stddev_exprs), F.approx_count_distinct(F.xxhash64(*AXES))
    ).first()
    stddevs, n_distinct = tuple(stats[0]), stats[1]
    if n_distinct == 0:
        return Clustering((), stddevs)

    scaled_cols = [
        (F.col(axis) / stddev).alias(axis) for axis, stddev in zip(AXES, stddevs)
    ]
    if n_distinct <= MAX_PLACES:
        point_counts = materialize(points.groupBy(*AXES).count())
        centroids = _cheapest(
            _fit_kmeans_restarts(point_counts, scaled_cols, k, starts, seed),
            min(k, point_counts.count()),
        ).clusterCenters()
    else:
        standardized = materialize_columns(points.select(scaled_cols))
        grid_models = _fit_kmeans_restarts(
            _aggregate_to_grid(standardized, k), list(map(F.col, AXES)), k, starts, seed
        )
        centroids = _refine_and_select_best(
            standardized, [model.clusterCenters() for model in grid_models], k
        )
    return Clustering(
        tuple(sorted(tuple((centroid * stddevs).tolist()) for centroid in centroids)),
        stddevs,
    )


def _fit_kmeans_restarts(
    places: DataFrame, feature_cols: list[Column], k: int, starts: int, seed: int
) -> list[KMeansModel]:
    vectors = array_to_vector(F.array(*feature_cols))
    weighted = materialize(
        fixed_layout(places, places.count(), *AXES).select(
            vectors.alias("features"), "count"
        )
    )
    # Each initialization step adds at least one centroid, so ``k`` steps are enough even with very few points.
    make_estimator = partial(
        KMeans,
        k=k,
        initSteps=k,
        weightCol="count",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        solver="row",
    )
    fit_tasks = [
        partial(make_estimator(seed=seed + restart).fit, weighted)
        for restart in range(starts)
    ]
    return run_in_parallel(places.sparkSession, fit_tasks, starts)


def _aggregate_to_grid(points: DataFrame, k: int) -> DataFrame:
    """Count standardized points per grid cell, refining the grid until enough cells are occupied."""
    cell_size = 2.0**-5
    while True:
        cells = materialize(
            points.groupBy(
                *[
                    (F.rint(F.col(axis) / cell_size) * cell_size).alias(axis)
                    for axis in AXES
                ]
            ).count()
        )
        if cells.count() >= max(k, MAX_PLACES // 64):
            return cells
        cell_size /= 8


def _refine_and_select_best(
    points: DataFrame, starts: list[list[np.ndarray]], k: int
) -> np.ndarray:
    """Run Lloyd's algorithm on the full dataset and return the lowest-cost centroids. All restarts share each scan."""
    active = [np.array(centroids) for centroids in starts if len(centroids) == k]
    finished = []
    for iteration in range(1, MAX_ITERATIONS + 1):
        current, active = active, []
        for centroids, totals in zip(
            current, _cluster_totals(points, current) if current else ()
        ):
            sizes = totals[:, :1]
            means = np.where(sizes > 0, totals[:, 2:] / np.maximum(sizes, 1), centroids)
            has_converged = np.linalg.norm(means - centroids, axis=1).max() <= TOLERANCE
            if not has_converged and iteration < MAX_ITERATIONS:
                active.append(means)
            elif sizes.all():
                finished.append((totals[:, 1].sum(), has_converged, means))
    if not finished:
        raise RuntimeError(f"No start of k-means ended with {k} clusters.")
    _, has_converged, centroids = min(finished, key=lambda result: result[0])
    if not has_converged:
        raise RuntimeError(
            f"The best start of k-means has not converged after {MAX_ITERATIONS} iterations."
        )
    return centroids


def _cluster_totals(points: DataFrame, starts: list[np.ndarray]) -> np.ndarray:
    """Return the point count, total cost and coordinate sums for each restart and cluster."""
    centroids = np.array(starts)
    n_restarts, k, _ = centroids.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_restarts, k, 4))
        for batch in batches:
            x, y = (column.to_numpy() for column in batch.columns)
            for restart_totals, restart_centroids in zip(totals, centroids):
                nearest, cost = np.zeros(len(x), np.int32), np.full(len(x), np.inf)
                for cluster_id, (centroid_x, centroid_y) in enumerate(
                    restart_centroids
                ):
                    distance = (x - centroid_x) ** 2 + (y - centroid_y) ** 2
                    nearest = np.maximum(
                        nearest, (distance < cost) * np.int32(cluster_id)
                    )
                    cost = np.minimum(cost, distance)
                restart_totals += np.column_stack(
                    [np.bincount(nearest, weights, k) for weights in (None, cost, x, y)]
                )
        yield pa.record_batch(
            {"place": np.arange(totals.size), "total": totals.ravel()}
        )

    total_rows = (
        points.mapInArrow(aggregate_partition, "place long, total double")
        .groupBy("place")
        .sum("total")
        .collect()
    )
    return np.array([total for _, total in sorted(total_rows)]).reshape(
        n_restarts, k, 4
    )


def _cheapest(models: list[KMeansModel], n_clusters: int) -> KMeansModel:
    for model in sorted(models, key=lambda model: model.summary.trainingCost):
        if model.summary.numIter >= MAX_ITERATIONS:
            raise RuntimeError(
                f"The best start of k-means has not converged after {MAX_ITERATIONS} iterations."
            )
        if sum(map(bool, model.summary.clusterSizes)) == n_clusters:
            return model
    raise RuntimeError(f"No start of k-means ended with {n_clusters} clusters.")
