import numpy as np
import pandas as pd
import pytest

from citydesk.demand.territory import assign_hot_spots, hot_spots
from citydesk.jobs.demand import find_hot_spots
from citydesk.operators import clustering
from tests.support import to_pandas

COORDINATE_COLUMNS = ["longitude", "latitude"]


def cluster(spark, points):
    points_df = spark.createDataFrame(
        [(0, *map(float, point)) for point in points],
        "request_id int, longitude double, latitude double",
    )
    return to_pandas(hot_spots(assign_hot_spots(points_df))).sort_values("cluster_id")


def reference_kmeans_cost(points: np.ndarray, k: int, starts: int) -> float:
    """Return the lowest cost of standard k-means over `starts` random initializations."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(starts):
        centroids = rng.choice(np.unique(points, axis=0), k, replace=False)
        for _ in range(40):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points).groupby(distances.argmin(axis=1)).mean().to_numpy()
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_hot_spot_clustering_converges_and_assigns_every_point(
    rough, store, monkeypatch
):
    candidate_models = []
    original_cheapest = clustering._cheapest
    monkeypatch.setattr(
        clustering,
        "_cheapest",
        lambda models, k: candidate_models.extend(models)
        or original_cheapest(models, k),
    )
    clusters = to_pandas(find_hot_spots(rough, store)).sort_values("cluster_id")
    assignments = to_pandas(store.read("request_clusters"))
    stddev = assignments[COORDINATE_COLUMNS].std(ddof=0).to_numpy()
    points = assignments[COORDINATE_COLUMNS].to_numpy() / stddev
    distances = (
        (points[:, None] - clusters[COORDINATE_COLUMNS].to_numpy() / stddev) ** 2
    ).sum(axis=2)

    assert clusters.cluster_id.tolist() == list(range(8))
    assert clusters.longitude.is_monotonic_increasing
    assert (assignments.cluster_id == distances.argmin(axis=1)).all()
    assert clusters.n_points.tolist() == np.bincount(assignments.cluster_id).tolist()
    assert clusters[COORDINATE_COLUMNS].to_numpy() == pytest.approx(
        assignments.groupby("cluster_id")[COORDINATE_COLUMNS].mean().to_numpy(),
        abs=2e-4,
    )
    assert clusters.cost.sum() == pytest.approx(distances.min(axis=1).sum())
    assert clusters.cost.sum() < 1.05 * reference_kmeans_cost(points, 8, starts=15)
    assert len(candidate_models) == 10
    assert clusters.cost.sum() == pytest.approx(
        min(model.summary.trainingCost for model in candidate_models), rel=1e-4
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not converged"):
        cluster(spark, np.random.default_rng(0).normal((-43.5, -22.9), 0.05, (200, 2)))


def test_recovers_true_centroids_despite_skew_to_one_location(spark):
    rng = np.random.default_rng(5)
    true_centroids = np.array(
        [(-43.75 + 0.08 * n, -23.0 + 0.2 * (n % 2)) for n in range(8)]
    )
    points = [
        *(np.repeat(true_centroids, 100, axis=0) + rng.normal(0, 0.002, (800, 2))),
        *[true_centroids[3]] * 400,
    ]
    assert cluster(spark, points)[COORDINATE_COLUMNS].to_numpy() == pytest.approx(
        true_centroids, abs=0.001
    )


@pytest.mark.parametrize("n_distinct", [0, 1, 3, 9])
def test_cluster_count_is_capped_by_distinct_point_count(spark, n_distinct):
    points = [(-43.5 + 1e-7 * 5**n, -22.9) for n in range(n_distinct)] * 2
    clusters = cluster(spark, [*points, (float("nan"), -22.9), (0, 0)])
    assert (len(clusters), clusters.n_points.sum()) == (min(n_distinct, 8), len(points))


def test_large_input_initializes_on_grid_and_converges_to_exact_centroids(
    spark, monkeypatch
):
    monkeypatch.setattr(clustering, "MAX_PLACES", 1_000, raising=False)
    sizes = []
    original_fixed_layout = clustering.fixed_layout
    monkeypatch.setattr(
        clustering,
        "fixed_layout",
        lambda df, n, *key: sizes.append(n) or original_fixed_layout(df, n, *key),
    )
    true_centroids = np.array(
        [(-43.75 + 0.08 * n, -23.0 + 0.2 * (n % 2)) for n in range(8)]
    )
    points = true_centroids[:, None] + np.random.default_rng(5).normal(
        0, 0.002, (8, 500, 2)
    )
    clusters = cluster(spark, points.reshape(-1, 2))
    assert clusters[COORDINATE_COLUMNS].to_numpy() == pytest.approx(
        points.mean(axis=1), abs=1e-9
    )
    assert clusters.n_points.tolist() == [500] * 8 and max(sizes) < 1_000
