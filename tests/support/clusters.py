"""Assertions for the correctness and quality of weighted location clustering."""

from collections.abc import Mapping

import numpy as np


def assert_valid_clusters(
    rows: list[dict],
    weights: Mapping[tuple, int],
    k: int,
    max_unexplained_ratio: float = 0.1,
) -> None:
    assert sorted(
        ((row["longitude"], row["latitude"]), row["ping_count"]) for row in rows
    ) == sorted(weights.items())
    centroids = {
        (row["cluster_id"], row["centre_longitude"], row["centre_latitude"])
        for row in rows
    }
    assert sorted(cluster_id for cluster_id, _, _ in centroids) == list(
        range(min(k, len(rows)))
    )
    if not rows:
        return
    centroid_coords = np.array(sorted(centroids))[:, 1:]
    points = np.array([(row["longitude"], row["latitude"]) for row in rows])
    ping_counts, cluster_ids = (
        np.array([row[column] for row in rows])
        for column in ("ping_count", "cluster_id")
    )

    distances = np.linalg.norm(points[:, None] - centroid_coords[None], axis=2)
    assigned_distances = distances[np.arange(len(rows)), cluster_ids]
    assert (assigned_distances <= distances.min(axis=1) + 1e-6).all()
    for cluster_id, centroid in enumerate(centroid_coords):
        mask = cluster_ids == cluster_id
        assert (
            np.linalg.norm(
                np.average(points[mask], axis=0, weights=ping_counts[mask]) - centroid
            )
            <= 0.01
        )
    total_sum_of_squares = ping_counts @ (
        (points - np.average(points, axis=0, weights=ping_counts)) ** 2
    ).sum(axis=1)
    assert (
        ping_counts @ assigned_distances**2
        <= max_unexplained_ratio * total_sum_of_squares
    )
