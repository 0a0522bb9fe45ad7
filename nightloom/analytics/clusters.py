"""Activity areas: weighted k-means over the positions that the app reports."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, expr

from nightloom.folders import new_checkpoint_path, materialize

_NUM_INITIALIZATIONS = 3
_MAX_ITERATIONS = 100


def count_pings_by_position(pings: DataFrame) -> DataFrame:
    """Return ``ping_count`` per valid ``longitude`` and ``latitude``, excluding (0, 0), which devices send without a GPS fix."""
    coordinates = pings.filter("size(geo.coordinates) = 2").selectExpr(
        "get(geo.coordinates, 0) AS longitude", "get(geo.coordinates, 1) AS latitude"
    )
    is_valid = "abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude <> 0 OR latitude <> 0)"
    return (
        coordinates.filter(is_valid)
        .groupBy("longitude", "latitude")
        .agg(expr("count(*) AS ping_count"))
    )


def cluster_positions(
    positions: DataFrame, k: int, tolerance: float = 1e-3, seed: int = 0
) -> DataFrame:
    """Add ``cluster_id``, ``centre_longitude`` and ``centre_latitude`` to distinct weighted positions.

    Every position is assigned to its nearest centroid, no cluster is empty, and each centroid is within ``tolerance``
    degrees of its cluster's weighted mean. With ``k`` or fewer positions, each gets its own cluster.
    """
    positions = materialize(
        positions, new_checkpoint_path(positions.sparkSession, "positions")
    )
    if (
        len(first_positions := positions.select("longitude", "latitude").take(k + 1))
        <= k
    ):
        return _assign_clusters(
            positions, np.array(sorted(first_positions) or [(0.0, 0.0)])
        ).drop("distance")

    points = positions.select(
        array_to_vector(array("longitude", "latitude")).alias("features"), "ping_count"
    )
    kmeans = KMeans(
        k=k, weightCol="ping_count", tol=tolerance / 2, maxIter=_MAX_ITERATIONS
    )
    models = [
        kmeans.setSeed(seed + seed_offset).fit(points)
        for seed_offset in range(_NUM_INITIALIZATIONS)
    ]
    centroids = np.array(
        min(models, key=lambda model: model.summary.trainingCost).clusterCenters()
    )

    # Spark may stop early or leave a cluster empty, so check its result and keep iterating if needed.
    for _ in range(_MAX_ITERATIONS):
        assignments = _assign_clusters(positions, centroids)
        new_centroids = _compute_centroids(assignments, k)
        if (
            len(centroids) == k
            and new_centroids.shape == centroids.shape
            and np.abs(new_centroids - centroids).max() <= tolerance / 2
        ):
            return assignments.drop("distance")
        centroids = (
            new_centroids
            if len(new_centroids) == k
            else _add_farthest_centroid(assignments, new_centroids)
        )
    raise RuntimeError(f"the clusters did not settle within {_MAX_ITERATIONS} steps")


_WEIGHTED_MEAN = (
    "sum(longitude * ping_count) / sum(ping_count) AS longitude",
    "sum(latitude * ping_count) / sum(ping_count) AS latitude",
)


def _assign_clusters(positions: DataFrame, centroids: np.ndarray) -> DataFrame:
    longitudes, latitudes = (
        [f"{float(value)!r}D" for value in axis] for axis in centroids.T
    )
    distances = [
        f"pow(longitude - ({x}), 2) + pow(latitude - ({y}), 2)"
        for x, y in zip(longitudes, latitudes)
    ]
    with_distances = positions.withColumn(
        "distances", expr(f"array({', '.join(distances)})")
    )
    nearest_index = "CAST(array_position(distances, array_min(distances)) - 1 AS INT)"
    return with_distances.selectExpr(
        *positions.columns,
        f"{nearest_index} AS cluster_id",
        f"array({', '.join(longitudes)})[{nearest_index}] AS centre_longitude",
        f"array({', '.join(latitudes)})[{nearest_index}] AS centre_latitude",
        "array_min(distances) AS distance",
    )


def _compute_centroids(assignments: DataFrame, k: int) -> np.ndarray:
    """Return the weighted mean of each non-empty cluster, ordered by cluster id."""
    means = assignments.groupBy("cluster_id").agg(*map(expr, _WEIGHTED_MEAN)).collect()
    return np.array(sorted(means))[:k, 1:]


def _add_farthest_centroid(assignments: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Add a centroid at the position farthest from its assigned centroid."""
    (farthest,) = (
        assignments.orderBy(desc("distance"), "longitude", "latitude")
        .select("longitude", "latitude")
        .take(1)
    )
    return np.vstack([centroids, farthest])
