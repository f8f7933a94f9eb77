"""K-means clustering on array columns."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    expr,
    from_json,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

# Distances below this threshold are treated as floating-point rounding error.
DISTANCE_TOLERANCE = 1e-12


def kmeans(points: DataFrame, id_col: str, vector_col: str, k: int) -> DataFrame:
    """Cluster the points and add `cluster_no` and `centre_distance` columns.

    Centroids are initialised with Spark's k-means|| on all points, then refined with Lloyd's
    algorithm until convergence. An empty cluster is reseeded with the point farthest from its
    assigned centroid. Clusters are numbered from 1 in order of their smallest id. Fewer than `k`
    distinct points produce fewer than `k` clusters.
    """
    if points.isEmpty():
        return points.withColumns({"cluster_no": lit(1), "centre_distance": lit(0.0)})
    features = points.select(array_to_vector(col(vector_col)).alias("features"))
    centroids = np.array(KMeans(k=max(k, 2), seed=0).fit(features).clusterCenters()[:k])
    mean = expr(
        f"array({', '.join(f'avg({vector_col}[{i}])' for i in range(centroids.shape[1]))})"
    )
    farthest = F.max(struct("centre_distance", vector_col))
    while True:
        distances = points.withColumn(
            "_distances", _centroid_distances(col(vector_col), centroids)
        )
        min_distance = array_min("_distances")
        assigned = distances.withColumns(
            {
                "cluster_no": array_position("_distances", min_distance).cast("int"),
                "centre_distance": min_distance,
            }
        ).drop("_distances")
        clusters = assigned.groupBy("cluster_no").agg(F.min(id_col), mean, farthest)
        _, means, outliers = zip(*sorted(clusters.drop("cluster_no").collect()))
        max_distance, outlier = max(outliers)
        means = np.array(
            [*means, outlier][:k] if max_distance > DISTANCE_TOLERANCE else means
        )
        if means.shape == centroids.shape and np.allclose(
            means, centroids, 1e-10, DISTANCE_TOLERANCE
        ):
            return assigned
        centroids = means


def _centroid_distances(vector: Column, centroids: np.ndarray) -> Column:
    def distance(centroid: Column) -> Column:
        squared_diffs = zip_with(vector, centroid, lambda x, y: (x - y) ** 2)
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    return transform(
        from_json(lit(str(centroids.tolist())), "array<array<double>>"), distance
    )
