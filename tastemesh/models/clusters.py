"""K-means clustering of recipes by nutrition."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, avg, broadcast, col, lit

from tastemesh.functions.vectors import entries, squared_distance
from tastemesh.operators.nutrition import N_NUTRIENTS, standardise_nutrition
from tastemesh.storage.scratch import materialise_with_metrics


def cluster_by_nutrition(recipes: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """Return each recipe's k-means ``cluster_id`` and its ``squared_distance`` from the cluster centroid."""
    points, metrics = materialise_with_metrics(
        standardise_nutrition(recipes), top=F.max(array_max("vector"))
    )
    # If no z-score is positive, all vectors are identical, and k-means cannot be fitted to a single point.
    if metrics["top"]:
        points = points.withColumn("features", array_to_vector(col("vector")))
        points = (
            KMeans(k=k, seed=seed, maxIter=40, tol=1e-2, predictionCol="cluster_id")
            .fit(points)
            .transform(points)
        )
    else:
        points = points.withColumn("cluster_id", lit(0))
    centroids = points.groupBy("cluster_id").agg(
        array(*map(avg, entries("vector", N_NUTRIENTS))).alias("mean")
    )
    # Safe to broadcast: there are at most k centroids, regardless of catalogue size.
    return points.join(broadcast(centroids), "cluster_id").select(
        "recipe_id",
        "cluster_id",
        squared_distance("vector", "mean", N_NUTRIENTS).alias("squared_distance"),
    )
