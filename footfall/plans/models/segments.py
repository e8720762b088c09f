"""Behavioural segmentation of devices using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import DEVICE_COL
from footfall.sources.scratch import Scratch

_SESSION_FLAGS = {
    "view_sessions": "viewed",
    "add_sessions": "added",
    "order_sessions": "ordered",
}
_COUNT_COLUMNS = ("sessions", *_SESSION_FLAGS)

# K-means only finds a local optimum, so run several initializations and keep the best fit.
NUM_INITIALIZATIONS = 3
MAX_STARTS = 20


def count_device_sessions(sessions: DataFrame) -> DataFrame:
    """Count each device's total sessions and its view, cart addition and order sessions."""
    flag_counts = (
        F.count_if(flag).alias(name) for name, flag in _SESSION_FLAGS.items()
    )
    by_device = sessions.where(F.isnotnull(DEVICE_COL)).groupBy(DEVICE_COL)
    return by_device.agg(F.count("*").alias("sessions"), *flag_counts)


def segment(counts: DataFrame, num_segments: int, scratch: Scratch) -> DataFrame:
    """Add a `segment` to the `count_device_sessions` output, numbered from least to most active.

    Features are log-transformed counts. Many devices have identical counts, so clustering runs on
    the distinct points, each weighted by its number of devices.
    """
    counts = scratch.keep(counts, "devices")
    feature_vector = array_to_vector(F.array(*map(F.log1p, _COUNT_COLUMNS)))
    points = counts.groupBy(*_COUNT_COLUMNS).agg(F.count("*").alias("weight"))
    points = scratch.keep(points, "points").withColumn("features", feature_vector)
    num_clusters = min(num_segments, points.count())
    if num_clusters < 2:
        return counts.withColumn("segment", F.lit(0))

    model = _fit_best_kmeans(points, num_clusters)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = model.transform(counts.withColumn("features", feature_vector))
    return predictions.select(
        *counts.columns, F.get(segment_ids, "prediction").alias("segment")
    )


def _fit_best_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model with no empty clusters."""
    models = []
    for seed in range(MAX_STARTS):
        kmeans = KMeans(
            k=num_clusters, weightCol="weight", initMode="random", tol=1e-9, maxIter=300
        )
        model = kmeans.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            models.append(model)
        if len(models) == NUM_INITIALIZATIONS:
            break
    if not models:
        raise RuntimeError(
            f"each of {MAX_STARTS} starts left one of {num_clusters} segments empty"
        )
    return min(models, key=lambda candidate: candidate.summary.trainingCost)
