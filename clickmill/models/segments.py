"""User segmentation by activity volume."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.sources.scratch import materialize

_FEATURE_COLUMNS = ("clicks", "sessions", "active_minutes")
_MAX_ITERATIONS = 50
# Convergence threshold for centroid movement, in standard deviations.
_TOLERANCE = 0.01


def segment_users(totals: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a ``segment`` to each row of ``user_totals``, numbered from least to most active.

    Segments are k-means clusters of the standardized log totals. Users with identical totals are
    aggregated into one weighted point, so the iterations do not scan every user.
    """
    totals = materialize(totals)
    features = _standardize_log_totals(totals)
    points = materialize(
        totals.groupBy(*_FEATURE_COLUMNS).agg(F.count("*").alias("users"))
    )
    if points.count() < 2:
        return totals.withColumn("segment", F.lit(0))
    kmeans = KMeans(
        k=num_segments,
        weightCol="users",
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        seed=0,
    )
    model = kmeans.fit(
        points.select(array_to_vector(F.array(features)).alias("features"), "users")
    )
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), key=sum
    )
    distances = F.array(
        [
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in centroids
        ]
    )
    nearest = F.array_position(distances, F.array_min(distances)) - 1
    return totals.withColumn("segment", nearest.cast("int"))


def _standardize_log_totals(totals: DataFrame) -> list[Column]:
    log_cols = [F.log1p(name) for name in _FEATURE_COLUMNS]
    stats = totals.agg(
        *[F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols]
    ).first()
    return [
        (col - (mean or 0.0)) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]
