"""Cluster applications into workload profiles with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    collect_set,
    count,
    lit,
    log1p,
    max_by,
    stddev_pop,
    struct,
    when,
)

from tarn.functions.times import elapsed_seconds
from tarn.plans.workspace import checkpoint
from tarn.sources.versions import SnapshotTable
from tarn.usage.containers import has_run

FEATURE_COLUMNS = ("containers", "mean_memory_mb", "mean_run_seconds")

Point = list[float]


def build_application_features(containers_df: DataFrame) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` per application from containers that ran with memory > 0."""
    run_seconds = F.sum(elapsed_seconds("started_at", "ended_at")).cast("double")
    return (
        containers_df.where(has_run() & (F.col("memory_mb") > 0))
        .groupBy("app_id")
        .agg(
            count("*").alias("containers"),
            avg("memory_mb").alias("mean_memory_mb"),
            (run_seconds / count("*")).alias("mean_run_seconds"),
        )
    )


def cluster_applications(
    containers_df: DataFrame, output_path: str, num_profiles: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each application a cluster ID in the ``profile`` column.

    The features span orders of magnitude, so they are log-transformed and standardised.
    The result is written as a new table version at ``output_path``. The version's notes store
    the 'centres' and the 'scaling' (mean and standard deviation of each log feature) needed to
    assign new applications to a cluster.
    """
    features_df = checkpoint(build_application_features(containers_df))
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    scaling = features_df.agg(
        *[array(avg(c), when(F.min(c) < F.max(c), stddev_pop(c))) for c in log_features]
    ).first()
    scaled_features = array(
        *[
            (col - mean) / stddev if stddev else lit(0.0)
            for col, (mean, stddev) in zip(log_features, scaling)
        ]
    )
    scaled_df = features_df.withColumn("point", scaled_features)
    centroids = find_centroids(scaled_df.select("point"), num_profiles, seed)
    profile = _nearest_centroid(centroids)["number"] if centroids else lit(0)

    table = SnapshotTable(containers_df.sparkSession, output_path)
    notes = {"centres": centroids, "scaling": dict(zip(FEATURE_COLUMNS, scaling))}
    return table.read(
        table.write(scaled_df.withColumn("profile", profile).drop("point"), notes=notes)
    )


def find_centroids(points_df: DataFrame, k: int, seed: int) -> list[Point]:
    """Return ``k`` centroids of non-empty clusters, or all distinct points if at most ``k`` exist."""
    distinct_df = checkpoint(points_df.groupBy("point").agg(count("*").alias("weight")))
    head_rows = distinct_df.select("point").take(k + 1)
    if len(head_rows) <= k:
        return sorted(row["point"] for row in head_rows)

    train_df = distinct_df.select(array_to_vector("point").alias("features"), "weight")
    model = KMeans(k=k, seed=seed, weightCol="weight", maxIter=50, tol=0.01).fit(
        train_df
    )
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    # K-means can leave a cluster empty. Reseed it with the point farthest from its centroid.
    while True:
        nearest = _nearest_centroid(centroids)
        non_empty_ids, farthest_point = distinct_df.agg(
            collect_set(nearest["number"]), max_by("point", nearest["distance"])
        ).first()
        if len(non_empty_ids) == k:
            return centroids
        centroids = sorted(
            [*(centroids[cluster_id] for cluster_id in non_empty_ids), farthest_point]
        )


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return the squared ``distance`` and index (``number``) of the centroid nearest ``point``."""

    def build_distance_struct(cluster_id: int, centroid: Point) -> Column:
        diffs = [F.col("point")[axis] - value for axis, value in enumerate(centroid)]
        squared_distance = sum(diff * diff for diff in diffs)
        return struct(
            squared_distance.alias("distance"), lit(cluster_id).alias("number")
        )

    return array_min(
        array(*[build_distance_struct(*pair) for pair in enumerate(centroids)])
    )
