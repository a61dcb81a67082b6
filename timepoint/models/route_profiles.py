"""Cluster routes by how their punctuality varies over the day."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timepoint.config import MIN_SAMPLES
from timepoint.functions.buckets import HOUR_BUCKETS
from timepoint.functions.scores import on_time_ratio
from timepoint.session import map_concurrently
from timepoint.sources.scratch import materialize

PROFILE_KEY = ("route_id", "hour_bucket")
SHARE_COLUMNS = [f"{bucket}_share" for bucket in HOUR_BUCKETS]

MAX_ATTEMPTS = 5


def build_route_profiles(
    totals: DataFrame, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Return each route's on-time share in the five hour buckets, imputing missing buckets with its overall share.

    ``totals`` has one row per ``PROFILE_KEY``.
    """
    overall_share = F.sum("on_time_count") / F.sum("sample_size")
    shares = [
        F.coalesce(
            F.max(F.when(F.col("hour_bucket") == bucket, on_time_ratio())),
            overall_share,
        ).alias(name)
        for bucket, name in zip(HOUR_BUCKETS, SHARE_COLUMNS)
    ]
    profiles = totals.groupBy("route_id").agg(
        *shares, F.sum("sample_size").alias("events")
    )
    return profiles.filter(F.col("events") >= min_samples).drop("events")


def _fit_centroids(
    points: DataFrame, num_clusters: int, num_starts: int
) -> list[list[float]]:
    """Run k-means ``num_starts`` times and return the centroids of the lowest-cost fit with no empty clusters.

    If every fit has an empty cluster, retry with new seeds and more initialisation steps.
    """
    first_rows = points.select(SHARE_COLUMNS).take(num_clusters + 1)
    if len(first_rows) <= num_clusters:
        return sorted(map(list, first_rows))
    vectors = points.select(
        array_to_vector(F.array(*SHARE_COLUMNS)).alias("features"), "count"
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, weightCol="count", maxIter=100, tol=1e-3
        )
        return kmeans.setInitSteps(2 + seed // num_starts).fit(vectors)

    def has_no_empty_clusters(model: KMeansModel) -> bool:
        return len(model.clusterCenters()) == num_clusters and all(
            model.summary.clusterSizes
        )

    for attempt in range(MAX_ATTEMPTS):
        seeds = range(attempt * num_starts, (attempt + 1) * num_starts)
        if valid_models := list(
            filter(
                has_no_empty_clusters,
                map_concurrently(points.sparkSession, fit_kmeans, seeds),
            )
        ):
            best_model = min(valid_models, key=lambda model: model.summary.trainingCost)
            return [centroid.tolist() for centroid in best_model.clusterCenters()]
    raise ValueError(
        f"The profiles are too alike to fill {num_clusters} clusters; ask for fewer"
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_starts: int = 3
) -> DataFrame:
    """Add a k-means ``cluster_id``. Clusters are numbered from 0 in descending order of centroid punctuality."""
    profiles = materialize(profiles)
    centroids = _fit_centroids(
        materialize(profiles.groupBy(SHARE_COLUMNS).count()), num_clusters, num_starts
    )
    distances = F.array(
        *(
            sum(
                F.pow(F.col(name) - value, 2)
                for name, value in zip(SHARE_COLUMNS, centroid)
            )
            for centroid in sorted(centroids, key=sum, reverse=True)
        )
    ).cast("array<double>")
    return profiles.withColumn(
        "cluster_id",
        (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
    )
