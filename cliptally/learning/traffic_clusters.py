"""Cluster videos by traffic source mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.marts.scorecard import LIFETIME_BUCKETS
from cliptally.storage import materialize

# Below this many views, a video's traffic shares are mostly noise.
MIN_VIEWS = 100


def traffic_profile_clusters(
    traffic_mix: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Run k-means on the six traffic shares and return each video's cluster and squared distance to its centroid."""
    total_views = F.col("traffic_total_views")
    share_cols = list(LIFETIME_BUCKETS)
    profiles = materialize(
        traffic_mix.filter(
            (total_views >= MIN_VIEWS) & (F.least(*share_cols) >= 0)
        ).select(
            "video_id",
            "discovery_label",
            *((F.col(bucket) / total_views).alias(bucket) for bucket in share_cols),
        )
    )
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster_id", F.lit(0))
    else:
        vectors = VectorAssembler(inputCols=share_cols, outputCol="features").transform(
            profiles
        )
        # The default block solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            k=n_clusters,
            seed=seed,
            maxIter=50,
            solver="row",
            predictionCol="cluster_id",
        )
        clustered = k_means.fit(vectors).transform(vectors)

    # One row per cluster, so it is safe to broadcast.
    centroids = clustered.groupBy("cluster_id").agg(
        *(F.avg(share).alias(f"mean_{share}") for share in share_cols)
    )
    squared_distance = sum(
        (F.col(share) - F.col(f"mean_{share}")) ** 2 for share in share_cols
    )
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        "video_id",
        "discovery_label",
        "cluster_id",
        squared_distance.alias("squared_distance"),
    )
