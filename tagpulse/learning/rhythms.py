"""K-means clustering of tags by their hour-of-day usage profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from tagpulse.functions.clock import HOURS_PER_DAY
from tagpulse.operators.hours import hour_chart
from tagpulse.scratch import materialize

# K-means has converged once at most this fraction of the tags is closer to another centroid.
CONVERGENCE_FRACTION = 0.01


def _profiles(hourly: DataFrame, min_mentions: int) -> DataFrame:
    """Return ``(word, total, profile)``, where the profile is the tag's 24 hourly counts divided by its total."""
    histograms = hour_chart(hourly, "word").withColumn(
        "total", expr("aggregate(hour_chart, 0L, (sum, n) -> sum + n)")
    )
    return histograms.filter(f"total >= {min_mentions}").selectExpr(
        "word", "total", "transform(hour_chart, n -> n / total) AS profile"
    )


def _centroid_distances(
    centroids: Mapping[int, Sequence[float]], num_clusters: int
) -> Column:
    """Return the Euclidean distance from the profile to each centroid, or null for an empty cluster."""
    centroid_literals = (
        (
            f"array({', '.join(f'{share!r}D' for share in centroids[cluster_id])})"
            if cluster_id in centroids
            else "NULL"
        )
        for cluster_id in range(num_clusters)
    )
    squared_diffs = "zip_with(profile, centre, (a, b) -> (a - b) * (a - b))"
    return expr(
        f"transform(CAST(array({', '.join(centroid_literals)}) AS ARRAY<ARRAY<DOUBLE>>),"
        f" centre -> sqrt(aggregate({squared_diffs}, 0D, (sum, square) -> sum + square)))"
    )


def _mean_profile() -> Column:
    return expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS_PER_DAY))}) AS centre"
    )


def _initial_centroids(
    assigned: DataFrame, num_clusters: int
) -> dict[int, list[float]]:
    """Return the mean profile of each cluster, seeding empty clusters from the most mentioned tags."""
    centroids = dict(assigned.groupBy("cluster").agg(_mean_profile()).collect())
    empty_clusters = [
        cluster_id for cluster_id in range(num_clusters) if cluster_id not in centroids
    ]
    top_tags = (
        assigned.orderBy(desc("total"), "word").limit(len(empty_clusters)).collect()
    )
    return centroids | {
        cluster_id: tag.profile for cluster_id, tag in zip(empty_clusters, top_tags)
    }


def cluster_hourly_profiles(
    hourly: DataFrame, num_clusters: int = 4, min_mentions: int = 24
) -> DataFrame:
    """Run k-means on the tags' hour-of-day profiles and return ``(word, total, cluster, distance)``.

    Initial clusters bucket the tags by peak hour into equal parts of the day, an initialization that MLlib's
    k-means does not support. The result is therefore deterministic and never worse than that baseline.
    """
    profiles = materialize(_profiles(hourly, min_mentions))
    peak_bucket = expr(
        f"int((array_position(profile, array_max(profile)) - 1) * {num_clusters} DIV {HOURS_PER_DAY})"
    )
    nearest_cluster = expr("int(array_position(distances, array_min(distances)) - 1)")
    assigned = profiles.withColumn("cluster", peak_bucket)
    centroids = _initial_centroids(assigned, num_clusters)
    while True:
        distances = _centroid_distances(centroids, num_clusters)
        with_distances = assigned.withColumn("distances", distances)
        stats_df = with_distances.groupBy(nearest_cluster.alias("number")).agg(
            _mean_profile(),
            expr("count(*) AS members"),
            expr(
                "count_if(distances[cluster] > array_min(distances) + 1e-12) AS newcomers"
            ),
        )
        stats = stats_df.collect()
        if sum(row.newcomers for row in stats) <= CONVERGENCE_FRACTION * sum(
            row.members for row in stats
        ):
            return with_distances.selectExpr(
                "word", "total", "cluster", "distances[cluster] AS distance"
            )
        assigned = profiles.withColumn("distances", distances).withColumn(
            "cluster", nearest_cluster
        )
        centroids = {row.number: row.centre for row in stats}
