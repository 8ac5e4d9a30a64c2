"""Athlete segmentation by the distribution of sessions across muscle groups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftcast.features.muscles import MuscleRules
from liftcast.runtime import materialize_with_metrics

_MAX_ITERATIONS = 100


def cluster_athletes(
    sessions: DataFrame, rules: MuscleRules, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Assign each athlete a k-means ``segment``, with the Euclidean ``distance`` from their profile to its centroid."""
    muscle_groups = rules.groups()
    shares = [
        F.count_if(F.col("muscle_group") == group) / F.count("*")
        for group in muscle_groups
    ]
    profiles, metrics = materialize_with_metrics(
        rules.classify(sessions)
        .where(F.isnotnull("muscle_group"))
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("mapped_sessions"),
            F.array(*shares).cast("array<double>").alias("profile"),
        ),
        differ=F.min("profile") < F.max("profile"),
    )
    # Spark's k-means needs at least two distinct points.
    if metrics["differ"]:
        vectors = profiles.withColumn("features", array_to_vector(F.col("profile")))
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="segment"
        )
        assignments = kmeans.fit(vectors).transform(vectors)
    else:
        assignments = profiles.withColumn("segment", F.lit(0))

    centroid = F.array(
        *[F.avg(F.get("profile", index)) for index in range(len(muscle_groups))]
    ).cast("array<double>")
    centroids = F.broadcast(assignments.groupBy("segment").agg(centroid.alias("mean")))
    diffs = F.zip_with("profile", "mean", lambda share, mean_share: share - mean_share)
    distance = F.sqrt(
        F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    return assignments.join(centroids, "segment").select(
        "athlete_id", "mapped_sessions", "segment", distance.alias("distance")
    )
