"""Cluster similar executive profiles into segments."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, from_json, lit

from mergewright.functions.vectors import mean_vector, squared_distance, unit_vector
from mergewright.plans.profiles.views import filter_valid_vectors
from mergewright.sources.schemas import get_embedding_dimensions
from mergewright.sources.target import Target
from mergewright.workspace import materialize_with_count


def publish_segments(
    executives: DataFrame, num_segments: int, target: Target, *, seed: int = 7
) -> DataFrame:
    """Run k-means on the unit vectors, publish ``segment_centres``, and return the segment assignments.

    Centroids are recomputed from the final assignments rather than taken from the last training iteration.
    """
    normalized = filter_valid_vectors(executives).select(
        "id", unit_vector(col("vector")).alias("vector")
    )
    profiles, profile_count = materialize_with_count(normalized)
    if profile_count and num_segments > 1:
        training_df = profiles.withColumn("features", array_to_vector("vector"))
        # Unlike the default solver, the row solver handles fewer distinct vectors than segments.
        k_means = KMeans(
            k=num_segments,
            predictionCol="segment",
            solver="row",
            maxIter=30,
            tol=0.005,
            seed=seed,
        )
        assignments = k_means.fit(training_df).transform(training_df)
    else:
        assignments = profiles.withColumn("segment", lit(0))
    centroid = mean_vector("vector", get_embedding_dimensions(target.spark)).alias(
        "centre"
    )
    centroids_df = target.replace(
        "segment_centres",
        assignments.groupBy("segment").agg(centroid, count("*").alias("members")),
    )
    # There are at most `num_segments` centroids, so collect them and inline them as a single literal.
    centroids_json = json.dumps(
        {row.segment: row.centre for row in centroids_df.collect()}
    )
    assigned_centroid = from_json(lit(centroids_json), "map<string, array<double>>")[
        col("segment").cast("string")
    ]
    return assignments.select(
        "id",
        "segment",
        squared_distance(col("vector"), assigned_centroid).alias("squared_distance"),
    )
