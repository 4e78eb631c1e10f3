"""Cluster databases by wait class profile using k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetvitals.concurrency import run_concurrently
from fleetvitals.functions.numbers import coalesce_zero
from fleetvitals.operators.common.joins import lookup_join
from fleetvitals.operators.sessions.activity import deduplicate_samples, is_active
from fleetvitals.scratch import checkpoint_dataframe

# K-means can converge to a poor local optimum, so keep the best of several runs.
NUM_RESTARTS = 6


def build_wait_profiles(samples: DataFrame) -> DataFrame:
    """Return each database's active sample count, top wait class and `profile`, a map of wait class to share."""
    counts = (
        deduplicate_samples(samples.filter(is_active()), "wait_class")
        .groupBy("db_id", "wait_class")
        .count()
    )
    databases = counts.groupBy("db_id").agg(
        F.sum("count").alias("active_samples"),
        F.min_by("wait_class", F.struct(-F.col("count"), "wait_class")).alias(
            "top_wait_class"
        ),
        F.map_from_entries(F.collect_list(F.struct("wait_class", "count"))).alias(
            "profile"
        ),
    )
    return databases.withColumn(
        "profile",
        F.transform_values("profile", lambda _, n: n / F.col("active_samples")),
    )


def _to_sparse_vector(wait_classes: list[str]) -> Column:
    """Convert the profile to a sparse vector with one dimension for each of the sorted `wait_classes`."""
    entries = F.sort_array(F.map_entries("profile"))
    indices = F.transform(
        entries["key"], lambda name: F.array_position(F.lit(wait_classes), name) - 1
    )
    fields = {
        "type": F.lit(0),
        "size": F.lit(len(wait_classes)),
        "indices": indices,
        "values": entries["value"],
    }
    # Spark has no function to build a sparse vector, but from_json can parse one from its serialized form.
    vector_json = F.to_json(
        F.struct(
            F.struct(*(value.alias(name) for name, value in fields.items())).alias(
                "vector"
            )
        )
    )
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    wait_classes = sorted(
        name
        for (name,) in profiles.select(F.explode(F.map_keys("profile")))
        .distinct()
        .collect()
    )
    if not wait_classes:
        return profiles.withColumn("cluster_no", F.lit(0))
    features = profiles.withColumn("features", _to_sparse_vector(wait_classes))
    # The block solver fails when there are fewer distinct profiles than clusters.
    estimators = (
        KMeans(k=num_clusters, seed=seed, solver="row", predictionCol="cluster_no")
        for seed in range(NUM_RESTARTS)
    )
    fit_tasks = (partial(estimator.fit, features) for estimator in estimators)
    best_model = min(
        run_concurrently(profiles.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features).drop("features")


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    cluster_sizes = assignments.groupBy("cluster_no").agg(
        F.count("*").alias("databases")
    )
    shares = assignments.select(
        "cluster_no", F.explode("profile").alias("wait_class", "share")
    )
    totals = shares.groupBy("cluster_no", "wait_class").agg(
        F.sum("share").alias("share")
    )
    return totals.join(cluster_sizes, "cluster_no").withColumn(
        "share", F.col("share") / F.col("databases")
    )


def cluster_workloads(
    samples: DataFrame, folder: str, num_clusters: int = 4
) -> DataFrame:
    """Return each database's cluster and distance to its centroid; write the centroids to `<folder>/mean_profiles`."""
    assignments = checkpoint_dataframe(
        _assign_clusters(
            checkpoint_dataframe(build_wait_profiles(samples)), num_clusters
        )
    )
    _compute_centroids(assignments).write.parquet(f"{folder}/mean_profiles")
    centroids = (
        samples.sparkSession.read.parquet(f"{folder}/mean_profiles")
        .groupBy("cluster_no")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("wait_class", "share"))).alias(
                "mean"
            )
        )
    )
    diffs = F.map_values(
        F.map_zip_with(
            "profile", "mean", lambda _, share, mean: coalesce_zero(share) - mean
        )
    )
    distance = F.sqrt(
        F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    return lookup_join(assignments, centroids, ["cluster_no"], ["db_id"]).select(
        "db_id",
        "active_samples",
        "top_wait_class",
        "cluster_no",
        distance.alias("distance"),
    )
