"""Cluster areas by their distribution of request types.

Uses deterministic k-means, initialised from the geographic sides. No iteration increases the clustering cost,
so the clusters always fit the distributions at least as well as the sides do.
"""

import json

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    from_json,
    lit,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from streetledger.operators.counting import count_distinct_requests
from streetledger.operators.joins import with_side
from streetledger.sources.scratch import materialize


def build_area_profiles(facts: DataFrame, population: DataFrame) -> DataFrame:
    """Return ``side``, ``request_count`` and ``profile`` (the share of each type) for every area with requests."""
    counts = (
        with_side(facts, population, "inner")
        .groupBy("area_number", "side", "sr_type")
        .agg(count_distinct_requests())
    )
    areas = materialize(
        counts.groupBy("area_number", "side").agg(
            F.sum("request_count").alias("request_count"),
            map_from_entries(collect_list(struct("sr_type", "request_count"))).alias(
                "by_type"
            ),
        )
    )
    types = (
        areas.select(explode("by_type")).agg(sort_array(collect_set("key"))).scalar()
    )
    profile = transform(
        "types",
        lambda name: coalesce(col("by_type")[name], lit(0)) / col("request_count"),
    )
    return areas.withColumn("types", types).select(
        "area_number", "side", "request_count", profile.alias("profile")
    )


def _collect_clusters(profiles: DataFrame, assignment: Column) -> list[Row]:
    """Collect each cluster's ``areas`` and centroid (``centre``) to the driver, sorted by lowest area number."""
    centroid = vector_to_array(Summarizer.mean(array_to_vector(col("profile"))))
    by_cluster = profiles.withColumn("cluster", assignment).groupBy("cluster")
    summaries = by_cluster.agg(
        sort_array(collect_list("area_number")).alias("areas"), centroid.alias("centre")
    )
    return sorted(summaries.collect(), key=lambda cluster: cluster.areas)


def _nearest_cluster(clusters: list[Row]) -> Column:
    def score_centroid(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with(
            "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
        )
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(
            distance.alias("centre_distance"), (index + 1).alias("cluster_no")
        )

    centroids = from_json(
        lit(json.dumps([cluster.centre for cluster in clusters])),
        "array<array<double>>",
    )
    return array_min(transform(centroids, score_centroid))


def cluster_areas(facts: DataFrame, population: DataFrame) -> DataFrame:
    """Return each area's cluster and its distance to the cluster centroid."""
    profiles = build_area_profiles(facts, population)
    clusters, seen_assignments = _collect_clusters(profiles, col("side")), []
    while (
        assignment := [cluster.areas for cluster in clusters]
    ) not in seen_assignments:
        seen_assignments.append(assignment)
        clusters = _collect_clusters(profiles, _nearest_cluster(clusters)["cluster_no"])
    assigned = profiles.withColumn("nearest", _nearest_cluster(clusters))
    return assigned.select(
        "area_number", "request_count", "nearest.cluster_no", "nearest.centre_distance"
    )
