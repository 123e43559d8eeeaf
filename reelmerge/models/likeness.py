"""Clustering and nearest-neighbour search of films by standardized budget, gross, critic and audience scores."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmerge.models.features import (
    PROFILE_COLUMNS,
    build_film_profiles,
    standardize_columns,
)
from reelmerge.operators.neighbours import nearest_neighbours
from reelmerge.schemas import FILM_KEY
from reelmerge.workspace import checkpoint

FILMS_PER_PARTITION = 1_000_000
MIN_PARTITIONS = 4


def _standardized_profiles(films: DataFrame) -> DataFrame:
    return standardize_columns(
        checkpoint(build_film_profiles(films).select(*FILM_KEY, *PROFILE_COLUMNS)),
        PROFILE_COLUMNS,
    )


def find_nearest_films(films: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest other films for each film. The search is approximate, but the distances are exact."""
    points = _standardized_profiles(films).select(
        F.struct(*FILM_KEY).alias("id"), *PROFILE_COLUMNS
    )
    return nearest_neighbours(points, PROFILE_COLUMNS, k).select(
        "id.*",
        "position",
        F.col("neighbour.unified_title").alias("comparable_title"),
        F.col("neighbour.year").alias("comparable_year"),
        "distance",
    )


def cluster_films(films: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return each film's k-means segment, numbered by ascending budget, and its distance from the segment mean."""
    points = _standardized_profiles(films)
    centroids = _fit_centroids(points, num_clusters)
    if not centroids:
        return points.select(
            *FILM_KEY, F.lit(0).alias("segment"), F.lit(0.0).alias("distance")
        )
    distances = F.array(*[_squared_distance(F.lit(centroid)) for centroid in centroids])
    assigned = points.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )
    means = assigned.groupBy("segment").agg(
        F.array(*[F.round(F.avg(name), 12) for name in PROFILE_COLUMNS]).alias("mean")
    )
    # The means are safe to broadcast, as there is only one row per segment.
    return assigned.join(F.broadcast(means), "segment").select(
        *FILM_KEY, "segment", F.sqrt(_squared_distance(F.col("mean"))).alias("distance")
    )


def _squared_distance(centroid: Column) -> Column:
    differences = [
        F.col(name) - centroid[index] for index, name in enumerate(PROFILE_COLUMNS)
    ]
    return sum(difference * difference for difference in differences)


def _fit_centroids(points: DataFrame, num_clusters: int) -> list[list[float]]:
    distinct_points = (
        points.select(*PROFILE_COLUMNS).distinct().limit(num_clusters + 1).collect()
    )
    if len(distinct_points) <= num_clusters:
        return sorted(map(list, distinct_points))
    # K-means initialization samples each partition in order, so partitioning and row order must be deterministic.
    num_partitions = max(
        MIN_PARTITIONS, math.ceil(points.count() / FILMS_PER_PARTITION)
    )
    repartitioned = points.repartition(num_partitions, *FILM_KEY).sortWithinPartitions(
        *FILM_KEY
    )
    vectors = (
        VectorAssembler(inputCols=list(PROFILE_COLUMNS), outputCol="features")
        .transform(repartitioned)
        .select("features")
    )
    vectors.persist()
    try:
        model = KMeans(k=num_clusters, seed=1, maxIter=50, tol=0.01).fit(vectors)
    finally:
        vectors.unpersist()
    return sorted(centroid.round(9).tolist() for centroid in model.clusterCenters())
