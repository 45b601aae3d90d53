"""Cluster stations into climate types by mean temperature, wind speed and humidity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    lit,
    log,
    pmod,
    stddev_pop,
    struct,
    transform,
    xxhash64,
)

from stationflow.operators.curate import has_key
from stationflow.session import run_concurrently
from stationflow.storage import cached, materialize

Centroids = list[list[float]]

_MEANS = {
    "mean_temp": "tempInDegC",
    "mean_wind": "windSpeedInKmpH",
    "mean_humidity": "relHumidityInPct",
}
# A standard deviation below this is floating-point noise: the feature is constant across stations.
_MIN_STDDEV = 1e-9
# Coordinates are integer millionths of a standard deviation, so their sums do not depend on row order.
_FIXED_POINT_SCALE = 10**6
_STARTS = 3
_MAX_ITERATIONS = 50
_SETTLED = 0.01 * _FIXED_POINT_SCALE


def cluster_stations(
    observations: DataFrame, clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Assign a ``cluster_id`` to each station that has all three means, using k-means on the standardized means.

    Centroids are sampled by hashing station ids, and each iteration is an exact distributed aggregation,
    so the result is deterministic regardless of row order or partition count. The best of several
    initializations is kept.
    """
    spark = observations.sparkSession
    by_station = observations.filter(has_key()).groupBy("stationId")
    means = by_station.agg(
        *(avg(column).alias(name) for name, column in _MEANS.items())
    ).dropna()
    means = materialize(means, "station-means")
    station_count, *stats = means.agg(
        count("*"), *(struct(avg(name), stddev_pop(name)) for name in _MEANS)
    ).first()
    standardized = [
        F.round((col(name) - mean) / stddev * _FIXED_POINT_SCALE).cast("bigint")
        for name, (mean, stddev) in zip(_MEANS, stats)
        if station_count and stddev > _MIN_STDDEV
    ]
    if not standardized:
        return means.withColumn("cluster_id", lit(0))

    points = means.withColumn("point", array(standardized))
    with cached(
        points.repartition(spark.sparkContext.defaultParallelism, "stationId")
    ) as cached_points:
        fits = run_concurrently(
            spark,
            *(
                partial(_fit_kmeans, cached_points, clusters, seed + run)
                for run in range(_STARTS)
            ),
        )
    _, centroids = min(fits, key=lambda fit: (-len(fit[1]), fit[0]))
    return points.withColumn(
        "cluster_id", _nearest_centroid(centroids)["cluster"]
    ).drop("point")


def _fit_kmeans(points: DataFrame, clusters: int, seed: int) -> tuple[int, Centroids]:
    """Run Lloyd's algorithm once and return the squared error and centroids. Empty clusters are reinitialized."""
    centroids = _sample_centroids(points, [], clusters, seed)
    for _ in range(_MAX_ITERATIONS):
        nearest = _nearest_centroid(centroids)
        sums = (F.sum(col("point")[axis]) for axis in range(len(centroids[0])))
        squared_error = F.sum(floor(nearest["distance"] / _FIXED_POINT_SCALE))
        cluster_stats = sorted(
            points.groupBy(nearest["cluster"])
            .agg(squared_error, count("*"), *sums)
            .collect()
        )
        new_centroids = [
            [total / size for total in totals] for _, _, size, *totals in cluster_stats
        ]
        if len(new_centroids) < len(centroids):
            new_centroids = _sample_centroids(points, new_centroids, clusters, seed)
        elif all(
            abs(new - old) < _SETTLED
            for pair in zip(new_centroids, centroids)
            for new, old in zip(*pair)
        ):
            break
        centroids = new_centroids
    return sum(row[1] for row in cluster_stats), centroids


def _sample_centroids(
    points: DataFrame, centroids: Centroids, clusters: int, seed: int
) -> Centroids:
    """Add centroids with k-means++, sampling each station with probability proportional to its squared distance."""
    while len(centroids) < clusters:
        uniform = (
            pmod(xxhash64("stationId", lit(seed), lit(len(centroids))), 2**40) + 0.5
        ) / 2**40
        weight = _nearest_centroid(centroids)["distance"] if centroids else lit(1.0)
        sampled_row = (
            points.filter(weight > 0)
            .orderBy(-log(uniform) / weight, "stationId")
            .first()
        )
        if sampled_row is None:
            break
        centroids = [*centroids, [float(value) for value in sampled_row.point]]
    return centroids


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's index as ``cluster``."""

    def compute_distance(centroid: Column, index: Column) -> Column:
        deltas = [
            col("point")[axis] - centroid[axis] for axis in range(len(centroids[0]))
        ]
        return struct(
            sum(delta * delta for delta in deltas).alias("distance"),
            index.alias("cluster"),
        )

    return array_min(transform(lit(centroids), compute_distance))
