from __future__ import annotations

import math
import random

from pyspark.sql.functions import struct

from stationflow.spatial.nearest import find_nearest
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.feeds import make_df


def haversine_km(point1, point2):
    (lon1, lat1), (lon2, lat2) = map(math.radians, point1), map(math.radians, point2)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def test_find_nearest_matches_brute_force_in_dense_and_sparse_regions(spark):
    rng = random.Random(0)
    points = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(60)] + [
        (5.0, 5.0)
    ] * 100
    points += [
        (5 + rng.gauss(0, 10.0**-power), 5 + rng.gauss(0, 10.0**-power))
        for power in range(7)
        for _ in range(20)
    ]
    points += [
        (180, 0),
        (-180, 0),
        (179.99, 0),
        (0, 90),
        (90, 90),
        (0, 0),
        (1, 0),
        (-1, 0),
    ]
    stations = {f"S{i}": point for i, point in enumerate(points)}

    expected = []
    for station_id, point in stations.items():
        distances = {
            other_id: haversine_km(point, other_point)
            for other_id, other_point in stations.items()
            if other_id != station_id
        }
        nearest_ids = sorted(
            distances, key=lambda other_id: (round(distances[other_id], 6), other_id)
        )[:3]
        expected += [
            (station_id, rank, other_id, distances[other_id])
            for rank, other_id in enumerate(nearest_ids, 1)
        ]
    rows = [(station_id, *point) for station_id, point in stations.items()]
    locations = make_df(spark, rows, "stationId string, lon double, lat double")
    locations = locations.withColumn("spot", struct("lon", "lat"))
    assert_same_rows(collect_sorted_rows(find_nearest(locations)), expected)
    assert collect_sorted_rows(
        find_nearest(locations.filter("stationId in ('S0', 'S1')")), "neighbourId"
    ) == [("S0",), ("S1",)]
