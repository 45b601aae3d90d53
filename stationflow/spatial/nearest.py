"""Exact k-nearest-neighbour search over stations, without a cross join.

Stations are points on the unit sphere, indexed by a hierarchy of cubic cells. The smallest cell around
a location that contains enough stations bounds the search radius, and only cells of that size within
the radius are searched. Dense areas therefore use small cells and sparse areas use large ones, and
each station is a candidate for a bounded number of locations per level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    cos,
    count,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    radians,
    sequence,
    sin,
    sort_array,
    sqrt,
    struct,
)

from stationflow.operators.joins import join_lookup
from stationflow.operators.limits import top_n_per_group
from stationflow.spatial.places import EARTH_RADIUS_KM, great_circle_km
from stationflow.storage import materialize

_AXES = ("x", "y", "z")
_CELL_KEY = ["level", *(f"cell_{axis}" for axis in _AXES)]
# Level 0 is a single cell covering the globe; cells at the finest level are about a metre wide.
_MAX_LEVEL = 24
_DECIMALS = 6


def find_nearest(locations: DataFrame, k: int = 3) -> DataFrame:
    """Return each station's ``k`` nearest neighbours: ``place`` (1-based rank), ``neighbourId`` and ``distance_km``.

    Distances are compared to the millimetre, with ties broken by ID.
    """
    locations = materialize(locations.select("stationId", "spot"), "places")
    # Among co-located stations, only the first k + 1 by ID can be nearest neighbours.
    eligible = top_n_per_group(locations, ["spot"], ["stationId"], k + 1, place="rank")
    lon = radians("spot.lon")
    lat = radians("spot.lat")
    vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    points = eligible.withColumns(
        {axis: value + 2 for axis, value in zip(_AXES, vector)}
    )
    indexed = points.withColumn("level", explode(sequence(lit(0), lit(_MAX_LEVEL))))
    indexed = indexed.withColumns(
        {f"cell_{axis}": _cell_index(col(axis)) for axis in _AXES}
    )

    candidates = indexed.select(
        *_CELL_KEY, col("stationId").alias("neighbourId"), col("spot").alias("there")
    )
    pairs = _cells_to_search(indexed, k).join(candidates, _CELL_KEY)
    pairs = pairs.select(
        "spot",
        "neighbourId",
        great_circle_km(col("spot"), col("there")).alias("distance_km"),
    )
    nearest = top_n_per_group(
        pairs,
        ["spot"],
        [F.round("distance_km", _DECIMALS), "neighbourId"],
        k + 1,
        "rank",
    )
    grouped = nearest.groupBy("spot").agg(
        sort_array(collect_list(struct("rank", "neighbourId", "distance_km")))
    )

    neighbours = F.slice(
        F.filter(
            "closest", lambda candidate: candidate["neighbourId"] != col("stationId")
        ),
        1,
        k,
    )
    exploded = join_lookup(locations, grouped.toDF("spot", "closest"), "spot").select(
        "stationId", posexplode(neighbours)
    )
    return exploded.select(
        "stationId",
        (col("pos") + 1).alias("place"),
        "col.neighbourId",
        "col.distance_km",
    )


def _cells_to_search(indexed: DataFrame, k: int) -> DataFrame:
    """For each ``spot``, return the cells at a single level that are guaranteed to contain its nearest neighbours."""
    bounds = (
        agg(axis).alias(f"{bound}_{axis}")
        for axis in _AXES
        for bound, agg in (("low", F.min), ("high", F.max))
    )
    cells = indexed.groupBy(_CELL_KEY).agg(count("*").alias("stations"), *bounds)
    has_enough_stations = (col("stations") > k) | (col("level") == 0)
    enclosing_cells = join_lookup(
        indexed.filter("rank = 1"), cells.filter(has_enough_stations), _CELL_KEY
    )
    max_dist = sqrt(
        sum(
            greatest(col(a) - col(f"low_{a}"), col(f"high_{a}") - col(a)) ** 2
            for a in _AXES
        )
    )
    search_cells = enclosing_cells.groupBy("spot", *_AXES).agg(
        F.max("level").alias("level"),
        (F.min(max_dist) + 2 * 10**-_DECIMALS / EARTH_RADIUS_KM).alias("reach"),
    )
    for axis in _AXES:
        cell_range = sequence(
            _cell_index(col(axis) - col("reach")), _cell_index(col(axis) + col("reach"))
        )
        search_cells = search_cells.withColumn(f"cell_{axis}", explode(cell_range))
    return search_cells.select("spot", *_CELL_KEY)


def _cell_index(coordinate: Column) -> Column:
    return floor(coordinate * F.pow(2, col("level") - 2))
