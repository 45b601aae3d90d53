"""Spatial queries over the stations in the feed export in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.dataset import FeedExport
from stationflow.schemas import COUNTY, STATION, TEMPERATURE
from stationflow.spatial.maps import map_daily_temperature
from stationflow.spatial.nearest import find_nearest
