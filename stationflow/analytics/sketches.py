"""Network-wide estimates from mergeable sketches, computed in a single pass with fixed-size state per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)

from stationflow.functions.links import id_from_url
from stationflow.functions.times import utc_date
from stationflow.operators.curate import has_key
from stationflow.schemas import FILE_DAY, OBS_DATE, WEATHER_QUANTITIES

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# 2**14 registers give a standard error of 0.8 percent.
_HLL_PRECISION = 14


def estimate_reporting_stations(observations: DataFrame) -> DataFrame:
    """Estimate distinct stations per UTC day and trailing seven-day window, with the day's exact row count."""
    by_day = observations.filter(has_key()).groupBy(
        utc_date("observationTime").alias("day")
    )
    # Hash the ids first because the HLL sketch ignores empty strings.
    id_sketch = hll_sketch_agg(xxhash64("stationId"), _HLL_PRECISION).alias("ids")
    sketches = by_day.agg(count("*").alias("rows"), id_sketch)
    exploded = sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
    is_same_day = col("age") == 0
    rolling_counts = exploded.groupBy(date_add("day", "age").alias(OBS_DATE)).agg(
        F.max(when(is_same_day, col("rows"))).alias("observations"),
        F.max(when(is_same_day, hll_sketch_estimate("ids"))).alias("day_stations"),
        hll_sketch_estimate(hll_union_agg("ids")).alias("week_stations"),
    )
    return rolling_counts.filter(col("observations").isNotNull())


def estimate_quantiles(observations: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles per UTC day and quantity, with the exact reading count."""
    timestamped = observations.filter(col("observationTime").isNotNull())
    daily_stats = timestamped.groupBy(utc_date("observationTime").alias(OBS_DATE)).agg(
        *(
            struct(
                count(quantity.column).alias("readings"),
                percentile_approx(
                    quantity.column, list(_QUANTILES.values()), round(1 / rank_error)
                ).alias("at"),
            ).alias(quantity.name)
            for quantity in WEATHER_QUANTITIES
        )
    )
    long_form = daily_stats.unpivot(
        OBS_DATE,
        [quantity.name for quantity in WEATHER_QUANTITIES],
        "quantity",
        "spread",
    )
    quantiles = (
        col("spread.at")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return long_form.filter("spread.readings > 0").select(
        OBS_DATE, "quantity", "spread.readings", *quantiles
    )


def estimate_busiest_stations(landed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all stations with at least ``min_share`` of the rows per ``file_day``, and none below half that share.

    A frequent-items sketch of ``m`` entries has a maximum count error of ``3.5 / m`` of the rows, so it is
    sized to keep the error within a tenth of ``min_share``.
    """
    stations = landed.filter(col("station").isNotNull()).select(
        FILE_DAY, id_from_url("station").alias("stationId")
    )
    top_k = call_function(
        "approx_top_k",
        col("stationId"),
        lit(round(2 / min_share)),
        lit(round(35 / min_share)),
    )
    daily_top_k = stations.groupBy(FILE_DAY).agg(
        count("*").alias("day_rows"), top_k.alias("frequent")
    )
    candidates = daily_top_k.select(
        FILE_DAY, "day_rows", inline("frequent").alias("stationId", "estimated_rows")
    )
    heavy_hitters = candidates.filter(
        col("estimated_rows") >= 0.75 * min_share * col("day_rows")
    )
    return heavy_hitters.select(FILE_DAY, "stationId", "day_rows", "estimated_rows")
