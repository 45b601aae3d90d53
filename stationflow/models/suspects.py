"""Detect suspect temperature reports with a classifier trained on the feed's quality control flags."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, least, pmod, rint, zeroifnull

from stationflow.functions.times import TimestampLike, to_instant, time_bucket
from stationflow.models.features import clamp, is_possible_temperature
from stationflow.models.linear import fit_logistic
from stationflow.operators.curate import parse_observation
from stationflow.operators.joins import join_lookup
from stationflow.operators.series import aggregate_per_report, with_neighbours
from stationflow.schemas import SUSPECT_FLAGS, TEMPERATURE
from stationflow.storage import materialize

_NEIGHBOUR_OFFSETS = {"second_before": -2, "before": -1, "after": 1, "second_after": 2}
_MAX_NEIGHBOUR_GAP = timedelta(hours=6)
_PARTS_OF_DAY = 8
# Piecewise-linear segments of a temperature difference, in degrees; each gets its own weight.
_RAMP_RANGES = ((3, 7), (7, 12), (12, 25))


def score_temperatures(landed: DataFrame, train_before: TimestampLike) -> DataFrame:
    """Return a 0-1 ``score`` and the ``flagged`` label for each temperature report from ``train_before`` onward.

    The model is trained to identify earlier questioned or rejected reports from three signals: a spike
    relative to both neighbouring readings, a deviation from the station's baseline for that time of day,
    and a flatlined value. Flags on or after ``train_before`` do not affect any score.
    """
    temperature = col("tempInDegC")
    cell = col(TEMPERATURE.name)
    reports = aggregate_per_report(
        parse_observation(landed, [TEMPERATURE]).filter(cell["value"].isNotNull()),
        F.max(cell["value"]).alias("tempInDegC"),
        (count_if(cell["qualityControl"].isin(*SUSPECT_FLAGS)) > 0).alias("flagged"),
    )
    differences = {
        name: F.abs(temperature - col(name)["value"]) for name in _NEIGHBOUR_OFFSETS
    }
    report_features = with_neighbours(
        reports, "tempInDegC", _NEIGHBOUR_OFFSETS, _MAX_NEIGHBOUR_GAP
    ).select(
        *reports.columns,
        least(differences["before"], differences["after"]).alias("jump"),
        sum(
            difference.eqNullSafe(0).cast("int") for difference in differences.values()
        ).alias("equal_neighbours"),
        pmod(
            time_bucket("observationTime", timedelta(days=1) / _PARTS_OF_DAY),
            _PARTS_OF_DAY,
        ).alias("part_of_day"),
    )
    report_features = materialize(report_features, "reports")

    inliers = report_features.filter(
        is_possible_temperature(temperature) & (zeroifnull("jump") < _RAMP_RANGES[0][1])
    )
    baselines = inliers.groupBy("stationId", "part_of_day").agg(
        avg(temperature).alias("usual")
    )
    enriched = join_lookup(
        report_features,
        materialize(baselines, "habits"),
        ["stationId", "part_of_day"],
        "left",
    )
    features = [
        *_ramp_features(col("jump")),
        *_ramp_features(F.abs(temperature - col("usual"))),
        *(col("equal_neighbours") >= count for count in (2, 3, 4)),
    ]
    is_training = col("observationTime") < to_instant(train_before)
    score = fit_logistic(enriched.filter(is_training), features, col("flagged"))
    return enriched.filter(~is_training).select(
        *reports.columns, F.round(score, 6).alias("score")
    )


def _ramp_features(difference: Column) -> list[Column]:
    """Encode a difference as whole degrees within each segment, capping the influence of extreme values."""
    return [
        rint(clamp(difference, lower, upper)) - lower for lower, upper in _RAMP_RANGES
    ]
