"""Per-station temperature baselines (mean and standard deviation) using iterative sigma clipping.

Each series is first aggregated to a count per distinct temperature. Most stations have only a few hundred
distinct values regardless of reporting frequency, so all iterations run on one array after a single shuffle.
High-cardinality stations fall back to running the same iterations as distributed aggregations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from stationflow.functions.columns import bind
from stationflow.operators.joins import join_lookup
from stationflow.storage import materialize

# Avoids clipping a constant series when floating-point error makes its mean differ slightly from its value.
_TOLERANCE = 1e-6
_STATE_TYPE = (
    "struct<points: bigint, kept: bigint, rounds: int, mean_temp: double, stddev_temp: double, "
    "low: double, high: double, settled: boolean>"
)


@dataclass(frozen=True)
class _SigmaClipper:
    """Update rule for one sigma-clipping pass, applied to a state struct that tracks the inlier bounds."""

    deviations: float
    max_passes: int

    @staticmethod
    def start() -> Column:
        values = (None, None, 0, None, None, float("-inf"), float("inf"), False)
        return struct(*map(lit, values)).cast(_STATE_TYPE)

    def advance(
        self, state: Column, inlier_count: Column, mean: Column, stddev: Column
    ) -> Column:
        """Return the next state, given the statistics of the points within the current bounds."""
        margin = self.deviations * stddev + _TOLERANCE
        return struct(
            coalesce(state["points"], inlier_count),
            inlier_count,
            state["rounds"] + when(inlier_count < state["kept"], 1).otherwise(0),
            mean,
            stddev,
            greatest(state["low"], mean - margin),
            least(state["high"], mean + margin),
            inlier_count.eqNullSafe(state["kept"]),
        ).cast(_STATE_TYPE)


def compute_clipped_baselines(
    series: DataFrame,
    deviations: float = 3.0,
    max_passes: int = 10,
    max_array_size: int = 50_000,
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of each station's temperatures.

    Each pass permanently drops points more than ``deviations`` standard deviations from the mean. The result
    also counts the total ``points``, the inliers (``kept``) and the passes that dropped outliers (``rounds``).
    """
    if deviations < 1:
        raise ValueError("With less than one deviation, a pass could drop every point.")
    clipper = _SigmaClipper(deviations, max_passes)
    value_counts = materialize(
        series.groupBy("stationId", col("tempInDegC").alias("value")).count(), "tallies"
    )
    oversized = (
        value_counts.groupBy("stationId")
        .count()
        .filter(col("count") > max_array_size)
        .select("stationId")
    )
    if oversized.isEmpty():
        states = _clip_in_arrays(value_counts, clipper)
    else:
        oversized = materialize(oversized, "oversized")
        states = _clip_in_arrays(
            join_lookup(value_counts, oversized, "stationId", "left_anti"), clipper
        ).unionByName(
            _clip_in_tables(
                join_lookup(series, oversized, "stationId", "left_semi"),
                oversized,
                clipper,
            )
        )
    return states.select("stationId", "state.*").drop("low", "high", "settled")


def _clip_in_arrays(value_counts: DataFrame, clipper: _SigmaClipper) -> DataFrame:
    def update_moments(acc: Column, entry: Column) -> Column:
        """Apply a count-weighted Welford update to the running mean and sum of squared deviations."""
        count = acc["size"] + entry["count"]
        delta = entry["value"] - acc["mean"]
        weight = entry["count"] / count
        return _moments_struct(
            count,
            acc["mean"] + delta * weight,
            acc["squares"] + delta * delta * acc["size"] * weight,
        )

    def run_pass(state: Column, _: Column) -> Column:
        inliers = F.filter(
            "tally", lambda entry: entry["value"].between(state["low"], state["high"])
        )
        moments = aggregate(
            inliers,
            _moments_struct(lit(0).cast("bigint"), lit(0.0), lit(0.0)),
            update_moments,
        )
        next_state = bind(
            moments,
            lambda m: clipper.advance(
                state, m["size"], m["mean"], sqrt(m["squares"] / m["size"])
            ),
        )
        return when(state["settled"], state).otherwise(next_state)

    arrays = value_counts.groupBy("stationId").agg(
        sort_array(collect_list(struct("value", "count"))).alias("tally")
    )
    passes = sequence(lit(0), lit(clipper.max_passes))
    return arrays.select(
        "stationId", aggregate(passes, clipper.start(), run_pass).alias("state")
    )


def _clip_in_tables(
    series: DataFrame, stations: DataFrame, clipper: _SigmaClipper
) -> DataFrame:
    points = materialize(series.select("stationId", "tempInDegC"), "points")
    states = stations.withColumn("state", clipper.start())
    state = col("state")
    value = col("tempInDegC")
    for _ in range(clipper.max_passes + 1):
        inliers = join_lookup(points, states, "stationId").filter(
            value.between(state["low"], state["high"])
        )
        stats = inliers.groupBy("stationId").agg(
            F.count("*").alias("size"),
            avg(value).alias("mean"),
            stddev_pop(value).alias("stddev"),
        )
        next_state = clipper.advance(
            state, col("size"), col("mean"), col("stddev")
        ).alias("state")
        states = materialize(
            states.join(stats, "stationId").select("stationId", next_state), "clipping"
        )
        if states.filter(~state["settled"]).isEmpty():
            break
    return states


def _moments_struct(count: Column, mean: Column, sum_sq_deviations: Column) -> Column:
    return struct(
        count.alias("size"), mean.alias("mean"), sum_sq_deviations.alias("squares")
    )
