"""Skew-resistant window operations on per-station time series.

A single high-frequency feed may produce a third of all rows. To avoid sending a whole station to one task,
duplicates are aggregated before any shuffle and windows are partitioned by station and a short time slot.
A slot holds one point per distinct timestamp and shares only its boundary points or partial aggregates with
other slots, so every window's size is bounded by its time span. Trailing statistics process a longer period
of a station in one task, but only after a row count confirms that it is small.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode_outer,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from stationflow.functions.times import to_microseconds, time_bucket
from stationflow.operators.curate import OBSERVATION_KEY, has_key
from stationflow.schemas import INGESTION_TIME

SLOT_DURATION = timedelta(minutes=30)

# The function that merges partial aggregates for each statistic.
_MERGE_FUNCTIONS = {"count": F.sum, "min": F.min, "max": F.max, "sum": F.sum}
# Period length in windows. A period's last window is replicated into the next period, adding about 3% more points.
_WINDOWS_PER_PERIOD = 32
_PERIOD_KEY = ["stationId", "period"]


def aggregate_per_report(observations: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by ``stationId`` and ``observationTime``, dropping rows that lack either key."""
    # Sort-based aggregation is faster with the timestamp first, since it varies across a high-frequency feed's rows.
    reports = (
        observations.filter(has_key())
        .groupBy("observationTime", "stationId")
        .agg(*aggregates)
    )
    return reports.select(*OBSERVATION_KEY, *reports.columns[2:])


def latest_reading(column: str) -> Column:
    """Return an aggregate for the most recently ingested non-null reading, breaking ties by highest value."""
    return F.max(when(col(column).isNotNull(), struct(INGESTION_TIME, column)))[
        column
    ].alias(column)


def temperature_series(observations: DataFrame) -> DataFrame:
    """Return one non-null temperature per station and timestamp: ``stationId, observationTime, tempInDegC``."""
    return aggregate_per_report(observations, latest_reading("tempInDegC")).filter(
        col("tempInDegC").isNotNull()
    )


def slot_window() -> WindowSpec:
    """Return a window partitioned by station and ``slot``, ordered by observation time."""
    return Window.partitionBy("stationId", "slot").orderBy("observationTime")


def with_neighbours(
    series: DataFrame,
    column: str,
    offsets: Mapping[str, int],
    max_gap: timedelta,
    slot_duration: timedelta = SLOT_DURATION,
) -> DataFrame:
    """Add a ``struct<distance, value>`` column per name in ``offsets``, holding the point at that row offset.

    ``distance`` is in microseconds and never negative. A neighbour more than ``max_gap`` away is null.
    Most neighbours are in the same slot. The rest are boundary points (the first and last few) of
    another slot, and only boundary points are sorted across the whole station.
    """
    time = col("observationTime")
    max_offset = max(map(abs, offsets.values()))

    def build_neighbour(point: Column) -> Column:
        distance = F.abs(unix_micros(point["time"]) - unix_micros(time))
        return when(
            distance <= to_microseconds(max_gap),
            struct(distance.alias("distance"), point["value"].alias("value")),
        )

    def point_at(offset: int, window: WindowSpec) -> Column:
        return lead("point", offset).over(window)

    points = series.withColumns(
        {
            "slot": time_bucket(time, slot_duration),
            "point": struct(time.alias("time"), col(column).alias("value")),
        }
    )
    is_interior = (
        point_at(-max_offset, slot_window()).isNotNull()
        & point_at(max_offset, slot_window()).isNotNull()
    )
    neighbour_cols = {
        name: point_at(offset, slot_window()) for name, offset in offsets.items()
    }
    # Boundary points get a null slot to form one group per station. Interior points keep theirs to avoid skew.
    regrouped = points.withColumns(
        {**neighbour_cols, "slot": when(is_interior, col("slot"))}
    )
    resolved = regrouped.withColumns(
        {name: coalesce(name, neighbour_cols[name]) for name in offsets}
    )
    return resolved.select(
        *series.columns, *(build_neighbour(col(name)).alias(name) for name in offsets)
    )


def with_trailing_statistics(
    series: DataFrame,
    column: str,
    lookback: timedelta,
    slot_duration: timedelta = SLOT_DURATION,
) -> DataFrame:
    """Add ``trailing``: the rolling count, min, max and mean over ``(t - lookback, t]`` for each point.

    A sliding frame would rescan the window for every point, which is quadratic for a high-frequency feed.
    Instead, each window is split into a suffix of its first slot, the full slots in between and a prefix
    of the current slot. Each point is copied into the slot one ``lookback`` later, and each slot gets one
    row aggregating the full slots in between. Both kinds of helper row are flagged ``echo``. Two running
    aggregates then give the result in linear time. ``lookback`` must be a multiple of ``slot_duration``.

    For sparse slots, this almost triples the row count. The original points are therefore shuffled by station
    and long period first, and helper rows are generated within the task. Only skewed periods are partitioned
    by slot.
    """
    num_slots, remainder = divmod(lookback, slot_duration)
    if remainder:
        raise ValueError(
            f"A window of {lookback} is no whole number of slots of {slot_duration}."
        )
    point_slot = time_bucket("observationTime", slot_duration)
    slot_offset = pmod(unix_micros("observationTime"), to_microseconds(slot_duration))
    slots_per_period = num_slots * _WINDOWS_PER_PERIOD
    point_period = floor(point_slot / slots_per_period)
    shifted_period = floor((point_slot + num_slots) / slots_per_period)
    point_stats = {"count": lit(1), **dict.fromkeys(("min", "max", "sum"), col(column))}
    prefix_stats = col("own")
    is_last_in_slot = col("ends_slot")
    is_helper_row = col("echo")

    by_slot = Window.partitionBy(*_PERIOD_KEY, "slot")
    running_window = by_slot.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # In descending order, a point sorts before the shifted copy at the same offset, which is exactly one lookback old.
    suffix_window = running_window.orderBy(desc("phase"), "echo")
    prefix_window = running_window.orderBy("phase")
    full_slots_window = (
        Window.partitionBy(*_PERIOD_KEY)
        .orderBy("slot")
        .rangeBetween(min(1 - num_slots, -1), -1)
    )

    def with_prefix_stats(points: DataFrame) -> DataFrame:
        is_last = lead("phase").over(by_slot.orderBy("phase")).isNull()
        bucketed = points.withColumns({"slot": point_slot, "phase": slot_offset})
        return bucketed.withColumns(
            {
                "own": _merge_partial_aggregates(point_stats, prefix_window),
                "ends_slot": is_last,
            }
        )

    def with_full_slot_stats(points: DataFrame) -> DataFrame:
        return points.withColumn(
            "middle",
            _merge_partial_aggregates(
                prefix_stats, full_slots_window, is_last_in_slot & lit(num_slots > 1)
            ),
        )

    def explode_slot_rows(points: DataFrame, *slot_rows: Column) -> DataFrame:
        return points.select(
            *series.columns, "period", inline(array(*slot_rows))
        ).filter(is_helper_row.isNotNull())

    def finalize_stats(df: DataFrame) -> DataFrame:
        earlier_stats = _merge_partial_aggregates(
            {name: col(name) for name in _MERGE_FUNCTIONS}, suffix_window, is_helper_row
        )
        partials = df.withColumn("earlier", earlier_stats).filter(
            ~is_helper_row & point_period.eqNullSafe(col("period"))
        )
        count = col("count") + zeroifnull("earlier.count")
        trailing = struct(
            count.alias("count"),
            least("min", "earlier.min").alias("min"),
            greatest("max", "earlier.max").alias("max"),
            ((col("sum") + zeroifnull("earlier.sum")) / count).alias("mean"),
        )
        return partials.select(*series.columns, trailing.alias("trailing"))

    point_row = _slot_row(col("slot"), col("phase"), prefix_stats, echo=False)
    shifted_row = _slot_row(
        col("slot") + num_slots, col("phase"), point_stats, echo=True
    )
    full_slots_row = _slot_row(
        col("slot"), lit(to_microseconds(slot_duration)), col("middle"), echo=True
    )

    periods = series.withColumn(
        "period", explode_outer(sequence(point_period, shifted_period))
    )
    unskewed, skewed = map(
        with_prefix_stats, _split_skewed_periods(periods, slots_per_period)
    )
    unskewed_rows = explode_slot_rows(
        with_full_slot_stats(unskewed),
        point_row,
        shifted_row,
        when(is_last_in_slot, full_slots_row),
    )
    skewed_rows = explode_slot_rows(skewed, point_row, shifted_row).unionByName(
        explode_slot_rows(
            with_full_slot_stats(skewed.filter(is_last_in_slot)), full_slots_row
        )
    )
    return finalize_stats(unskewed_rows).unionByName(finalize_stats(skewed_rows))


def _split_skewed_periods(
    points: DataFrame, slots_per_period: int
) -> tuple[DataFrame, DataFrame]:
    """Split points into unskewed periods, repartitioned by station and period, and skewed periods.

    A period is skewed if it has more points than slots and more than an eighth of the average points per
    partition. This caps the broadcast at eight keys per partition, regardless of input size.
    """
    # Rows are exploded after this shuffle, so AQE must not coalesce its partitions by size. Whole periods
    # also distribute less evenly than slots, so use twice the configured partition count.
    num_partitions = 2 * int(
        points.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    size = col("period_points")
    # The join would drop null keys anyway. Filtering explicitly lets Spark reuse one count for the join and the total.
    keyed = points.filter(col("stationId").isNotNull() & col("period").isNotNull())
    period_sizes = keyed.groupBy(*_PERIOD_KEY).agg(F.count("*").alias("period_points"))
    avg_partition_size = period_sizes.agg(F.sum(size)).scalar() / num_partitions
    flagged = points.join(
        broadcast(
            period_sizes.filter(
                (size > slots_per_period) & (size > avg_partition_size / 8)
            )
        ),
        _PERIOD_KEY,
        "left",
    )
    unskewed, skewed = (
        flagged.filter(condition).select(*points.columns)
        for condition in (size.isNull(), size.isNotNull())
    )
    return unskewed.repartition(num_partitions, *_PERIOD_KEY), skewed


def _merge_partial_aggregates(
    stats: Column | Mapping[str, Column],
    window: WindowSpec,
    condition: Column | bool = True,
) -> Column:
    """Merge the partial count, min, max and sum in ``stats`` over the window's rows that satisfy ``condition``."""
    merged = (
        merge(when(lit(condition), stats[name])).over(window).alias(name)
        for name, merge in _MERGE_FUNCTIONS.items()
    )
    return struct(*merged)


def _slot_row(
    slot: Column, slot_offset: Column, stats: Column | Mapping[str, Column], echo: bool
) -> Column:
    """Build a row struct positioned ``slot_offset`` microseconds into a slot.

    ``echo`` marks a helper row, whose ``stats`` apply to the slot's points before that offset.
    """
    key_cols = [slot.alias("slot"), slot_offset.alias("phase"), lit(echo).alias("echo")]
    return struct(*key_cols, *(stats[name].alias(name) for name in _MERGE_FUNCTIONS))
