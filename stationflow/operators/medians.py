"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor

from stationflow.operators.joins import join_lookup


def compute_group_medians(
    df: DataFrame, keys: list[str], column: str, band_width: float
) -> DataFrame:
    """Compute each group's ``size`` and exact ``median``, averaging the two middle values if the size is even.

    Spark's built-in ``median`` holds an entire group in memory. Instead, a histogram with buckets of
    ``band_width`` locates the median, and only the distinct values in the median buckets are ranked.
    ``df`` is read twice and must not contain nulls.
    """
    bucketed = df.select(*keys, column, floor(col(column) / band_width).alias("band"))
    group_window = Window.partitionBy(*keys)

    def cumulative_count(order_by: str) -> Column:
        return F.sum("count").over(group_window.orderBy(order_by))

    histogram = bucketed.groupBy(*keys, "band").count()
    median_buckets = (
        histogram.withColumns(
            {
                "rank": cumulative_count("band"),
                "size": F.sum("count").over(group_window),
            }
        )
        .filter(_contains_median_rank())
        .select(
            *keys,
            "band",
            "size",
            F.min(col("rank") - col("count")).over(group_window).alias("below"),
        )
    )
    value_counts = (
        join_lookup(bucketed, median_buckets, [*keys, "band"])
        .groupBy(*keys, "size", "below", column)
        .count()
    )
    middle_values = value_counts.withColumn(
        "rank", col("below") + cumulative_count(column)
    ).filter(_contains_median_rank())
    return middle_values.groupBy(*keys, "size").agg(avg(column).alias("median"))


def _contains_median_rank() -> Column:
    """Check whether the ``count`` ranks ending at ``rank`` include a median rank for a group of ``size`` rows."""
    rank = col("rank")
    count = col("count")
    size = col("size")
    return (2 * rank >= size) & (2 * (rank - count) <= size)
