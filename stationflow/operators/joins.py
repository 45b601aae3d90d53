"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

_FIELD_OVERHEAD = 24
_NUM_SALTS = 32


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``facts`` to a table with one row per key.

    There is no broadcast hint because lookups grow with the station network, so Spark should check
    their size before broadcasting. For larger lookups, adaptive query execution (AQE) splits skewed
    partitions, but only if both sides come directly from a shuffle. A lookup that was just aggregated
    by the join key does not, so it is rebalanced first.
    """
    return facts.join(lookup.hint("rebalance"), on, how)


def semi_join_and_project(
    wide_df: DataFrame,
    keys: DataFrame,
    project: Callable[[DataFrame], DataFrame],
    range_col: str,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Semi-join ``wide_df`` to ``keys`` and apply ``project``, without shuffling the wide rows.

    If the keys fit in ``max_broadcast_bytes``, they are broadcast and the min/max of their string column
    ``range_col`` is pushed down to the scan. Otherwise, all rows are projected before the join.
    """
    size_bytes, min_key, max_key = keys.agg(
        _estimate_size_bytes(keys), F.min(range_col), F.max(range_col)
    ).first()
    if size_bytes > max_broadcast_bytes:
        return join_lookup(project(wide_df), keys, keys.columns, "left_semi")
    return project(
        wide_df.filter(col(range_col).between(min_key, max_key)).join(
            broadcast(keys), keys.columns, "left_semi"
        )
    )


def join_stream(
    stream: DataFrame, lookup: DataFrame, on: str, max_broadcast_bytes: int = 64 << 20
) -> DataFrame:
    """Inner-join a stream to a static table of string columns with one row per key.

    AQE does not apply to stateful streams, so the join strategy is chosen here. The lookup is broadcast
    if its estimated size is small enough. Otherwise, the join key is salted and the lookup is replicated
    once per salt to spread hot keys across partitions.
    """
    if lookup.agg(_estimate_size_bytes(lookup)).first()[0] <= max_broadcast_bytes:
        return stream.join(broadcast(lookup), on)
    salted_stream = stream.withColumn(
        "_salt", pmod(xxhash64(spark_partition_id(), *stream.columns), _NUM_SALTS)
    )
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
    )
    return salted_stream.join(salted_lookup.hint("merge"), [on, "_salt"]).drop("_salt")


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    field_sizes = (
        zeroifnull(octet_length(col(name).cast("string"))) + _FIELD_OVERHEAD
        for name in df.columns
    )
    return zeroifnull(F.sum(sum(field_sizes)))
