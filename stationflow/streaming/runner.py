"""Run streaming queries that process all available data and then stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from stationflow.sinks.warehouse import Warehouse
from stationflow.storage import cached

BatchHandler = Callable[[DataFrame, int], None]


def process_available_batches(
    stream: DataFrame,
    checkpoint: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Pass each available micro-batch to ``handler``.

    On restart, an interrupted batch is replayed with the same batch ID and rows, so
    ``handler`` must be idempotent.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    writer.trigger(availableNow=True).foreachBatch(handler).start().awaitTermination()


def with_batch_cache(handler: BatchHandler) -> BatchHandler:
    """Cache each batch while ``handler`` runs, for handlers that read it more than once."""

    def cached_handler(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            handler(batch_df, batch_id)

    return cached_handler


def upsert_streaming_aggregates(
    aggregates: DataFrame,
    checkpoint: str,
    warehouse: Warehouse,
    table_name: str,
    keys: list[str],
    partition_by: str | None = None,
) -> None:
    """Upsert the changed rows of a streaming aggregation. Rows hold totals, so replaying a batch is idempotent."""
    upsert = with_batch_cache(
        lambda updates_df, _: warehouse.upsert(
            updates_df, table_name, keys, partition_by
        )
    )
    process_available_batches(aggregates, checkpoint, upsert, output_mode="update")
