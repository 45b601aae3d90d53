"""Audit log of the number of rows read by each load."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, current_timestamp, inline, lit, struct

from stationflow.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_LOG = "load_log"


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Count rows as they are written, avoiding an extra scan. Call the returned function only after the write."""
    metrics = Observation()
    return (
        df.observe(metrics, F.count(lit(1)).alias("rows")),
        lambda: metrics.get["rows"],
    )


def log_rows_read(
    warehouse: Warehouse, rows_read: Mapping[str, int | None], rows_skipped: int = 0
) -> None:
    """Append one row per loaded table to ``load_log``. A null count means that the input was missing."""
    entries = []
    for table_name, count in rows_read.items():
        log.info(
            "Rows read for the table %s: %s, of which %s were left out",
            table_name,
            count,
            rows_skipped,
        )
        entries.append(
            struct(
                lit(table_name).alias("table_name"),
                lit(count).cast("bigint").alias("rows_read"),
            )
        )
    if entries:
        log_df = warehouse.spark.range(1, numPartitions=1).select(
            current_timestamp().alias("loaded_at"),
            inline(array(entries)),
            lit(rows_skipped).cast("bigint").alias("rows_left_out"),
        )
        warehouse.append(log_df, LOAD_LOG)
