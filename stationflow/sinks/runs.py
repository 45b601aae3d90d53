"""Tables partitioned by ingestion run, holding outputs such as responses and rejects."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, translate

from stationflow.functions.times import format_timestamp
from stationflow.sinks.warehouse import Warehouse

RUN_COLUMN = "run"


def collect_run_times(df: DataFrame) -> list[str]:
    """Collect the distinct ``run_ts`` values as sorted ISO 8601 strings. The result is small: one entry per run."""
    runs = df.select("run_ts").distinct()
    return sorted(
        run_time
        for (run_time,) in runs.select(format_timestamp("run_ts", "iso")).collect()
    )


def run_label() -> Column:
    """Format ``run_ts`` as a path-safe partition value, such as ``20250714T003004.218377Z``."""
    return translate(format_timestamp("run_ts", "iso"), "-:", "")


def store_by_run(
    df: DataFrame, warehouse: Warehouse, table_name: str, run_times: Iterable[str]
) -> None:
    """Overwrite the partitions for ``run_times`` (from ``collect_run_times``), clearing those with no new rows."""
    warehouse.replace_partitions(
        df.withColumn(RUN_COLUMN, run_label()),
        table_name,
        RUN_COLUMN,
        also=_to_run_labels(run_times),
    )


def read_runs(
    warehouse: Warehouse, table_name: str, run_times: Iterable[str]
) -> DataFrame:
    """Read the table's partitions for ``run_times``."""
    return (
        warehouse.table(table_name)
        .filter(col(RUN_COLUMN).isin(_to_run_labels(run_times)))
        .drop(RUN_COLUMN)
    )


def _to_run_labels(run_times: Iterable[str]) -> list[str]:
    return [run_time.replace("-", "").replace(":", "") for run_time in run_times]
