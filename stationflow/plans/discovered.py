"""Write records to CSV with inferred headers, to capture fields that no schema declares."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    lit,
    map_keys,
    posexplode,
    size,
    timestamp_micros,
    unix_micros,
)

from stationflow.operators.headers import (
    conform_to_header,
    with_ingestion_timestamp,
    parse_record_fields,
)
from stationflow.schemas import INGESTION_TIME
from stationflow.session import run_concurrently
from stationflow.sinks.csv_folder import csv_daily_sink, csv_snapshot_sink
from stationflow.sinks.runs import run_label

_RUN_FOLDER = "landing_run"
# Spark's CSV reader accepts at most 20,480 columns.
_MAX_FIELDS = 20_000


def write_runs_with_headers(
    json_records: DataFrame, headers: DataFrame, path: str
) -> None:
    """Write records as CSV under ``path``, partitioned by run. A rerun overwrites its own partition.

    ``headers`` has one row per ``run_ts``. Runs with identical headers share one write.
    """
    records = parse_record_fields(json_records)

    def write_runs(header: list[str], runs: list[int]) -> None:
        run_records = records.filter(
            col("run_ts").isin([timestamp_micros(lit(run)) for run in runs])
        )
        labelled = run_records.select(
            run_label().alias(_RUN_FOLDER),
            col("run_ts").alias(INGESTION_TIME),
            "record",
        )
        csv_daily_sink(
            with_ingestion_timestamp(
                conform_to_header(labelled, header), col(INGESTION_TIME)
            ),
            path,
            _RUN_FOLDER,
        )

    non_empty_headers = headers.withColumn(
        "header", array_remove("header", INGESTION_TIME)
    ).filter(size("header") > 0)
    runs_by_header = (
        non_empty_headers.groupBy("header")
        .agg(collect_list(unix_micros("run_ts")))
        .collect()
    )
    run_concurrently(
        records.sparkSession,
        *(partial(write_runs, header, runs) for header, runs in runs_by_header),
    )


def land_all_fields(stamped_records: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with the records, using the union of their fields as the header.

    Columns are ordered by their earliest position in any record, with the ingestion timestamp last.
    """
    field_positions = stamped_records.select(
        posexplode(map_keys("record")).alias("place", "field")
    )
    fields = (
        field_positions.filter(col("field") != INGESTION_TIME)
        .groupBy("field")
        .agg(F.min("place").alias("place"))
    )
    header = [
        row.field for row in fields.orderBy("place", "field").take(_MAX_FIELDS + 1)
    ]
    if len(header) > _MAX_FIELDS:
        raise ValueError(
            f"The records for {path} have more than {_MAX_FIELDS} fields, too many for a CSV file."
        )
    csv_snapshot_sink(
        stamped_records.select(
            *(col("record")[field].alias(field) for field in header), INGESTION_TIME
        ),
        path,
    )
