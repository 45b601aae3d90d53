"""Load daily observation files from multiple sites with differing schemas into one curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from stationflow.functions.times import parse_instant, parse_stamp
from stationflow.operators.curate import curate_observation
from stationflow.operators.joins import join_lookup
from stationflow.plans.observations import CURATED_COLUMNS
from stationflow.schemas import FILE_DAY, OBSERVATION, INGESTION_TIME
from stationflow.session import run_concurrently
from stationflow.sinks.load_log import log_rows_read
from stationflow.sinks.warehouse import Warehouse
from stationflow.sources.archive import (
    GOOD,
    RAGGED,
    parse_archive_rows,
    with_named_cells,
)
from stationflow.sources.csv_folder import extract_file_day
from stationflow.storage import cached

ARCHIVE_TABLE = "archived_observation"
RAGGED_TABLE = "archived_ragged_row"


def load_archive(
    files: DataFrame,
    warehouse: Warehouse,
    table: str = ARCHIVE_TABLE,
    ragged_table: str = RAGGED_TABLE,
    station_id_width: int | None = None,
) -> int:
    """Load ``file_path, file_text`` rows into ``table`` and return the number of rows read after the headers.

    Columns are mapped by header name. Repeated headers and ragged rows are skipped and counted in
    ``load_log``; ragged rows are quarantined in ``ragged_table`` with their file path. The load is
    idempotent: reloading a file replaces its previous rows, even if the file now has none.
    """
    if warehouse.exists(table) and "file_path" not in warehouse.columns(table):
        raise ValueError(
            f"{table!r} does not say which file each row came from. Load the files into another table."
        )
    rows = parse_archive_rows(
        files.withColumn(FILE_DAY, extract_file_day(col("file_path")))
    )
    kind = col("kind")
    landed = with_named_cells(rows, OBSERVATION.landing_schema.names).withColumns(
        {
            "timestamp": parse_instant("timestamp"),
            INGESTION_TIME: parse_stamp(INGESTION_TIME),
            "ragged_text": when(kind == RAGGED, col("row_text")),
        }
    )
    passthrough_cols = ["file_path", FILE_DAY, "row_number", "ragged_text"]

    with cached(
        curate_observation(
            landed, station_id_width=station_id_width, keep=[*passthrough_cols, "kind"]
        )
    ) as curated:
        rows_read, rows_skipped = curated.agg(
            count(kind), count_if(kind != GOOD)
        ).first()
        valid_rows = curated.filter(kind == GOOD).select(
            "file_path", FILE_DAY, *CURATED_COLUMNS
        )
        if warehouse.exists(table) and "copies" in warehouse.columns(table):
            valid_rows = valid_rows.withColumn("copies", lit(1))
        loaded_files = curated.select("file_path", FILE_DAY).distinct()

        def replace_file_rows(existing: DataFrame, batch: DataFrame) -> DataFrame:
            return batch.unionByName(
                join_lookup(existing, loaded_files, "file_path", "left_anti")
            )

        run_concurrently(
            warehouse.spark,
            lambda: warehouse.merge(
                valid_rows, table, replace_file_rows, FILE_DAY, touching=loaded_files
            ),
            lambda: warehouse.merge(
                curated.filter(kind == RAGGED).select(*passthrough_cols),
                ragged_table,
                replace_file_rows,
            ),
        )
    log_rows_read(warehouse, {table: rows_read}, rows_skipped)
    return rows_read
