"""Post-load data quality checks on the warehouse."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, NumericType, TimestampType

from stationflow.functions.columns import as_column
from stationflow.operators.records import union_batches
from stationflow.schemas import ENTITIES, OBSERVATION, TEMPERATURE, Entity
from stationflow.sinks.warehouse import Warehouse

STATE_LOG = "table_state_log"


def log_table_states(warehouse: Warehouse, stage: int) -> None:
    """Write each entity table's row, distinct id and temperature counts to ``table_state_log`` under ``stage``.

    The tables are unioned and counted in a single aggregation, with an index identifying each source table.
    """
    entities = [entity for entity in ENTITIES if warehouse.exists(entity.name)]
    if not entities:
        return

    def read_table(entity: Entity) -> DataFrame:
        id_column, temperature = (
            ("stationId", TEMPERATURE.column)
            if entity is OBSERVATION
            else ("id", lit(None))
        )
        return warehouse.table(entity.name).select(
            lit(entities.index(entity)).alias("number"),
            col(id_column).cast("string").alias("id"),
            isnotnull(temperature).alias("has_temperature"),
        )

    def build_table_state(entity: Entity) -> Column:
        matches_table = col("number") == entities.index(entity)
        return struct(
            lit(stage).alias("stage"),
            lit(entity.name).alias("table_name"),
            _sum_if("rows", matches_table).alias("row_count"),
            count_if(matches_table & col("id").isNotNull()).alias("distinct_ids"),
            _sum_if("temperatures", matches_table).alias("temp_readings"),
        )

    by_id = union_batches(*map(read_table, entities)).groupBy("number", "id")
    id_counts = by_id.agg(
        count("*").alias("rows"), count_if("has_temperature").alias("temperatures")
    )
    states = id_counts.agg(
        array(*map(build_table_state, entities)).alias("states")
    ).select(inline("states"))
    warehouse.replace_partitions(states, STATE_LOG, "stage")


def profile_tables(warehouse: Warehouse, table_names: Sequence[str]) -> DataFrame:
    """Return the row count, non-null count and distinct count for each table and column.

    Tables are unpivoted to (column index, value) pairs and counted in one aggregation per data type. A single
    aggregation would need a grouping key with a field for every type, which would spill to disk on large tables.
    """
    columns, cells_by_type = [], defaultdict(list)
    for table_name in table_names:
        df = warehouse.table(table_name)
        for scan_columns in _group_columns_for_scans(df):
            column_indexes = lit(
                [len(columns) + df.columns.index(column) for column in scan_columns]
            )
            unpivoted = df.select(
                posexplode(array(*map(as_column, scan_columns))).alias("pos", "value")
            )
            cells = unpivoted.select(
                column_indexes[col("pos")].alias("number"), "value"
            )
            cells_by_type[df.schema[scan_columns[0]].dataType].append(cells)
        columns += [(table_name, field) for field in df.schema]

    def profile_column(column_index: int, table_name: str, column_name: str) -> Column:
        matches_column = col("number") == column_index
        has_value = matches_column & col("value").isNotNull()
        return struct(
            lit(column_index).alias("number"),
            lit(table_name).alias("table_name"),
            lit(column_name).alias("column_name"),
            _sum_if("count", matches_column).alias("row_count"),
            _sum_if("count", has_value).alias("filled_count"),
            count_if(has_value).alias("distinct_count"),
        )

    def profile_columns_of_type(data_type: DataType) -> DataFrame:
        value_counts = (
            union_batches(*cells_by_type[data_type]).groupBy("number", "value").count()
        )
        profiles = [
            profile_column(index, table_name, field.name)
            for index, (table_name, field) in enumerate(columns)
            if field.dataType == data_type
        ]
        return value_counts.agg(array(profiles).alias("profiles")).select(
            inline("profiles")
        )

    return (
        union_batches(*map(profile_columns_of_type, cells_by_type))
        .coalesce(1)
        .sortWithinPartitions("number")
        .drop("number")
    )


def _group_columns_for_scans(df: DataFrame) -> list[list[str]]:
    """Group columns into scans: one per numeric or timestamp type, and one for each remaining column.

    Strings such as ids and names can be long and high-cardinality, so no task holds more than one such column.
    """
    column_groups = defaultdict(list)
    for field in df.schema:
        is_fixed_width = isinstance(field.dataType, (NumericType, TimestampType))
        column_groups[field.dataType if is_fixed_width else field.name].append(
            field.name
        )
    return list(column_groups.values())


def _sum_if(column: str, condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col(column))))
