"""Read and write named Parquet tables under a root directory.

Each table's schema is stored in its directory, so later sessions can resolve it by name without a metastore.
Parquet has no transactions, so a table must have one writer at a time. A load that creates a table or
deletes existing rows writes to a staging directory and swaps it in. If it fails before the swap, the table
is unchanged; if it fails during the swap, the next load or ``recover`` completes it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stationflow.session import SCAN_BYTES
from stationflow.sinks.swap import FolderSwap
from stationflow.storage import Location, configure_append, create_work_folder

WRITE_MODES = ("overwrite", "append", "truncate")

# Validation hook that runs after rows are staged and before they are visible. If it raises, the table is unchanged.
Check = Callable[[], None]

_TABLE_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_LAYOUT_FILE = "_layout.json"
_CATALOG_COMMENT = "Registered by stationflow"
# A row group is the smallest unit a task can read, so it must fit in a small input split.
_ROW_GROUP_BYTES = SCAN_BYTES // 2


class MissingTable(LookupError):
    """The table does not exist in the warehouse."""


class UnfinishedLoad(RuntimeError):
    """A table replacement is in progress or was interrupted."""


@dataclass(frozen=True)
class _TableLayout:
    schema: StructType
    partition_by: str | None

    def save(self, file: Location) -> None:
        file.write_text(
            json.dumps(
                {"schema": self.schema.jsonValue(), "partition_by": self.partition_by}
            )
        )

    @staticmethod
    def load(file: Location) -> _TableLayout:
        metadata = json.loads(file.read_text())
        return _TableLayout(
            StructType.fromJson(metadata["schema"]), metadata["partition_by"]
        )

    def read(self, folder: Location) -> DataFrame:
        return (
            folder.spark.read.schema(self.schema)
            .parquet(folder.path)
            .select(*self.schema.names)
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def fit_by_position(self, df: DataFrame) -> DataFrame:
        if len(df.columns) != len(self.schema):
            raise ValueError(
                f"The table has the columns {self.schema.names}, but the batch has {df.columns}."
            )
        renamed = df.toDF(*self.schema.names)
        return renamed.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )


class Warehouse:
    """A collection of Parquet tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    @classmethod
    def disposable(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse on shared storage that lasts until the application ends."""
        return cls(spark, create_work_folder(spark, "warehouse"))

    def names(self) -> list[str]:
        """List all table names."""
        return [
            name
            for name in self.root.names()
            if _TABLE_NAME.fullmatch(name) and self.exists(name)
        ]

    def exists(self, name: str) -> bool:
        return self._layout_file(name).exists() or bool(self._swap(name).unfinished())

    def columns(self, name: str) -> list[str]:
        """Return the table's column names after recovering any interrupted load."""
        self.recover(name)
        return self._layout(name).schema.names

    def table(self, name: str) -> DataFrame:
        """Read a whole table."""
        if self._swap(name).unfinished():
            raise UnfinishedLoad(
                f"A load of {name!r} has not finished. Wait for it, repeat it or call recover()."
            )
        return self._layout(name).read(self.root / name)

    def create_views(self) -> None:
        """Create a temporary view named after each table. Call again to pick up later loads."""
        for name in self.names():
            self.table(name).createOrReplaceTempView(name)

    def register(self, database: str) -> None:
        """Register each table in Spark's catalog as the external table ``database.name``. Call again after loads.

        With a metastore, other applications can then query the tables without this library.
        """
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{_validate_table_name(database)}`"
        )
        catalog = self.spark.catalog
        for name in self.names():
            full_name = f"`{database}`.`{name}`"
            layout = self._layout(name)
            # Only drop tables registered by this library. Any other table with this name makes CREATE TABLE fail.
            if (
                catalog.tableExists(full_name)
                and catalog.getTable(full_name).description == _CATALOG_COMMENT
            ):
                self.spark.sql(f"DROP TABLE {full_name}")
            partition_clause = (
                f"PARTITIONED BY (`{layout.partition_by}`)"
                if layout.partition_by
                else ""
            )
            location = json.dumps((self.root / name).qualified(), ensure_ascii=False)
            schema_ddl = layout.schema.toNullable().toDDL()
            self.spark.sql(
                f"CREATE TABLE {full_name} ({schema_ddl}) USING parquet {partition_clause} "
                f"LOCATION {location} COMMENT '{_CATALOG_COMMENT}'"
            )
            if layout.partition_by:
                catalog.recoverPartitions(full_name)

    def load(self, df: DataFrame, name: str, mode: str) -> None:
        """Write ``df`` to a table using one of the ``WRITE_MODES``."""
        loaders = dict(
            zip(WRITE_MODES, (self.overwrite, self.append, self.truncate_append))
        )
        if mode not in loaders:
            raise ValueError(f"Unknown write mode {mode!r}; use one of {WRITE_MODES}.")
        loaders[mode](df, name)

    def overwrite(
        self, df: DataFrame, name: str, partition_by: str | None = None
    ) -> None:
        """Create or replace a table, including its schema. ``df`` may be derived from the table itself."""
        if not self._create_if_absent(df, name, partition_by):
            self._replace(df, name, _TableLayout(df.schema, partition_by))

    def append(self, df: DataFrame, name: str, partition_by: str | None = None) -> None:
        """Create a table or append to it, matching columns by position rather than by name."""
        if not self._create_if_absent(df, name, partition_by):
            layout = self._layout(name)
            configure_append(layout.writer(layout.fit_by_position(df))).parquet(
                (self.root / name).path
            )

    def truncate_append(self, df: DataFrame, name: str) -> None:
        """Create a table or replace all its rows, preserving its schema and matching columns by position."""
        if not self._create_if_absent(df, name, None):
            layout = self._layout(name)
            self._replace(layout.fit_by_position(df), name, layout)

    def replace_partitions(
        self,
        df: DataFrame,
        name: str,
        partition_by: str,
        also: Collection = (),
        check: Check | None = None,
    ) -> None:
        """Overwrite only the partitions present in ``df``, and clear any others listed in ``also``.

        Without ``also`` or ``check``, Spark's dynamic partition overwrite is sufficient: the batch holds
        the full contents of its partitions, so an interrupted load can simply be rerun.
        """
        if self._create_if_absent(df, name, partition_by, check):
            return
        layout = self._partitioned_layout(name, partition_by)
        if also or check:
            self._replace(layout.fit_by_position(df), name, layout, also, check)
        else:
            writer = layout.writer(layout.fit_by_position(df)).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet((self.root / name).path, mode="overwrite")

    def matching_partitions(self, name: str, batch: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions present in ``batch``. Other partitions are pruned."""
        return self._in_partitions(
            name, _values(batch, self._layout(name).partition_by)
        )

    def merge(
        self,
        batch: DataFrame,
        name: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partition_by: str | None = None,
        touching: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in ``touching`` (default: ``batch``) with ``merge_fn(existing, batch)``.

        ``merge_fn`` must not move rows between partitions.
        """
        if not self.exists(name):
            self.overwrite(
                cluster_for_write(merge_fn(batch.limit(0), batch), partition_by),
                name,
                partition_by,
            )
            return
        self.recover(name)
        layout = self._partitioned_layout(name, partition_by)
        partitions = _values(batch if touching is None else touching, partition_by)
        merged = merge_fn(self._in_partitions(name, partitions), batch)
        merged = layout.fit_by_position(merged.select(*layout.schema.names))
        self._replace(cluster_for_write(merged, partition_by), name, layout, partitions)

    def upsert(
        self,
        batch: DataFrame,
        name: str,
        keys: list[str],
        partition_by: str | None = None,
    ) -> None:
        """Insert the batch's rows, replacing existing rows with the same non-null ``keys``."""
        self.merge(
            batch,
            name,
            lambda existing, new: new.unionByName(
                existing.join(new, keys, "left_anti")
            ),
            partition_by,
        )

    def recover(self, name: str) -> None:
        """Complete an interrupted table replacement."""
        self._swap(name).recover()

    def _create_if_absent(
        self,
        df: DataFrame,
        name: str,
        partition_by: str | None,
        check: Check | None = None,
    ) -> bool:
        self.recover(name)
        if self._layout_file(name).exists():
            return False
        if (self.root / name).names():
            raise FileExistsError(
                f"{(self.root / name).path} holds files that belong to no table of this warehouse."
            )
        self._replace(df, name, _TableLayout(df.schema, partition_by), check=check)
        return True

    def _replace(
        self,
        df: DataFrame,
        name: str,
        layout: _TableLayout,
        partitions: Collection | None = None,
        check: Check | None = None,
    ) -> None:
        """Stage and swap in the whole table, or only ``partitions`` plus those present in ``df``."""

        def write_staged(staging_dir: Location) -> None:
            layout.writer(df).parquet(staging_dir.path)
            layout.save(staging_dir / _LAYOUT_FILE)
            if check:
                check()

        subfolders = (
            None
            if partitions is None
            else [self._subfolder(layout.partition_by, value) for value in partitions]
        )
        self._swap(name).replace(write_staged, subfolders)

    def _subfolder(self, column: str, value: object) -> str:
        """Return Spark's directory name for a string, date or integer partition value."""
        catalog_utils = getattr(
            self.spark._jvm,
            "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils",
        )
        return catalog_utils.getPartitionPathString(
            column, None if value is None else str(value)
        )

    def _in_partitions(self, name: str, values: list | None) -> DataFrame:
        df = self.table(name)
        if values is None:
            return df
        partition_col = col(self._layout(name).partition_by)
        predicate = partition_col.isin([value for value in values if value is not None])
        return df.filter(
            predicate | partition_col.isNull() if None in values else predicate
        )

    def _swap(self, name: str) -> FolderSwap:
        return FolderSwap(self.root / _validate_table_name(name))

    def _layout_file(self, name: str) -> Location:
        return self.root / f"{_validate_table_name(name)}/{_LAYOUT_FILE}"

    def _layout(self, name: str) -> _TableLayout:
        if not self.exists(name):
            raise MissingTable(f"There is no table {name!r} in {self.root.path}.")
        return _TableLayout.load(self._layout_file(name))

    def _partitioned_layout(self, name: str, partition_by: str | None) -> _TableLayout:
        layout = self._layout(name)
        if layout.partition_by != partition_by:
            raise ValueError(
                f"{name!r} is partitioned by {layout.partition_by}, not by {partition_by}."
            )
        return layout


def cluster_for_write(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance by the partition column to avoid small files; large partitions are still split across tasks."""
    return df.hint("rebalance", partition_by) if partition_by else df


def _values(df: DataFrame, partition_by: str | None) -> list | None:
    return partition_by and [
        value for (value,) in df.select(partition_by).distinct().collect()
    ]


def _validate_table_name(name: str) -> str:
    if not _TABLE_NAME.fullmatch(name):
        raise ValueError(
            f"{name!r} is no table name: use letters, digits and underscores."
        )
    return name
