"""Helpers for reading a corpus, building document keys and materializing intermediate tables.

A documents table has an integer ``doc_id`` and a ``text`` column. Operators pass all other columns
through, overwriting any that share a name with an output column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from stationflow.session import setting
from stationflow.storage import materialize

KEY_TYPE = "struct<unnamed: boolean, doc_id: long, digest: long>"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<name>.parquet`` from a corpus."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_of(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def document_key() -> Column:
    """Build a sortable key that identifies a document even when ids are duplicated or null.

    Keys sort by id, nulls last, and then by text hash. Rows with the same id and hash are treated
    as the same document.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_of()).alias("digest"),
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns."""
    temp_col = unused_column_name(df, "result")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_findings(
    documents: DataFrame, findings: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``findings`` (unique document key, value), adding the value as ``output_col``; null if unmatched.

    Uses a sort-merge join to prevent a broadcast: findings grow with the corpus, and their arrays are
    far larger in memory than their file sizes suggest.
    """
    join_key = unused_column_name(documents, f"{output_col}_key")
    keyed = documents.withColumn(join_key, document_key())
    return keyed.join(
        findings.toDF(join_key, output_col).hint("merge"), join_key, "left"
    ).drop(join_key)


def settle(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its upstream shuffle files.

    Spark otherwise retains shuffle files until garbage collection, so a multi-step job would need
    disk space for all of its steps at once.
    """
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(df, name, folder)
