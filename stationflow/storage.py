"""Directory utilities for any file system Spark can access, and temporary tables that survive executor loss."""

from __future__ import annotations

import secrets
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._hadoop_path.getName()

    @property
    def parent(self) -> Location:
        return Location(
            self.spark,
            self._file_system.makeQualified(self._hadoop_path).getParent().toString(),
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports file paths."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def visible_names(self) -> list[str]:
        """Return the entry names, excluding hidden ones that Spark's readers ignore."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"{self.path} could not be renamed to {target.path}.")

    def lines(self) -> Iterator[str]:
        """Lazily yield the lines of this text file, decompressing it according to its extension."""
        codec_factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self.spark._jsc.hadoopConfiguration()).getCodec(
            self._hadoop_path
        )
        java_io = self.spark._jvm.java.io
        stream = self._file_system.open(self._hadoop_path)
        decompressed = stream if codec is None else codec.createInputStream(stream)
        reader = java_io.BufferedReader(
            java_io.InputStreamReader(decompressed, "UTF-8")
        )
        try:
            while (line := reader.readLine()) is not None:
                yield line + "\n"
        finally:
            reader.close()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedFolder(Location):
    """A new, uniquely named directory. The library can only delete directories created this way."""

    def __init__(self, parent: Location, purpose: str):
        super().__init__(
            parent.spark, f"{parent.path.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
        )
        self.make_folder()

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)


def shared_root(spark: SparkSession) -> Location:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="stationflow-"))
        root = context.getCheckpointDir()
    return Location(spark, root)


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared directory that is deleted when the application exits."""
    folder = ManagedFolder(shared_root(spark), purpose)
    folder.remove_at_exit()
    return folder.path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a shared directory that is deleted when the ``with`` block exits."""
    folder = ManagedFolder(shared_root(spark), purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


def configure_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure a writer to append files to a directory.

    The write commits under its own application attempt ID. With the default ID, Hadoop would also
    commit any output left in the directory by the completed tasks of a killed job.
    """
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, purpose: str, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet table on shared storage and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics. The
    table is written to a new subdirectory of ``folder`` if given; otherwise it is deleted on application exit.
    """
    spark = rows.sparkSession
    path = (
        f"{folder}/{purpose}-{uuid.uuid4().hex}"
        if folder
        else create_work_folder(spark, purpose)
    )
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
