"""Spark session setup, temporary config overrides and concurrent execution of independent actions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 12

# An observation takes about ten bytes in Parquet, and ten to forty times that in a sort or a hash table.
SCAN_BYTES = 16 << 20

# None of these settings affects results: the jobs work in any session, regardless of its time zone.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Feed text compresses about 20x, so even a small file is worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.compression.codec": "zstd",
    # The default INT96 has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a call site for every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to spark-submit applies."""
    builder = SparkSession.builder.appName("stationflow").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of the ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


def cap_setting(
    spark: SparkSession, name: str, limit: int
) -> AbstractContextManager[None]:
    """Cap a count or byte-size setting at ``limit`` within the ``with`` block. A lower value is left unchanged."""
    number, unit = re.match(
        r"(\d+)([kmgtp]?)", spark.conf.get(name).strip().lower()
    ).groups()
    current_value = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return setting(spark, name, str(limit)) if current_value > limit else nullcontext()


def small_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the input partition size within the ``with`` block, for stages that hold a task's rows in memory."""
    return cap_setting(spark, "spark.sql.files.maxPartitionBytes", SCAN_BYTES)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
