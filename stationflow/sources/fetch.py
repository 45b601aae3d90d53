"""Fetch the responses for a DataFrame of requests, retrying transient failures."""

from __future__ import annotations

import itertools
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stationflow.operators.records import is_accepted
from stationflow.session import run_concurrently
from stationflow.sinks.runs import RUN_COLUMN, collect_run_times, store_by_run
from stationflow.sinks.warehouse import Warehouse
from stationflow.storage import create_work_folder

RESPONSE_TABLE = "response"
RETRIED_TABLE = "retried_response"
REJECT_TABLE = "rejected_request"


class Service(Protocol):
    """A request handler backed by the live web service or by stored responses."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one row per request: its columns, then at least ``response_id, fetched_at, status, reason``.

        Requests have at least ``run_ts``, ``url`` and ``attempt``.
        """


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum attempts per request and the initial backoff delay, which doubles with each further retry."""

    attempts: int = 3
    pause_seconds: float = 0.0

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("A request needs at least one attempt.")


def is_retryable(status: Column) -> Column:
    """Return whether a failure is transient: a timeout, throttling or a server error."""
    return status.isNull() | (status == 429) | status.between(500, 599)


def rest_fetch(
    requests: DataFrame,
    service: Service,
    policy: RetryPolicy = RetryPolicy(),
    get_next_requests: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Send requests with retries and return the response to every attempt.

    ``attempt`` starts at 1, and ``final`` marks a request's last attempt. Requests are sent in batches.
    ``get_next_requests`` derives follow-up requests from a batch's responses; those not yet made in their
    run are sent with the retries in the next batch.

    Each batch is written to shared storage before it is read, so neither downstream actions nor
    executor loss can resend a completed batch.
    """
    spark = requests.sparkSession
    work_dir = create_work_folder(requests.sparkSession, "responses")
    is_final = ~is_retryable(col("status")) | (col("attempt") >= policy.attempts)
    pending = requests.withColumn("attempt", lit(1))
    for batch_id in itertools.count():
        responses = service.answer(pending).withColumn("final", is_final)
        responses.write.parquet(f"{work_dir}/{batch_id}")
        reader = spark.read.schema(responses.schema).option("recursiveFileLookup", True)
        responses = reader.parquet(f"{work_dir}/{batch_id}")
        attempts = reader.parquet(work_dir)

        pending = responses.filter(~col("final")).select(
            *requests.columns, (col("attempt") + 1).alias("attempt")
        )
        if get_next_requests:
            new_requests = get_next_requests(responses).join(
                attempts, ["run_ts", "url"], "left_anti"
            )
            pending = pending.unionByName(new_requests.withColumn("attempt", lit(1)))
        max_pending_attempt = pending.agg(F.max("attempt")).first()[0]
        if max_pending_attempt is None:
            return attempts
        if max_pending_attempt > 1:
            time.sleep(policy.pause_seconds * 2 ** (max_pending_attempt - 2))


def fetch_and_store(
    requests: DataFrame,
    service: Service,
    warehouse: Warehouse,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Send requests, write each final response to the ``response`` table, and return that table.

    Earlier attempts go to ``retried_response``, and requests that were not accepted also go to
    ``rejected_request``. Refetching a run overwrites its rows in all three tables.
    """
    attempts = rest_fetch(requests, service, policy)
    is_final = col("final")
    runs = collect_run_times(attempts)

    def make_write_task(table_name: str, condition: Column) -> Callable[[], None]:
        return lambda: store_by_run(
            attempts.filter(condition).drop("final"), warehouse, table_name, runs
        )

    run_concurrently(
        warehouse.spark,
        make_write_task(RESPONSE_TABLE, is_final),
        make_write_task(RETRIED_TABLE, ~is_final),
        make_write_task(REJECT_TABLE, is_final & ~is_accepted()),
    )
    return warehouse.table(RESPONSE_TABLE).drop(RUN_COLUMN)
