"""HTTP client for the live web service. This is the only place where the weather jobs run Python on executors."""

from __future__ import annotations

import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, timestamp_micros, xxhash64

# A transport takes a URL and a timeout in seconds and returns (status, reason, body).
Transport = Callable[[str, float], tuple[int, str, str]]

_HEADERS = {
    "User-Agent": "stationflow",
    "Accept": "application/geo+json, application/json",
}
_HTTP_RESPONSE_SCHEMA = "fetched_micros bigint, status int, reason string, body string"
# Bodies can be large, so limit how many responses a task holds in memory at once.
_RESPONSES_PER_BATCH = 64
_IDS_PER_TURN = 2**38

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def response_id(attempt: Column) -> Column:
    """Generate a response ID that is greater than every ID from an earlier ``attempt``."""
    return attempt * _IDS_PER_TURN + pmod(xxhash64("run_ts", "url"), _IDS_PER_TURN)


def http_get(url: str, timeout: float) -> tuple[int, str, str]:
    """Send a GET request. Return HTTP error responses normally and raise only if no response is received."""
    try:
        response = urllib.request.urlopen(
            urllib.request.Request(url, headers=_HEADERS), timeout=timeout
        )
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        return (
            response.status,
            response.reason,
            response.read().decode("utf-8", "replace"),
        )


@dataclass(frozen=True)
class WebService:
    """Sends one GET per request from the executors.

    Concurrency is capped at ``tasks * threads`` requests regardless of cluster size, so these two
    settings control the load on the service. A request that receives no response gets a null status
    and the error as its reason.
    """

    transport: Transport = http_get
    timeout_seconds: float = 30.0
    tasks: int = 8
    threads: int = 4

    def answer(self, requests: DataFrame) -> DataFrame:
        partitioned = requests.repartition(self.tasks, "url")
        responses = partitioned.mapInArrow(
            self._answer_batches, f"{requests.schema.toDDL()}, {_HTTP_RESPONSE_SCHEMA}"
        )
        return responses.select(
            *requests.columns,
            response_id(col("attempt")).alias("response_id"),
            timestamp_micros("fetched_micros").alias("fetched_at"),
            "status",
            "reason",
            "body",
        )

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fields = {
            "fetched_micros": pa.int64(),
            "status": pa.int32(),
            "reason": pa.string(),
            "body": pa.string(),
        }
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                    chunk = batch.slice(offset, _RESPONSES_PER_BATCH)
                    responses = pool.map(self._attempt, chunk["url"].to_pylist())
                    for (name, data_type), values in zip(
                        fields.items(), zip(*responses)
                    ):
                        chunk = chunk.append_column(name, pa.array(values, data_type))
                    yield chunk

    def _attempt(self, url: str) -> tuple[int, int | None, str, str | None]:
        try:
            status, reason, body = self.transport(url, self.timeout_seconds)
        except (OSError, ValueError, http.client.HTTPException) as error:
            status, reason, body = None, f"{type(error).__name__}: {error}", None
        return time.time_ns() // 1_000, status, reason, body
