"""A service that replays stored responses to simulate a crawl without network access."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    element_at,
    least,
    raise_error,
    size,
    sort_array,
    when,
)

from stationflow.operators.limits import top_n_per_group

_REQUEST_JOIN_KEYS = ["run_ts", "url"]


@dataclass(frozen=True)
class ReplayService:
    """Replays a request's k-th stored response on its k-th attempt, repeating the last once they are exhausted.

    A request with no stored response gets status 404. ``contents`` lists the stored payload columns to return
    along with the timestamp and status. A request can be attempted at most ``max_attempts`` times.
    """

    stored: DataFrame
    contents: Sequence[str] = ("body",)
    max_attempts: int = 100

    def answer(self, requests: DataFrame) -> DataFrame:
        # Select responses by id first, so that only the selected payloads are transferred.
        keys = self.stored.select(*_REQUEST_JOIN_KEYS, "response_id")
        ids_by_request = top_n_per_group(
            keys, _REQUEST_JOIN_KEYS, ["response_id"], self.max_attempts
        ).groupBy(*_REQUEST_JOIN_KEYS)
        ids_by_request = ids_by_request.agg(
            sort_array(collect_list("response_id")).alias("turns")
        )
        replay_id = element_at("turns", least("attempt", size("turns")))
        checked_id = when(col("attempt") <= self.max_attempts, replay_id).otherwise(
            raise_error("Raise max_attempts.")
        )
        requests_with_ids = requests.join(
            ids_by_request, _REQUEST_JOIN_KEYS, "left"
        ).withColumn("response_id", checked_id)

        responses = self.stored.select(
            *keys.columns, "fetched_at", "status", "reason", *self.contents
        )
        is_unmatched = col("response_id").isNull()
        return requests_with_ids.join(responses, keys.columns, "left").select(
            *requests.columns,
            "response_id",
            coalesce("fetched_at", "run_ts").alias("fetched_at"),
            when(is_unmatched, 404).otherwise(col("status")).alias("status"),
            when(is_unmatched, "Not Found").otherwise(col("reason")).alias("reason"),
            *self.contents,
        )
