"""Response sources for ingestion: stored responses from earlier runs, or a site crawl."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from stationflow.functions.times import TimestampLike
from stationflow.operators.joins import semi_join_and_project
from stationflow.operators.keys import REQUEST_KEY
from stationflow.operators.limits import States, filter_by_state, filter_by_time_range
from stationflow.operators.records import union_batches
from stationflow.schemas import RESPONSE_COLUMNS, STATION, Entity
from stationflow.sinks.runs import read_runs, collect_run_times, store_by_run
from stationflow.sinks.warehouse import Warehouse
from stationflow.sources.fetch import RetryPolicy, rest_fetch
from stationflow.sources.request_table import Parameter
from stationflow.sources.sites import Endpoint, Site, with_initial_page_counters
from stationflow.sources.web import response_id

# Parses responses into rows, dropping the raw bodies but keeping ``run_ts`` and ``request_key``.
Unpack = Callable[[DataFrame], DataFrame]


class Feed(Protocol):
    """A source of unpacked responses. Parameters are hints: the caller reapplies bounds and limits."""

    @property
    def runs(self) -> list[str]:
        """The ISO 8601 timestamps of the runs that the feed covers."""

    def for_run(self, run_ts: TimestampLike | None) -> Feed:
        """Return this feed scoped to one run. ``None`` uses the feed's default."""

    def listing(self, states: States, limit: int | None, unpack: Unpack) -> DataFrame:
        """Return the station listing responses for ``states``."""

    def lookup(
        self,
        entity: Entity,
        keys: DataFrame,
        params: Mapping[str, Parameter],
        unpack: Unpack,
    ) -> DataFrame:
        """Return the responses for ``keys``, a DataFrame of distinct ``run_ts, request_key`` pairs."""


@dataclass(frozen=True)
class StoredFeed:
    """A feed of stored responses from earlier runs. Without ``run_ts``, it covers all stored runs.

    A run can be identified by its exact timestamp or by its run stamp, which omits fractional seconds. Bodies
    are never shuffled: if the keys exceed ``max_broadcast_bytes``, they are joined to the unpacked rows instead.
    """

    responses: Callable[[Entity], DataFrame]
    run_ts: TimestampLike | None = None
    max_broadcast_bytes: int = 64 << 20

    @cached_property
    def runs(self) -> list[str]:
        return collect_run_times(self._of_run(STATION))

    def for_run(self, run_ts: TimestampLike | None) -> StoredFeed:
        return replace(self, run_ts=self.run_ts if run_ts is None else run_ts)

    def listing(self, states: States, limit: int | None, unpack: Unpack) -> DataFrame:
        return unpack(filter_by_state(self._of_run(STATION), states))

    def lookup(
        self,
        entity: Entity,
        keys: DataFrame,
        params: Mapping[str, Parameter],
        unpack: Unpack,
    ) -> DataFrame:
        return semi_join_and_project(
            self._of_run(entity), keys, unpack, "request_key", self.max_broadcast_bytes
        )

    def _of_run(self, entity: Entity) -> DataFrame:
        """Filter responses by run with a separate predicate, so the scan skips the bodies of all other runs."""
        return filter_by_time_range(
            self.responses(entity), self.run_ts, self.run_ts, "run_ts"
        )


@dataclass(frozen=True)
class CrawlFeed:
    """A feed that crawls ``site`` with retries and pagination, saving every attempt in ``store``.

    In its tables, such as ``county_responses``, ``response_id`` increases with each page and retry, so the store
    can itself be replayed or crawled. Recrawling a run overwrites its attempts. ``params`` holds extra request
    parameters by entity name; a list is sent as a repeated parameter.

    Pages are followed until a limit is reached, visiting each URL once. A link skipped because it points
    outside the site or ``follow_pages`` is disabled is returned as a reject with that reason.
    """

    site: Site
    store: Warehouse
    policy: RetryPolicy = RetryPolicy(pause_seconds=2.0)
    follow_pages: bool = True
    params: Mapping[str, Mapping[str, Parameter]] = field(default_factory=dict)
    run_ts: TimestampLike | None = None

    @cached_property
    def runs(self) -> list[str]:
        return collect_run_times(
            self.site.listing_keys(self.store.spark, self._run, None)
        )

    def for_run(self, run_ts: TimestampLike | None) -> CrawlFeed:
        requested_ts = self.run_ts if run_ts is None else run_ts
        return replace(
            self,
            run_ts=self.site.default_run() if requested_ts is None else requested_ts,
        )

    def listing(self, states: States, limit: int | None, unpack: Unpack) -> DataFrame:
        params = {
            "state": None if states is None else col("request_key"),
            "limit": limit,
        }
        return self.lookup(
            STATION,
            self.site.listing_keys(self.store.spark, self._run, states),
            params,
            unpack,
        )

    def lookup(
        self,
        entity: Entity,
        keys: DataFrame,
        params: Mapping[str, Parameter],
        unpack: Unpack,
    ) -> DataFrame:
        endpoint = self.site.endpoint(entity, self._run)
        limit = lit(params.get("limit"))
        is_below_limit = limit.isNull() | (col("features_before") < limit)
        first_pages = endpoint.first_pages(
            keys, {**params, **self.params.get(entity.name, {})}
        )
        attempts = self._crawl(endpoint, first_pages, is_below_limit)

        sequence_number = col("pages_before") * self.policy.attempts + col("attempt")
        with_ids = endpoint.with_bodies(attempts).withColumn(
            "response_id", response_id(sequence_number)
        )
        table = f"{entity.name}_responses"
        store_by_run(
            with_ids.select(*RESPONSE_COLUMNS, "attempt", "final"),
            self.store,
            table,
            self.runs,
        )
        responses = (
            read_runs(self.store, table, self.runs)
            .filter("final")
            .select(*RESPONSE_COLUMNS)
        )

        reason = "leads outside the site" if self.follow_pages else "was not asked for"
        skipped = (
            _next_page_requests(attempts)
            .filter(is_below_limit)
            .join(attempts, ["run_ts", "url"], "left_anti")
        )
        rejects = skipped.select(
            *REQUEST_KEY, "url", lit(f"The next page {reason}").alias("reason")
        ).distinct()
        return unpack(union_batches(responses, rejects))

    def _crawl(
        self, endpoint: Endpoint, first_pages: DataFrame, is_below_limit: Column
    ) -> DataFrame:
        if not self.follow_pages:
            return rest_fetch(
                _deduplicate_requests(with_initial_page_counters(first_pages)),
                endpoint,
                self.policy,
            )
        should_fetch = is_below_limit & endpoint.serves(col("url"))
        seed_requests = _deduplicate_requests(
            endpoint.foresee(first_pages, self.policy).filter(should_fetch)
        )
        return rest_fetch(
            seed_requests,
            endpoint,
            self.policy,
            lambda responses: _deduplicate_requests(
                _next_page_requests(responses).filter(should_fetch)
            ),
        )

    @cached_property
    def _run(self) -> TimestampLike | None:
        return self.site.default_run() if self.run_ts is None else self.run_ts


def _next_page_requests(responses: DataFrame) -> DataFrame:
    return responses.filter(col("page.next_url").isNotNull()).select(
        *REQUEST_KEY,
        col("page.next_url").alias("url"),
        (col("pages_before") + 1).alias("pages_before"),
        (col("features_before") + col("page.features")).alias("features_before"),
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by run and URL, keeping the earliest position in any pagination chain."""
    earliest = F.min(struct("pages_before", "features_before", "request_key")).alias(
        "earliest"
    )
    return (
        requests.groupBy("run_ts", "url")
        .agg(earliest)
        .select("run_ts", "url", "earliest.*")
    )
