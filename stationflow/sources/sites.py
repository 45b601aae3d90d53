"""Crawl sources: the live web service, or stored responses replayed in its place."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, min_by, struct, when

from stationflow.functions.times import TimestampLike, to_instant
from stationflow.operators.chains import find_reachable_nodes
from stationflow.operators.joins import join_lookup
from stationflow.operators.keys import REQUEST_KEY
from stationflow.operators.limits import (
    States,
    top_n_per_group,
    parse_state_codes,
    filter_by_state,
    filter_by_time_range,
)
from stationflow.operators.records import is_accepted, parse_page_summary
from stationflow.schemas import STATION, Entity
from stationflow.sources.fetch import RetryPolicy, Service, is_retryable
from stationflow.sources.replay import ReplayService
from stationflow.sources.request_table import Parameter, build_request_url
from stationflow.storage import materialize


class Endpoint(Service, Protocol):
    """A site endpoint. Its responses include ``page``, the result of ``parse_page_summary`` for an accepted body."""

    def first_pages(
        self, keys: DataFrame, params: Mapping[str, Parameter]
    ) -> DataFrame:
        """Return ``run_ts, request_key, url`` for the first-page requests of ``keys``."""

    def foresee(self, first_pages: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return the first pages and all known subsequent pages, with ``pages_before`` and ``features_before``."""

    def serves(self, url: Column) -> Column:
        """Return whether the crawler may follow a link to ``url``."""

    def with_bodies(self, responses: DataFrame) -> DataFrame:
        """Return the responses with their ``body`` column."""


class Site(Protocol):
    """A source of responses for a crawl."""

    def default_run(self) -> TimestampLike | None:
        """Return the run to crawl when none is specified; ``None`` means all available runs."""

    def listing_keys(
        self, spark: SparkSession, run_ts: TimestampLike | None, states: States
    ) -> DataFrame:
        """Return the distinct ``run_ts, request_key`` pairs of the station listings for ``states``."""

    def endpoint(self, entity: Entity, run_ts: TimestampLike | None) -> Endpoint:
        """Return the endpoint that serves an entity's records."""


@dataclass(frozen=True)
class WebSite:
    """The web service at ``base_url``. Links outside the base URL are never followed."""

    service: Service
    base_url: str

    def default_run(self) -> TimestampLike:
        return datetime.now(timezone.utc)

    def listing_keys(
        self, spark: SparkSession, run_ts: TimestampLike | None, states: States
    ) -> DataFrame:
        codes = explode(lit([""] if states is None else parse_state_codes(states)))
        return spark.range(1, numPartitions=1).select(
            to_instant(run_ts).alias("run_ts"), codes.alias("request_key")
        )

    def endpoint(self, entity: Entity, run_ts: TimestampLike | None) -> Endpoint:
        return _WebEndpoint(self, entity)


@dataclass(frozen=True)
class StoredSite:
    """Replays stored responses. A request key's first pages are those of its URLs that no page links to."""

    responses: Callable[[Entity], DataFrame]

    def default_run(self) -> None:
        return None

    def listing_keys(
        self, spark: SparkSession, run_ts: TimestampLike | None, states: States
    ) -> DataFrame:
        listings = filter_by_time_range(
            self.responses(STATION), run_ts, run_ts, "run_ts"
        )
        return filter_by_state(listings, states).select(*REQUEST_KEY).distinct()

    def endpoint(self, entity: Entity, run_ts: TimestampLike | None) -> Endpoint:
        return _StoredEndpoint(
            filter_by_time_range(self.responses(entity), run_ts, run_ts, "run_ts")
        )


@dataclass(frozen=True)
class _WebEndpoint:
    site: WebSite
    entity: Entity

    def first_pages(
        self, keys: DataFrame, params: Mapping[str, Parameter]
    ) -> DataFrame:
        url = build_request_url(
            col("request_key"), self.site.base_url, self.entity.url_template, params
        )
        return keys.select(*REQUEST_KEY, url.alias("url"))

    def foresee(self, first_pages: DataFrame, policy: RetryPolicy) -> DataFrame:
        return with_initial_page_counters(first_pages)

    def answer(self, requests: DataFrame) -> DataFrame:
        return _with_page_summary(self.site.service.answer(requests))

    def serves(self, url: Column) -> Column:
        return url.startswith(f"{self.site.base_url.rstrip('/')}/")

    def with_bodies(self, responses: DataFrame) -> DataFrame:
        return responses


class _StoredEndpoint:
    """Reads stored bodies once to extract links and once at the end; intermediate steps use only a narrow table.

    All links are known up front, so pagination is resolved by pointer jumping instead of one iteration per page.
    """

    def __init__(self, stored_responses: DataFrame):
        self._stored = stored_responses
        self._pages = materialize(
            _with_page_summary(stored_responses).drop("body"), "pages"
        )

    def first_pages(
        self, keys: DataFrame, params: Mapping[str, Parameter]
    ) -> DataFrame:
        links = (
            self._pages.select("run_ts", col("page.next_url").alias("url"))
            .dropna()
            .distinct()
        )
        root_pages = join_lookup(
            self._pages.select(*REQUEST_KEY, "url"),
            links,
            ["run_ts", "url"],
            "left_anti",
        )
        return join_lookup(root_pages, keys, REQUEST_KEY, "left_semi")

    def foresee(self, first_pages: DataFrame, policy: RetryPolicy) -> DataFrame:
        attempts = top_n_per_group(
            self._pages, ["run_ts", "url"], ["response_id"], policy.attempts
        )
        terminal = attempts.filter(~is_retryable(col("status"))).groupBy(
            "run_ts", "url"
        )
        pages = terminal.agg(min_by("page", "response_id").alias("page")).filter(
            col("page.next_url").isNotNull()
        )
        node = struct("run_ts", "url")
        next_node = struct("run_ts", col("page.next_url").alias("url"))
        links = pages.select(
            node.alias("node"),
            next_node.alias("next"),
            col("page.features").alias("weight"),
        )
        reachable = find_reachable_nodes(
            first_pages.select(node.alias("node"), "request_key"), links
        )
        return reachable.selectExpr(
            "node.*",
            "request_key",
            "steps AS pages_before",
            "carried AS features_before",
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        return ReplayService(self._pages, ["page"]).answer(requests)

    def serves(self, url: Column) -> Column:
        return lit(True)

    def with_bodies(self, responses: DataFrame) -> DataFrame:
        join_keys = ["run_ts", "url", "response_id"]
        return responses.join(
            self._stored.select(*join_keys, "body"), join_keys, "left"
        )


def with_initial_page_counters(requests: DataFrame) -> DataFrame:
    """Add the pagination counters ``pages_before`` and ``features_before``, initialized to zero."""
    return requests.withColumns(
        dict.fromkeys(("pages_before", "features_before"), lit(0).cast("bigint"))
    )


def _with_page_summary(responses: DataFrame) -> DataFrame:
    return responses.withColumn(
        "page", when(is_accepted(), parse_page_summary(col("body")))
    )
