"""Tests for requests, retries and the live feed. Mock transports respond from memory or files, with no network access."""

from __future__ import annotations

import io
import json
import subprocess
import sys
import urllib.error
import urllib.request
import uuid

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stationflow.dataset import FeedExport
from stationflow.plans.ingest import ingest
from stationflow.plans.landing import LandingArea
from stationflow.schemas import ENTITIES, OBSERVATION, OFFICE, STATION
from stationflow.sinks.warehouse import Warehouse
from stationflow.sources import queries
from stationflow.sources.feeds import CrawlFeed, StoredFeed
from stationflow.sources.fetch import (
    REJECT_TABLE,
    RETRIED_TABLE,
    RetryPolicy,
    fetch_and_store,
    rest_fetch,
)
from stationflow.sources.replay import ReplayService
from stationflow.sources.request_table import build_request_url
from stationflow.sources.sites import StoredSite, WebSite
from stationflow.sources.web import WebService, http_get
from stationflow.streaming.queries import stream_fetch_failure_rate
from tests.comparing import collect_sorted_rows
from tests.feeds import (
    BASE_URL,
    RUN_TS,
    at,
    make_feature_collection,
    make_df,
    observation,
    response,
    make_responses_df,
    station,
)


def create_requests_df(spark, *keys):
    return make_df(
        spark,
        [(RUN_TS, BASE_URL + key) for key in keys],
        "run_ts timestamp, url string",
    )


def test_request_url_includes_encoded_query_params(spark):
    params = {
        "start": lit("00:00+01"),
        "end": lit(None),
        "limit": lit(5),
        "id": ["a b", 7],
    }
    keys_df = make_df(spark, [("K1",), (None,)], "key string")
    urls_df = keys_df.select(
        build_request_url(
            col("key"), BASE_URL, "stations/{}/observations", params
        ).alias("url")
    )
    assert collect_sorted_rows(urls_df) == [
        (None,),
        (f"{BASE_URL}stations/K1/observations?start=00:00%2B01&limit=5&id=a+b&id=7",),
    ]


def test_fetch_retries_only_transient_failures_and_is_idempotent(spark, warehouse):
    statuses = {
        "good": [200, 500],
        "flaky": [None, 429, 200],
        "down": [503],
        "gone": [404, 200],
        "slow": [500, 500, 500, 200],
    }
    stored_df = make_responses_df(
        spark,
        [response(key, key, status) for key in statuses for status in statuses[key]],
    )
    for _ in range(2):
        final_df = fetch_and_store(
            create_requests_df(spark, *statuses, "unknown"),
            ReplayService(stored_df),
            warehouse,
        )
    assert {
        row.url.removeprefix(BASE_URL): (row.attempt, row.status, row.body)
        for row in final_df.collect()
    } == {
        "good": (1, 200, "good"),
        "flaky": (3, 200, "flaky"),
        "down": (3, 503, "down"),
        "gone": (1, 404, "gone"),
        "slow": (3, 500, "slow"),
        "unknown": (1, 404, None),
    }
    assert (
        final_df.count(),
        warehouse.table(REJECT_TABLE).count(),
        warehouse.table(RETRIED_TABLE).count(),
    ) == (6, 4, 6)

    fetch_and_store(
        create_requests_df(spark, "good"), ReplayService(stored_df), warehouse
    )
    assert (
        warehouse.table(REJECT_TABLE).isEmpty()
        and warehouse.table(RETRIED_TABLE).isEmpty()
    )


def test_repeated_actions_do_not_resend_requests(spark, tmp_path):
    def mock_transport(url, timeout):
        (tmp_path / f"{url.rpartition('/')[2]}-{uuid.uuid4()}").touch()
        if url.endswith("silent"):
            raise TimeoutError(f"no answer in {timeout} seconds")
        return 200, "OK", "{}"

    responses_df = rest_fetch(
        create_requests_df(spark, "fine", "silent"),
        WebService(mock_transport, 7, tasks=2),
        RetryPolicy(2),
    )
    for _ in range(2):
        timeout_row = (None, "TimeoutError: no answer in 7 seconds")
        assert collect_sorted_rows(responses_df, "status", "reason") == [
            timeout_row,
            timeout_row,
            (200, "OK"),
        ]
    assert sorted(file.name.partition("-")[0] for file in tmp_path.iterdir()) == [
        "fine",
        "silent",
        "silent",
    ]


def test_web_service_unpickles_without_package_installed():
    unpickle_script = "import pickle, sys; sys.modules['stationflow'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(WebService()),
        check=True,
    )


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, 429, "Too Many Requests", {}, io.BytesIO(b"wait \xff")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get(BASE_URL, 1) == (429, "Too Many Requests", "wait \ufffd")


def test_every_planned_request_is_sent_with_its_parameters(spark, exports):
    folder = str(exports["awkward"])
    echo_service = WebService(lambda url, timeout: (200, "OK", url), tasks=2)
    outcomes_df = queries.rest_fetch_live(spark, folder, service=echo_service)
    plan_df = queries.request_plan(spark, folder)
    assert collect_sorted_rows(
        outcomes_df, "endpoint", "request_key"
    ) == collect_sorted_rows(plan_df, "endpoint", "request_key")
    url = f"{BASE_URL}stations/KAB1/observations?start=2025-07-13T00:00:00Z&end=2025-07-13T23:59:59Z&limit=100"
    assert (
        "observation",
        "KAB1",
        url,
        1,
        200,
        "OK",
        len(url),
        True,
    ) in collect_sorted_rows(outcomes_df)


def create_mock_site(listing_path: str) -> WebSite:
    """Create a mock site with two station pages, the second linking to itself. Unknown URLs return HTTP 429."""
    date_range_query = "?start=2025-07-13T00:00:00Z&end=2025-07-13T23:59:59Z"
    bodies = {
        listing_path: make_feature_collection(
            station("AAAA1"), next_page=f"{BASE_URL}page2"
        ),
        "page2": make_feature_collection(
            station("BBBB2"), next_page=f"{BASE_URL}page2"
        ),
        "zones/county/CAC001": {
            "properties": {"id": "CAC001", "forecastOffice": f"{BASE_URL}offices/QAA"}
        },
        "offices/QAA": {
            "id": "QAA",
            "pagination": {"next": "https://elsewhere.example.test/"},
        },
        f"stations/AAAA1/observations{date_range_query}": make_feature_collection(
            observation("AAAA1", "2025-07-13T10:00:00Z")
        ),
    }
    responses = {
        BASE_URL + path: (200, "OK", json.dumps(body)) for path, body in bodies.items()
    }
    return WebSite(
        WebService(
            lambda url, timeout: responses.get(url, (429, "Too Many Requests", "")),
            tasks=1,
        ),
        BASE_URL,
    )


def test_crawl_follows_pagination_and_can_be_replayed_and_recrawled(
    spark, warehouse, landing, tmp_path
):
    no_limits = {"station_limit": None, "observation_limit": None}
    site = create_mock_site("stations?state=CA&kind=a&kind=b")
    params = {"station": {"kind": ["a", "b"]}}
    ingest(
        CrawlFeed(site, warehouse, RetryPolicy(2), params=params),
        landing,
        RUN_TS,
        **no_limits,
    )
    assert collect_sorted_rows(landing.read(STATION), "stationIdentifier") == [
        ("AAAA1",),
        ("BBBB2",),
    ]
    assert collect_sorted_rows(landing.read(OFFICE), "id") == [("QAA",)]
    assert collect_sorted_rows(landing.read(OBSERVATION), "timestamp", "file_day") == [
        (at("2025-07-13 10:00"), "20250713")
    ]
    assert collect_sorted_rows(landing.rejects.table("office"), "url", "reason") == [
        ("https://elsewhere.example.test/", "The next page leads outside the site")
    ]
    assert (
        collect_sorted_rows(warehouse.table("station_responses"), "response_id", "url")[
            -1
        ][1]
        == f"{BASE_URL}page2"
    )
    failure_rates_df = stream_fetch_failure_rate(spark, warehouse.root.path)
    assert collect_sorted_rows(
        failure_rates_df.agg(F.sum("attempts") / 2, F.sum("throttled") / 2)
    ) == [(3, 2)]

    read_responses = FeedExport(spark, warehouse.root.path).responses
    recrawl_warehouse = Warehouse(spark, str(tmp_path / "second"))
    feeds = {
        "replayed": StoredFeed(read_responses),
        "crawled": CrawlFeed(
            StoredSite(read_responses), recrawl_warehouse, RetryPolicy(2)
        ),
    }
    for name, feed in feeds.items():
        replay_landing = LandingArea(spark, str(tmp_path / name))
        ingest(feed, replay_landing, **no_limits)
        assert all(
            collect_sorted_rows(replay_landing.read(entity))
            == collect_sorted_rows(landing.read(entity))
            for entity in ENTITIES
        )
    assert collect_sorted_rows(
        recrawl_warehouse.table("observation_responses")
    ) == collect_sorted_rows(warehouse.table("observation_responses"))


@pytest.mark.parametrize(
    ("follow_pages", "limit", "rejects"),
    [(False, 10, [(f"{BASE_URL}page2",)]), (True, 1, [])],
)
def test_skipped_page_is_recorded_as_reject_unless_limit_is_reached(
    warehouse, landing, follow_pages, limit, rejects
):
    feed = CrawlFeed(
        create_mock_site(f"stations?state=CA&limit={limit}"),
        warehouse,
        RetryPolicy(),
        follow_pages,
    )
    ingest(feed, landing, station_limit=limit, entities=[STATION])
    assert warehouse.table("station_responses").count() == 1
    assert collect_sorted_rows(landing.rejects.table("station"), "url") == rejects
