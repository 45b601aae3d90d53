from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from stationflow.plans.landing import LandingArea
from stationflow.session import build_session
from stationflow.sinks.warehouse import Warehouse
from stationflow.specs import load_query_sql
from tests.awkward import write_edge_case_export
from tests.comparing import assert_matches_sql
from tests.feeds import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.driver.memory": "4g",
            # The tests run many short jobs, which are faster with only the JVM's C1 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def exports(data_root, tmp_path_factory) -> dict[str, Path]:
    """Return the feed export directories used by end-to-end query tests."""
    return {
        "sample": data_root / "sf0.01",
        "awkward": write_edge_case_export(tmp_path_factory.mktemp("awkward")),
        "empty": write_export(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def sql_comparisons(request, spark, exports):
    """Yield a SQL comparison future for each selected ``(query, export)`` test case.

    Comparisons run concurrently because small Spark jobs spend most of their time waiting.
    """

    def compare(query, export):
        assert_matches_sql(
            query(spark, str(exports[export])), load_query_sql(query), exports[export]
        )

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "export" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["query"], test.callspec.params["export"])
        for test in tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path) -> LandingArea:
    return LandingArea(spark, str(tmp_path / "landing"))
