"""Tests that every query with reference SQL matches DuckDB on the sample, edge-case and empty feeds."""

from __future__ import annotations

import pytest

from stationflow.cli import discover_queries
from stationflow.operators.keys import NoStationIds
from stationflow.specs import load_query_sql

QUERIES_WITH_SQL = [
    query for query in discover_queries().values() if load_query_sql(query)
]
QUERIES_REQUIRING_STATION = ("request_plan", "observation_lookup")


@pytest.mark.parametrize("export", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(sql_comparisons, query, export):
    comparison = sql_comparisons[query, export]
    if export == "empty" and query.__name__ in QUERIES_REQUIRING_STATION:
        assert isinstance(comparison.exception(), NoStationIds)
    else:
        comparison.result()
