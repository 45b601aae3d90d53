from __future__ import annotations

import pytest

from stationflow.plans import stations
from tests.comparing import collect_sorted_rows
from tests.feeds import at, make_df

FIRST = at("2025-07-01")
SECOND = at("2025-07-02")
THIRD = at("2025-07-02 09:00")
LISTINGS = [
    [
        ("A", FIRST, "Old", "CAC001"),
        ("B", FIRST, None, None),
        *[(None, FIRST, "No id", None)] * 2,
    ],
    [
        ("A", SECOND, "New", None),
        ("A", SECOND, "New", "CAC002"),
        ("A", SECOND, None, "CAC000"),
    ],
    [("A", THIRD, "Old", "CAC001"), ("B", THIRD, None, None)],
]
LOAD_ORDERS = [(0, 1, 2), (2, 0, 1, 0)]


def listing(spark, run_index):
    return make_df(
        spark,
        LISTINGS[run_index],
        "id string, seen_at timestamp, name string, countyId string",
    )


@pytest.mark.parametrize("order", LOAD_ORDERS)
def test_registry_upsert_is_idempotent_and_order_independent(spark, warehouse, order):
    for run_index in order:
        stations.upsert_stations(listing(spark, run_index), warehouse)
    assert collect_sorted_rows(warehouse.table(stations.REGISTRY_TABLE)) == [
        ("A", "Old", "CAC001", FIRST, THIRD),
        ("B", None, None, FIRST, THIRD),
    ]
    assert (
        collect_sorted_rows(warehouse.table(stations.MISSING_ID_TABLE))
        == LISTINGS[0][2:]
    )


@pytest.mark.parametrize("order", LOAD_ORDERS)
def test_history_update_is_idempotent_and_order_independent(spark, warehouse, order):
    for run_index in order:
        stations.update_station_history(listing(spark, run_index), warehouse)
    assert collect_sorted_rows(warehouse.table(stations.HISTORY_TABLE)) == [
        ("A", FIRST, SECOND, "Old", "CAC001"),
        ("A", SECOND, THIRD, "New", "CAC002"),
        ("A", THIRD, None, "Old", "CAC001"),
        ("B", FIRST, None, None, None),
    ]
