"""Generate a small synthetic feed export with many ties, boundary values and malformed records."""

from __future__ import annotations

import json
import random
import re
from datetime import datetime, timedelta
from pathlib import Path

from tests.feeds import (
    BASE_URL,
    RUN_TS,
    make_feature_collection,
    csv_text,
    observation,
    quantity,
    response,
    station,
    write_export,
)

# IDs that look numeric, are suffixes of other IDs, or sort differently by code point and by UTF-16 code unit.
STATIONS = [
    "00123",
    "12E34",
    "KAB1",
    "ABCDE",
    "XABCDE",
    "abcde",
    "ＡBCD",
    "\U0001d400BCD",
    "LONGID7",
]
COUNTIES = ["CAC001", "CAC001", "CAC001", "AZC002", "cac001", "NVC404", "CAC001/", None]
NAMES = [
    "Mast",
    " Mast ",
    'Old "Mast", north',
    "two\nlines",
    "back\\slash\\",
    "NULL",
    "観測",
    "#1",
    "",
    None,
]
TEMPERATURES = [12.1, 20.1, 20.2, 28.2, 35, 35, 36.5, -0.0]
HUMIDITIES = [-1, 10, 20, 20.1, 100]
RUNS = [
    RUN_TS,
    RUN_TS + timedelta(days=1),
    RUN_TS + timedelta(days=1, hours=9),
    RUN_TS + timedelta(days=2),
]
# Points on a county's boundary, in its hole, near a pole and across the antimeridian, plus invalid coordinates.
COORDINATES = [
    [-120, 36],
    [-120.0, 36.0, 12],
    [-119.5, 36.5],
    [-119.1, 36.1],
    [-119.1000001, 36.1],
    [179.9, 0],
    [-180, 0.1],
]
COORDINATES += [[12, 89.9], [0.0, -0.0], [36, -120], ["-120", "36"], [-120], [], None]
SQUARE = [[-120, 36], [-119, 36], [-119, 37], [-120, 37], [-120, 36]]
HOLE = [[-119.6, 36.4], [-119.4, 36.4], [-119.5, 36.7]]
POLYGONS = [
    [SQUARE],
    [SQUARE, [*HOLE, HOLE[0]]],
    [[[-1, -1], [1, 1], [1, 1], [1, -1], [-1, -1]]],
    [HOLE],
    [],
    None,
]
SNAPSHOT_TIME = datetime(2025, 7, 13, 0, 30, 4)
FAILURES = [
    (None, None),
    (429, "slow down"),
    (503, ""),
    (404, "{}"),
    (206, '{"id":"X"}'),
    (200, None),
    (200, "<html>"),
]
FAILURES += [
    (200, '{"features":[{"properties":{"a":'),
    (200, "[{}]"),
    (200, '{"id":"X"} trailing'),
    (200, ""),
]


def write_edge_case_export(folder: Path, seed: int = 0) -> Path:
    rng = random.Random(seed)
    station_ids = [*STATIONS[:-1], *STATIONS[:2], "QUIET", None, ""]
    return write_export(
        folder,
        station_responses=_with_geometry(
            _responses(rng, ["CA", "AZ", "NV"], _random_station), "Point", COORDINATES
        ),
        county_responses=_with_geometry(
            _responses(rng, ["CAC001", "AZC002", "UTC003"], _random_county),
            "Polygon",
            POLYGONS,
        ),
        office_responses=_responses(rng, ["QAA", "QBB", "QZZ"], _random_office),
        observation_responses=_responses(rng, STATIONS[1:], _random_observation),
        landed_stations=[
            (
                key,
                rng.choice(NAMES),
                county and f"{BASE_URL}zones/county/{county}",
                None,
                "UTC-08",
                SNAPSHOT_TIME,
            )
            for key, county in zip(station_ids, COUNTIES[:3] * 2 + COUNTIES[3:] * 2)
        ],
        landed_counties=[
            (
                key,
                rng.choice(NAMES),
                rng.choice(["CA", "AZ"]),
                f"{BASE_URL}offices/{office}",
                SNAPSHOT_TIME,
            )
            for key, office in [
                ("CAC001", "QAA"),
                ("CAC001", "QBB"),
                ("AZC002", "QXX"),
                (None, "QAA"),
            ]
            * 2
        ],
        landed_offices=[
            (
                key,
                rng.choice(NAMES),
                _random_cell(rng, _random_address(rng)),
                SNAPSHOT_TIME,
            )
            for key in ["QAA", "QBB", "QZZ", None] * 3
        ],
        landed_observations=list(_random_landed_observations(rng)),
        observation_files=list(_random_archive_files(rng)),
        earlier_station_responses=[
            (response_id, run - timedelta(days=7), *rest)
            for response_id, run, *rest in _with_geometry(
                _responses(rng, ["CA"], _random_station), "Point", COORDINATES
            )
        ],
    )


def _with_geometry(responses, geometry_type, coordinate_choices):
    """Insert a random geometry before each ``properties`` key in the response bodies."""
    rng = random.Random(len(responses))

    def make_geometry(_):
        return f'"geometry": {json.dumps({"type": geometry_type, "coordinates": rng.choice(coordinate_choices)})}, '

    return [
        (*rest, body and re.sub('(?="properties")', make_geometry, body))
        for *rest, body in responses
    ]


def _random_station(rng, key, run):
    extra_fields = rng.choice(
        [
            {},
            {"automated": True, "provider": "P"},
            {"automated": "true"},
            {"ingestionDatetime": "x"},
        ]
    )
    return {
        **extra_fields,
        **station(
            rng.choice([*STATIONS, None, ""]), rng.choice(COUNTIES), rng.choice(NAMES)
        ),
    }


def _random_county(rng, key, run):
    office = rng.choice([f"{BASE_URL}offices/QAA", f"{BASE_URL}offices/QBB", "Q", None])
    return {
        "id": rng.choice([key, key, ""]),
        "name": rng.choice(NAMES),
        "state": key[:2],
        "forecastOffice": office,
    }


def _random_address(rng):
    return {
        "streetAddress": rng.choice(["1 O'Hara\xa0Rd", "None", None]),
        "postalCode": "00100",
        "staffed": True,
    }


def _random_office(rng, key, run):
    return {"id": key, "name": rng.choice(NAMES), "address": _random_address(rng)}


def _random_observation(rng, key, run):
    day = run.date() - timedelta(days=rng.choice([0, 1, 1, 1, 1, 2, 5]))
    time_of_day = rng.choice(
        [
            "00:00:00Z",
            "23:59:59.5+00:00",
            "12:00:00Z",
            "20:00:00-08:00",
            "25:00:00Z",
            "06:00:00",
        ]
    )
    record = observation(
        key, f"{day}T{time_of_day}", rng.choice([1, 2.5, -3e-5, "4", None, True])
    )
    extra_fields = rng.choice(
        [
            {},
            {"corrected": False, "layers": [1], "Station": 7, "gust": None},
            {"station": ""},
        ]
    )
    return {
        name: value
        for name, value in {**record, **extra_fields}.items()
        if rng.random() > 0.05
    }


def _responses(rng, keys, make_record):
    rows = []
    for run in RUNS:
        for key in keys:
            page_urls = [
                f"{BASE_URL}{key}?page={page_number}" for page_number in range(6)
            ]
            for _ in range(9):
                records = [make_record(rng, key, run) for _ in range(3)]
                page = make_feature_collection(
                    *records, next_page=rng.choice([*page_urls, None])
                )
                mixed_features = [
                    *page["features"],
                    None,
                    7,
                    '{"id":"text"}',
                    {"properties": {}},
                    {"properties": "{}"},
                ]
                bodies = [page] * 7 + [
                    records[0],
                    {"properties": records[0]},
                    {"features": rng.choice([[], None, 3])},
                ]
                bodies += [
                    {"features": mixed_features},
                    {"features": rng.sample(mixed_features, 5)},
                    json.dumps(page, indent=1),
                ]
                should_fail = rng.random() < 0.3 or run == RUNS[-1]
                status, body = (
                    rng.choice(FAILURES) if should_fail else (200, rng.choice(bodies))
                )
                fetched_at = run.replace(second=0, microsecond=0) + timedelta(
                    seconds=150 * rng.randrange(9)
                )
                rows.append(
                    response(key, body, status, run, rng.choice(page_urls), fetched_at)
                )
    return rows


def _random_cell(rng, value):
    if rng.random() < 0.1:
        value = {
            "raw": {"value": 0},
            **dict(reversed(value.items())),
            "note": 'the mast\'s "value": None\U000e0001',
        }
    text = rng.choice(
        [
            repr(value),
            repr(value),
            json.dumps(value, separators=(",", ":")),
            json.dumps(value),
        ]
    )
    return (
        text if rng.random() > 0.04 else rng.choice([text[:-1], text + "}", "", None])
    )


def _random_landed_observations(rng):
    # Intervals at or near the thresholds for gaps, spikes, episodes, the time grid and rolling daily windows.
    intervals = [
        timedelta(minutes=minutes)
        for minutes in [20, 40, 60, 60, 60, 60, 60, 60, 180, 360, 1440]
    ]
    for station_index, key in enumerate([*STATIONS, "", None]):
        timestamp = datetime(2025, 6, 28)
        temperature = 20.0
        unit = "unit:degF" if station_index == 4 else "unit:degC"
        for _ in range(110):
            timestamp += rng.choice(intervals)
            temperature = (
                temperature if rng.random() < 0.7 else rng.choice(TEMPERATURES)
            )
            observed_at = timestamp + timedelta(
                milliseconds=rng.choice([0] * 8 + [1, -500])
            )
            for version in range(rng.choice([1, 1, 1, 2, 3])):
                day = timestamp.replace(hour=0, minute=30) + timedelta(
                    days=rng.choice([0] * 9 + [3])
                )
                value = rng.choice(
                    [temperature] * 60
                    + [None, "7", 60, 999.9, -9999] * (1 + 3 * version)
                )
                row = (
                    None if key is None else f"{BASE_URL}stations/{key}",
                    observed_at if rng.random() > 0.02 else None,
                    _random_cell(
                        rng,
                        {
                            "unitCode": "unit:ft" if station_index == 3 else "unit:m",
                            "value": 250 * (station_index % 4),
                        },
                    ),
                    _random_cell(
                        rng, quantity(value, unit, rng.choice([*"VVQX", None]))
                    ),
                    _random_cell(
                        rng,
                        quantity(
                            rng.choice([24.9, 25, 30, 401, None]),
                            rng.choice(["unit:km_h", "unit:m_s"]),
                        ),
                    ),
                    _random_cell(
                        rng,
                        quantity(
                            rng.choice(HUMIDITIES),
                            rng.choice(["unit:percent", "unit:unknown"]),
                        ),
                    ),
                    rng.choice(NAMES),
                    (
                        f"{day:%Y%m%d}"
                        if rng.random() > 0.01
                        else rng.choice(["20250231", "soon", "2025-07-01"])
                    ),
                    day + timedelta(days=1, hours=rng.choice([0, 0, 7])),
                )
                yield from [row] * rng.choice([1, 1, 1, 1, 2])


def _random_archive_files(rng):
    base_columns = [
        "station",
        "timestamp",
        "elevation",
        "temperature",
        "windSpeed",
        "relativeHumidity",
        "ingestionDatetime",
    ]
    extra_columns = {
        "small": ["-2147483648", "+7", "007", ""],
        "large": ["2147483648", "1"],
        "huge": ["9223372036854775808", "1"],
        "volts": ["1", "2.", ".5", "1e-3"],
        "flag": ["TRUE", "false"],
        "padded": ["1", " 2"],
        "unused": [""],
        "note": NAMES,
    }
    for file_index in range(24):
        header = rng.choice(
            [
                base_columns,
                base_columns,
                base_columns[::-1],
                base_columns[:3],
                [*base_columns, *extra_columns],
            ]
        )
        rows = [header]
        for _ in range(rng.choice([0, 8, 8, 8])):
            cells = {
                name: rng.choice(values) for name, values in extra_columns.items()
            } | {
                "station": rng.choice(
                    [f"{BASE_URL}stations/{rng.choice(STATIONS)}", ""]
                ),
                "timestamp": rng.choice(
                    [
                        "2025-06-08T01:00:00Z",
                        "2025-06-08T23:00:00-07:00",
                        "2025-06-31T00:00:00Z",
                    ]
                ),
                "ingestionDatetime": rng.choice(
                    ["2025-06-09 00:30:02", "2025-06-09T00:30:02.5Z"]
                ),
            }
            row = [
                cells.get(name, repr(quantity(rng.choice([1, 2.5, None]))))
                for name in header
            ]
            rows.append(
                rng.choice(
                    [row] * 8 + [row[:2], [*row, "more"], [*header, "again"], []]
                )
            )
        filename = (
            f"202506{8 + file_index % 3:02}_observations.csv"
            if file_index
            else "notes.csv"
        )
        yield f"site {file_index}/{filename}", csv_text(
            rows, rng.choice(["\n", "\r\n"])
        )
    yield from [
        ("empty/20250608_observations.csv", ""),
        ("blank/20250608_observations.csv", "\r\n\n"),
    ]
