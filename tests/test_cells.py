"""Tests that nested cell parsing matches Python's parsers. The malformed cells are synthetic."""

from __future__ import annotations

import ast
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, count_distinct

from stationflow.dataset import FeedExport
from stationflow.functions.cells import (
    cell_to_json,
    parse_address,
    parse_quantity,
    reading,
)
from stationflow.operators.literal_cells import literal_cells_to_json
from stationflow.plans import queries
from stationflow.schemas import QUANTITIES
from tests.comparing import collect_sorted_rows
from tests.feeds import make_df

MALFORMED_CELLS = [
    "",
    " ",
    "None",
    "[{'value': 1}]",
    "'{}'",
    "{'value': 1",
    "{'value': 1}}",
    "{'value': 1} {'value': 2}",
    "{'value': 1}, {'value': 2}",
    "{'value': 1}]}",
    "{'value': 1, 'flag': 'V}",
    "{'value': 1 'flag': 2}",
    "{'value': 1, 'flag': null}",
    "{'value': 1, 'flag': Nonesuch}",
    "{'value': nan}",
    "{value: 1}",
    "{,}",
    "{'value': 1,,}",
    "{'value': (1}",
    "{'value': 1 + }",
    "{'value': .}",
    '{"value": 1, "raw": {"a": x}}',
]

documents = st.dictionaries(
    st.text(),
    st.recursive(
        st.none()
        | st.booleans()
        | st.integers()
        | st.floats(allow_nan=False, allow_infinity=False)
        | st.text(),
        lambda children: st.lists(children, max_size=3)
        | st.dictionaries(st.text(), children, max_size=3),
        max_leaves=4,
    )
    | st.sampled_from(
        ["None", 'it\'s "True"', "\\x41", "\\", "\xa0", "\U000e0001", ": None", "}"]
    ),
    max_size=4,
)


def parse_with_python(cell):
    for parse in (json.loads, ast.literal_eval):
        try:
            value = parse(cell)
        except (ValueError, SyntaxError, TypeError):
            continue
        return value if isinstance(value, dict) else None
    return None


def evaluate(spark, cells, *expressions):
    return (
        make_df(spark, [(cell,) for cell in cells], "cell string")
        .select("cell", *expressions)
        .collect()
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(documents, min_size=25, max_size=25))
def test_cell_to_json_preserves_content_and_is_idempotent(spark, originals):
    cells = [
        serialize(original)
        for serialize in (repr, json.dumps)
        for original in originals
    ]
    converted = [text for _, text in evaluate(spark, cells, cell_to_json("cell"))]
    assert [json.loads(text) for text in converted] == originals * 2
    assert [
        text for _, text in evaluate(spark, converted, cell_to_json("cell"))
    ] == converted


@pytest.mark.parametrize("quantity", QUANTITIES, ids=lambda quantity: quantity.name)
def test_quantity_parsing_matches_python_across_cell_formats(spark, quantity):
    cells = [
        *MALFORMED_CELLS,
        None,
        "{}",
        " {'value': 4} ",
        "{'value': 1, 'value': 2}",
        "{'value': 1, 'value': None}",
    ]
    for unit in (*quantity.units, "unit:other"):
        for value in (
            7,
            -0.5,
            1e-7,
            12345678901234567890,
            None,
            "1.5",
            True,
            [1],
            {"value": 3},
        ):
            for extra_fields in (
                {},
                {"qualityControl": "X"},
                {"qualityControl": None},
                {"note": "'value': 9"},
                {"a": 2},
            ):
                cell = {"unitCode": unit, "value": value, **extra_fields}
                cells += [
                    repr(cell),
                    json.dumps(cell, separators=(",", ":")),
                    repr({"kind": "value", **cell}),
                ]
    standard_cell = repr(
        {
            "unitCode": quantity.units[0],
            "value": 0,
            **({"qualityControl": "V"} if quantity.flagged else {}),
        }
    )
    cells += [
        standard_cell.replace("0", invalid_value)
        for invalid_value in ("", "007", "1d", "1,5", "--1", "null", "Infinity")
    ]

    for cell, actual, parsed_quantity in evaluate(
        spark, cells, reading("cell", quantity), parse_quantity("cell", quantity)
    ):
        entries = parse_with_python(cell)
        value = (entries or {}).get("value")
        expected = float(value) if type(value) in (int, float) else None
        assert actual == expected, cell
        if entries is None:
            assert parsed_quantity is None, cell
        else:
            assert parsed_quantity == (
                entries.get("unitCode"),
                expected,
                entries.get("qualityControl"),
            ), cell


def test_parses_non_canonical_python_literals(spark):
    cells = [
        "{'value': 5, 'm': {1: 'a', None: (), -2.5: ('b',)}}",
        "{'value': 5, 'r': (1, [2,], '(.5,)')}",
    ]
    cells += [
        f"{{'value': {number}, 'note': ('it' ), }}"
        for number in ("21.", ".5", "+5", "-.5e+1", "1.e2", "(7)")
    ]
    cells += ["{'value': 21.5,}", '{"value": +5}']
    for cell, json_text, number in evaluate(
        spark, cells, cell_to_json("cell"), reading("cell", QUANTITIES[0])
    ):
        entries = ast.literal_eval(cell.replace("None", "'None'"))
        assert (json.loads(json_text), number) == (
            json.loads(json.dumps(entries)),
            entries["value"],
        ), cell


def test_parse_address_preserves_text_and_returns_null_for_missing_data(spark):
    cell = repr(
        {
            "@type": "Post",
            "streetAddress": " None O'Hara\xa0Rd",
            "addressRegion": None,
            "postalCode": "00100",
        }
    )
    (_, valid_address), (_, truncated_address) = evaluate(
        spark, [cell, cell[:-1]], parse_address("cell")
    )
    assert valid_address == (" None O'Hara\xa0Rd", None, None, "00100")
    assert truncated_address is None


def test_literal_cells_to_json_preserves_rows_and_malformed_cells(spark):
    cells = [*MALFORMED_CELLS, None, "{'a': None}"]
    df = make_df(spark, enumerate(cells), "id int, cell string")
    assert [
        cell for _, cell in collect_sorted_rows(literal_cells_to_json(df, ["cell"]))
    ] == [*cells[:-1], '{"a": null}']


@pytest.mark.parametrize("feed", ["sample", "awkward"])
def test_literal_cells_report_matches_python_parsing(spark, exports, feed):
    report_rows = queries.literal_cells_to_json(spark, str(exports[feed])).collect()
    for row in report_rows:
        entries = parse_with_python(row.cell)
        if entries is None:
            assert row[3:] == (False, None, None, None)
        else:
            null_count = sum(value is None for value in entries.values())
            assert (row.well_formed, json.loads(row.json_text), *row[5:]) == (
                True,
                entries,
                len(entries),
                null_count,
            )
    landed_df = FeedExport(spark, str(exports[feed])).table("landed_observations")
    temperature_counts = [
        row.occurrences for row in report_rows if row.source_column == "temperature"
    ]
    assert landed_df.agg(
        count_distinct("temperature"), count("temperature")
    ).first() == (
        len(temperature_counts),
        sum(temperature_counts),
    )
