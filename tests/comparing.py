"""Compare DataFrames with expected rows and DuckDB results. Timestamps are compared as naive UTC."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only ``columns`` if given."""
    return _arrow_rows((df.select(*columns) if columns else df).toArrow())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, folder: Path) -> pa.Table:
    """Run a DuckDB statement over the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for file in folder.glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, folder: Path) -> list[tuple]:
    """Return the result of a DuckDB statement as sorted tuples."""
    return _arrow_rows(run_sql(sql, folder))


def assert_matches_sql(df: DataFrame, sql: str, folder: Path) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB result."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual), _sort_table(expected)
    ):
        actual_col = actual_col.cast(expected_col.type)
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=5e-10,
                atol=5e-10,
                err_msg=name,
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name} differs: {actual_col.combine_chunks().diff(expected_col.combine_chunks())}"


def _sort_table(table: pa.Table) -> list[pa.ChunkedArray]:
    sort_keys = [
        pc.round(column, 6) if pa.types.is_floating(column.type) else column
        for column in table.columns
    ]
    indices = pc.sort_indices(
        pa.table(sort_keys, table.column_names),
        [(name, "ascending") for name in table.column_names],
    )
    return table.take(indices).columns


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _arrow_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        ),
        key=_sort_key,
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: Sequence) -> list:
    def to_comparable(value):
        if isinstance(value, float):
            return round(value, 6)
        return repr(value) if isinstance(value, (dict, list)) else value

    return [(value is not None, to_comparable(value)) for value in row]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
