"""Split CSV text into rows and cells, for files whose schema is not known in advance.

Spark's CSV reader applies one schema by position to every file in a directory. These
expressions preserve each file's header and each row's cell count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)

# A quote opens a quoted section only at the start of a cell; a truncated file may lack the closing quote.
_INSIDE_QUOTES = r'[^"]*(?:""[^"]*)*+'
_CELL = rf'(?>(?:"{_INSIDE_QUOTES}"?)?[^,\r\n]*)'
_ROW = rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"
_COMMA_AND_CELL = rf",({_CELL})"


def split_csv_rows(text: Column) -> Column:
    """Split CSV text into an array of raw row strings, skipping blank lines."""
    return regexp_extract_all(text, lit(_ROW), 0)


def csv_cells(row: Column) -> Column:
    """Split a CSV row into cells, stripping outer quotes and unescaping doubled quotes."""
    return transform(
        regexp_extract_all(concat(lit(","), row), lit(_COMMA_AND_CELL), 1), _unquote
    )


def _unquote(cell: Column) -> Column:
    stripped = substring(cell.cast("binary"), 2, octet_length(cell) - 2).cast("string")
    inner = when(cell.endswith('"'), stripped).otherwise(
        regexp_replace(cell, rf'\A"({_INSIDE_QUOTES})"?', "$1")
    )
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )
