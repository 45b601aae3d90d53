"""Independent DuckDB SQL reference implementations, which the tests compare query results against.

Each query's SQL is stored next to its code, in ``sql/<query name>.sql``, and is written for clarity
rather than scale. Shared CTEs are stored in this directory; a statement declares the ones it
depends on with a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_query_sql(query: Callable, sql_name: str | None = None) -> str | None:
    """Load a query's reference SQL as a self-contained statement, or return ``None`` if it has no SQL equivalent.

    For such queries, ``sql_name`` selects another file in the same directory that covers the exact part of the result.
    """
    sql_path = (
        Path(inspect.getfile(query)).parent
        / "sql"
        / f"{sql_name or query.__name__}.sql"
    )
    return (
        prepend_definitions(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def prepend_definitions(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on."""
    definitions = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_definitions(statement).items()
    )
    return (
        f"WITH {definitions}\nSELECT * FROM (\n{statement}\n)"
        if definitions
        else statement
    )


def _resolve_definitions(statement: str) -> dict[str, str]:
    definitions: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            definitions |= {**_resolve_definitions(sql), name: sql}
    return definitions
