"""Reference SQL, in DuckDB's dialect, for verifying query results.

A query's SQL is in ``sql/<query name>.sql`` next to its module. The statements are written for
clarity, not for scale, and share the CTEs in ``plans/sql/shared``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "sql" / "shared"

# Shared CTEs in dependency order: each may reference those before it.
_SHARED_CTE_NAMES = (
    "parsed_lines",
    "tagged_lines",
    "line_silver",
    "tagged_rows",
    "sound_rows",
    "batch_trips",
    "resent_trips",
    "current_trips",
    "readable_reports",
)


def plain_sql(query: Callable) -> str | None:
    """Load the query's self-contained SQL over the input tables, or ``None`` if it has none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        prepend_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def prepend_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs that ``select_sql`` depends on."""
    statement = f"SELECT * FROM (\n{select_sql})"
    ctes: list[str] = []
    for name in reversed(_SHARED_CTE_NAMES):
        if re.search(rf"\b{name}\b", " ".join([statement, *ctes])):
            body = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            ctes.insert(0, f"{name} AS (\n{body})")
    return f"WITH {', '.join(ctes)}\n{statement}" if ctes else statement
