"""Load the DuckDB SQL reference implementations that tests compare query results against.

Each query's SQL is stored in ``sql/<query name>.sql`` next to its module, and reads the input
tables as views. A ``-- uses: a, b`` line includes the named shared views as CTEs.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_VIEWS_DIR = Path(__file__).parent / "sql" / "views"


def sql_statement(query: Callable) -> str | None:
    """Return the full SQL statement for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    body = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_view_dependencies(body).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the views a statement uses, directly or transitively, in dependency order."""
    views = {}
    for names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in names.split(", "):
            definition = (_VIEWS_DIR / f"{name}.sql").read_text(encoding="utf-8")
            views |= _resolve_view_dependencies(definition) | {name: definition}
    return views
