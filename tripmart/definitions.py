"""Reference SQL for the queries, stored in ``.sql`` files next to their Spark implementations.

The SQL targets DuckDB views named after the input tables and shares no logic with the Spark code.
A ``{{name}}`` placeholder expands to the library's ``name.sql`` statement as a subquery.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path


def get_query_sql(query: Callable) -> str | None:
    """Return a query's fully expanded reference SQL, or None if it has none (sampling and approximate queries)."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return expand_sql(path.read_text(encoding="utf-8")) if path.exists() else None


def expand_sql(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{_load_statement(match[1])}\n)",
        sql.strip(),
    )


@cache
def _load_statement(name: str) -> str:
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    return expand_sql(path.read_text(encoding="utf-8"))
