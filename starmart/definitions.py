"""Reference SQL definitions of the job results.

Each package stores its queries in its ``sql`` directory, in the DuckDB dialect, over views named
after the raw tables. They fully specify each result without regard to scale, and the tests compare
the Spark jobs against them. A ``${name}`` placeholder expands to the query with that name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def sql_definition(name: str) -> str:
    """Return the named query, with its placeholders recursively expanded into subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{sql_definition(match[1])})", template
    )
