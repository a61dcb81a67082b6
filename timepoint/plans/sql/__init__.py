"""Reference implementations of the named queries in plain DuckDB SQL over the input tables.

The statements favour clarity over performance, and the tests compare the Spark results against
them. Each file defines the table it is named after and may reference tables from other files;
``$scored`` is a placeholder for the scoring rule in ``scored.sql``.
"""

import re
from importlib import resources

_STATEMENTS = {
    entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
    for entry in resources.files(__name__).iterdir()
    if entry.name.endswith(".sql")
}


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the SQL-defined tables that ``sql`` depends on, directly or transitively, in topological order."""
    direct_deps = [
        name for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql) if name in _STATEMENTS
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_STATEMENTS[name]), name]
        )
    )


def prepend_dependencies(sql: str) -> str:
    """Prepend a CTE for each table that ``sql`` depends on and expand the ``$scored`` placeholder."""
    ctes = ",\n".join(
        f"{name} AS (\n{_STATEMENTS[name]})" for name in _resolve_dependencies(sql)
    )
    statement = f"WITH {ctes}\n{sql}" if ctes else sql
    return statement.replace("$scored", _STATEMENTS["scored"])


def build_statement(name: str) -> str:
    """Build a complete SQL statement that selects all rows of the table ``name``."""
    if name not in _STATEMENTS:
        raise KeyError(f"No SQL defines {name!r}")
    return prepend_dependencies(f"SELECT * FROM {name}")
