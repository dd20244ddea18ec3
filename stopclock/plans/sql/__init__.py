"""Reference implementations of the batch jobs in plain DuckDB SQL over the feed's tables.

The statements favour clarity over performance, and the tests compare each job with its reference statement.
A file may depend on others, which it declares in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the named statement with all of its dependencies included."""
    return prepend_ctes(_read_sql_file(name))


def prepend_ctes(sql: str) -> str:
    """Prepend a statement's dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql_file(name)})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name.strip() for line in _USES_PATTERN.findall(sql) for name in line.split(",")
    ]
    return [
        name
        for dep in direct_deps
        for name in (*_resolve_dependencies(_read_sql_file(dep)), dep)
    ]
