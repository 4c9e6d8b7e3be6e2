"""Reference SQL definitions for independently validating the library's tables and reports.

Each result has a ``sql/<name>.sql`` file next to its Spark implementation. The file computes the
same result in DuckDB SQL and is written for simplicity rather than scale. A definition references
the ``raw_*`` extracts and other definitions by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def list_definitions() -> list[str]:
    """Return the names of all results that have a SQL definition."""
    return list(_load_statements())


def get_definition(name: str) -> str:
    """Return a self-contained query that computes the named result from the ``raw_*`` tables."""
    return with_definitions(f"SELECT * FROM {name}")


def with_definitions(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]}\n)"
        for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\n{query}"


def _resolve_dependencies(query: str) -> list[str]:
    tables = [
        t
        for t in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query)
        if t in _load_statements()
    ]
    return list(
        dict.fromkeys(
            n
            for t in tables
            for n in [*_resolve_dependencies(_load_statements()[t]), t]
        )
    )
