"""Reference SQL queries for validating job output on small datasets with DuckDB.

Each query is in the ``sql`` directory next to its job and is written for clarity rather than
performance. A ``-- uses: a, b`` line declares dependencies on other queries.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_definition_query(name: str) -> str:
    """Build the named reference query over the raw tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    queries: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            queries |= _load_with_dependencies(dependency)
    return queries | {name: sql}
