"""Reference SQL queries that define each job's expected output, in the DuckDB dialect.

Each query is stored as ``<name>.sql`` next to the code it describes. Queries favour readability
over performance, and the tests compare every job against its query. A first line such as
``-- uses: clean_orders, zip_centroids`` includes other queries as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"\A-- uses: (.*)\n")


@cache
def definition_files() -> dict[str, Path]:
    """Return the path of every SQL definition, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_sql_definition(name: str) -> str:
    """Build the query with its dependencies, to run on views named after the exported tables."""
    sql_by_name: dict[str, str] = {}
    _collect_sql_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_sql_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    sql = definition_files()[name].read_text(encoding="utf-8")
    if uses_match := _USES_PATTERN.match(sql):
        for dependency in uses_match.group(1).split(", "):
            _collect_sql_dependencies(dependency, sql_by_name)
    sql_by_name.setdefault(name, _USES_PATTERN.sub("", sql))
