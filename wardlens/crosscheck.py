"""DuckDB reference queries for cross-checking the results of the Spark jobs.

Each query lives in the ``sql`` folder of its job's package and references input tables by name.
A SQL file declares its dependencies on other files in ``-- uses:`` lines.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _FILES


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    """Load a query and its transitive dependencies, keyed by name with dependencies first."""
    sql = _FILES[name].read_text(encoding="utf-8")
    queries: dict[str, str] = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            queries |= _load_sql_with_dependencies(dependency)
    return queries | {name: sql}


def sql_for(name: str) -> str:
    """Build a self-contained query for the named job, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_sql_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
