"""Reference DuckDB SQL that the tests use to verify query results.

Each file defines one result and is written for clarity rather than scalability. It may select
from the input tables and from the dependencies listed in its "-- Uses:" line.
"""

import re
from importlib.resources import files


def names() -> set[str]:
    """Return the names of all results that have a reference SQL file."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in filenames if name.endswith(".sql")}


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    dependencies = {}
    for line in re.findall(r"^-- Uses: (.*)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            dependencies |= _resolve_dependencies(dependency)
    return dependencies | {name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
