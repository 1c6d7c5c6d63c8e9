"""Reference SQL definitions of job results, which the tests run in DuckDB and compare with Spark's output.

Each definition is a `.sql` file next to its job and favours clarity over scalability, e.g. comparing all pairs
where the job uses a grid. It can reference the input tables by name and any results listed in its `-- uses:` line.
"""

import re
from functools import cache
from pathlib import Path


def names() -> set[str]:
    """Return the names of all results that have a SQL definition."""
    return set(_files())


def build_query(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_read_sql(cte)})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return `name` and its transitive dependencies in topological order, dependencies first."""
    match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    dependencies = (
        [cte for dep in match[1].split(", ") for cte in _resolve_dependencies(dep)]
        if match
        else []
    )
    return list(dict.fromkeys([*dependencies, name]))


def _read_sql(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
