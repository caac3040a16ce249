"""DuckDB reference queries that define each job's expected output under the default settings.

The queries live in a `sql` directory next to each job's code. They are written for clarity, using
the joins and sorts that the Spark jobs avoid, and the tests compare job output against them. Each
query declares its dependencies in a `-- Uses:` line.
"""

from __future__ import annotations

from graphlib import TopologicalSorter
from pathlib import Path

_USES_DIRECTIVE = "-- Uses:"


def build_sql(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained query over the eleven source tables, with dependencies as CTEs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    files = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("sql/*.sql")
    }
    queries, dependencies, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        queries[current] = files[current].read_text(encoding="utf-8")
        dependencies[current] = [
            dep.strip()
            for line in queries[current].splitlines()
            if line.startswith(_USES_DIRECTIVE)
            for dep in line.removeprefix(_USES_DIRECTIVE).split(",")
        ]
        pending += [dep for dep in dependencies[current] if dep not in queries]
    ctes = (
        f"{cte} AS (\n{queries[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
