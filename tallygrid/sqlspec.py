"""Reference SQL queries that specify each job's expected output.

Each `.sql` file is stored next to its job, is written for DuckDB and refers to the input tables by name. The queries
favor clarity over performance, and the tests compare job output against them. A `-- uses:` line lists the other
files that a query depends on and reads as tables.
"""

import re
from functools import cache
from pathlib import Path


def list_sql_names() -> set[str]:
    """Return the names of all queries, including the shared ones that job queries depend on."""
    return set(_files())


def load_sql(name: str) -> str:
    """Return a self-contained query with all its dependencies inlined as common table expressions."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_files()[dep].read_text(encoding='utf-8')})"
        for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the deduplicated transitive dependencies of `name` in topological order, followed by `name` itself."""
    match = re.search(
        r"^-- uses: (.+)$", _files()[name].read_text(encoding="utf-8"), re.MULTILINE
    )
    deps = [
        dep
        for direct_dep in (match[1].split(", ") if match else [])
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*deps, name]))


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
