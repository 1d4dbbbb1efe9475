"""Reference SQL queries for the jobs' expected output, in DuckDB's dialect.

Each `.sql` file is stored next to the code it describes and references the data directory's tables
by name. Tests compare job output against these queries; the jobs never run them, and they are not
installed with the package. A `-- uses: a, b` line declares other queries that a file reads as
tables.
"""

import re
from functools import cache
from pathlib import Path


def statement(name: str) -> str:
    """Return the named SQL statement with its dependencies prepended as CTEs."""
    *dependencies, _ = _resolve_dependency_order(name)
    if not dependencies:
        return _load_sql_files()[name]
    ctes = ",\n".join(
        f"{table} AS (\n{_load_sql_files()[table]})" for table in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_files()[name]})"


def _resolve_dependency_order(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return [
        *dict.fromkeys(
            table for dep in direct_deps for table in _resolve_dependency_order(dep)
        ),
        name,
    ]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.stem: file.read_text("utf-8")
        for file in Path(__file__).parent.rglob("*.sql")
    }
