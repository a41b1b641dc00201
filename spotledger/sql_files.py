"""Load the reference ``.sql`` files stored alongside the queries.

Each file implements the query or step of the same name in plain DuckDB SQL, without optimising for scale. The tests
compare the two results. A file declares its dependencies in a ``-- uses: a, b`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def sql_texts() -> dict[str, str]:
    """Return the text of every SQL file, keyed by file stem."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def build_standalone_sql(name: str) -> str:
    """Build a single statement over the input tables, with all dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{step} AS (\n{sql_texts()[step]})" for step in _resolve_dependency_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependency_order(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", sql_texts()[name], re.MULTILINE)
    upstream_steps = [
        step
        for dependency in (uses_match[1].split(", ") if uses_match else [])
        for step in _resolve_dependency_order(dependency)
    ]
    return list(dict.fromkeys([*upstream_steps, name]))
