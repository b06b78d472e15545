"""DuckDB reference SQL that defines the expected query results independently of Spark.

Statements live in each domain's ``sql`` directory and reference input tables by name. A first line
of ``-- uses: a, b`` declares dependencies on other statements, which are included as named CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"-- uses: (.+)")


def names() -> list[str]:
    return sorted(_SQL_FILES)


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = _USES_PATTERN.match(_SQL_FILES[name].read_text())
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            spec for dep in direct_deps for spec in [*_resolve_dependencies(dep), dep]
        )
    )


def build_spec_sql(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    ctes = [
        f"{spec} AS (\n{_SQL_FILES[spec].read_text()})"
        for spec in [*_resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
