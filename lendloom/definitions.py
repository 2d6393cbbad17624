"""Reference DuckDB SQL definitions of each job's expected output.

Each definition is named after its job and lives in the ``sql`` directory of the job's package. It
reads the tables in a data directory through views of the same names. The tests compare every job's
output against its definition.

The directive ``-- uses: silver_rows`` includes another definition as a CTE, and
``-- uses: gold_rows(fit_rows=earlier_rows)`` also overrides one of the included definition's
dependencies.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (\w+)(?:\((.+)\))?$", re.MULTILINE)


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions, covering both jobs and shared steps."""
    return set(_SQL_FILES)


def render_definition(name: str, **overrides: str) -> str:
    """Render a definition as a single SQL statement, with its dependencies inlined as CTEs."""
    sql = _SQL_FILES[overrides.get(name, name)].read_text()
    ctes = []
    for dependency, directive_args in _USES_DIRECTIVE_PATTERN.findall(sql):
        merged_overrides = {
            **overrides,
            **dict(re.findall(r"(\w+)=(\w+)", directive_args)),
        }
        ctes.append(
            f"{dependency} AS (\n{render_definition(dependency, **merged_overrides)})"
        )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n" if ctes else sql
