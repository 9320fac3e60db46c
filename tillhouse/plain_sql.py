"""Reference SQL implementations that document the expected results and are used to test the Spark jobs.

Each package has one DuckDB statement per result in its `sql` folder. Statements reference landing tables
and other statements by name. They favor clarity over performance and are never run by the jobs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the SQL text of each statement, keyed by result name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def statement(name: str) -> str:
    """Build a self-contained query for `name`, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{definitions()[cte]})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions()[name])
    dependencies = [
        dep
        for source in sources
        if source in definitions()
        for dep in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))
