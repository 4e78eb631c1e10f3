"""Loader for the package's `.sql` files: DuckDB reference queries that specify each job's output.

They are written for readability and testing rather than performance; Spark never runs them. A `{{name}}`
placeholder expands to the query in `name.sql`.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_specification(name: str) -> bool:
    return name in _find_sql_files()


def load_specification(name: str) -> str:
    """Return the query in `name.sql` with its placeholders expanded recursively."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_specification(match[1])})", template
    )
