"""Independent DuckDB reference implementations of the queries, stored in ``sql`` folders next to the code they verify.

A ``{{name}}`` placeholder includes the shared CTEs or statement from ``_name.sql``.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def equivalent_sql(name: str) -> str:
    """Return the reference SQL for the named query function. The SQL reads from views named after the tables."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: equivalent_sql(f"_{match[1]}"), template)


def list_sql_queries() -> list[str]:
    return sorted(name for name in _find_sql_files() if not name.startswith("_"))


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
