"""Load the reference SQL (DuckDB dialect) used to validate query results.

The statement for ``package.queries.name`` is in ``package/sql/name.sql``. A placeholder of the
form ``@name`` expands to the statement with that name, as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"(?<=\s)@([a-z_]+)")


@cache
def _find_statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _find_statement_files()


def load_statement(name: str) -> str:
    """Return the expanded SQL for ``name``. It expects views named after the exported tables."""
    sql = _find_statement_files()[name].read_text(encoding="utf-8")
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"(\n{load_statement(match[1])})", sql
    )
