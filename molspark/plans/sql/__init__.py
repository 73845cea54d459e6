"""Reference DuckDB queries for the plans that can be expressed in SQL.

``<plan>.sql`` reads the data folder's tables as views. A ``$name`` placeholder expands to the query
in ``shared/<name>.sql``, in parentheses. The tests validate the plans against these queries.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statements(folder: Path = _SQL_DIR) -> dict[str, str]:
    """Return the expanded SQL statement for each plan that has one, keyed by plan name."""
    return {path.stem: _expand_template(path) for path in sorted(folder.glob("*.sql"))}


def _expand_template(path: Path) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return f"({_expand_template(_SQL_DIR / 'shared' / f'{match[1]}.sql')})"

    return re.sub(r"\$([a-z_]+)", expand_placeholder, path.read_text())
