"""Reference implementations of the queries in plain DuckDB SQL over the exports, not optimized for scale.

The statements live in each package's `sql` directory. They document the expected results, and the tests compare the
queries against them. `@name` in a statement refers to the result of `name.sql`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load the named SQL statement, recursively inlining `@name` references as subqueries."""
    statement = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda match: f"(\n{load_plain_sql(match[1])})", statement)
