"""Independent DuckDB reference SQL over the input tables, for queries with exact results.

Each statement is a `.sql` file next to its query, and the tests compare their results. A file can
include another with a `{{name}}` placeholder.
"""

import re
from functools import cache
from pathlib import Path


def has_sql(name: str) -> bool:
    """Return whether reference SQL exists for `name`. Approximate and model-based queries have none."""
    return name in _find_sql_files()


def load_expected_sql(name: str) -> str:
    """Load `<name>.sql` and recursively expand its includes."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", sql
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
