"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition is stored in the `sql` directory next to the code it describes and is written for
clarity rather than scale. Tests compare the Spark job results against them. A `{{name}}`
placeholder expands to the SQL of another definition.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the query `name` has a SQL definition."""
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Load a definition as a self-contained SQL statement over the tables in a data directory."""
    return expand_definitions(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    """Recursively replace each `{{name}}` placeholder in `sql` with its definition."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"\n{load_definition(match[1])}", sql)
