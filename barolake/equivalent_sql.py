"""Reference DuckDB SQL that the tests use to verify query results.

Each package keeps its statements in its ``sql`` directory. They read the snapshot tables by name
and favour readability over scalability. ``$name`` includes another SQL file as a subquery.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named SQL statement, recursively inlining referenced files as subqueries."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    subqueries = {ref: f"({load_statement(ref)})" for ref in template.get_identifiers()}
    return template.substitute(subqueries)
