"""Reference SQL for the queries, in the DuckDB dialect.

Each statement is stored in a ``sql`` directory next to the Spark code it describes. It is written for clarity
rather than speed, and the tests compare the results of the two. ``$name`` includes another statement.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("**/sql/*.sql")}


class _IncludeResolver(dict):
    def __missing__(self, name: str) -> str:
        return f"\n{statement(name)}"


def statement(name: str) -> str:
    """Load the named SQL statement and resolve its includes. It expects views named after the input tables."""
    return Template(_SQL_FILES[name].read_text(encoding="utf-8")).substitute(
        _IncludeResolver()
    )
