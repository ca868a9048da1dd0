"""Reference SQL for the named queries, in DuckDB's dialect.

The statements live in the ``sql`` folder of each query's package and refer to the input tables by name. They
are written for clarity rather than scale, and the tests compare each query with its reference SQL.

``{{other}}`` includes the text of another file, and ``{{other(column)}}`` also substitutes
the column for ``$1``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(?P<name>\w+)(?:\((?P<column>\w+)\))?\}\}")


def has_specification(name: str) -> bool:
    """Return whether the named query has reference SQL."""
    return name in _SQL_FILES


def load_specification(name: str) -> str:
    """Load the named SQL statement, expanding includes recursively."""

    def expand_include(match: re.Match) -> str:
        return load_specification(match["name"]).replace("$1", match["column"] or "")

    return _INCLUDE_PATTERN.sub(expand_include, _SQL_FILES[name].read_text("utf-8"))
