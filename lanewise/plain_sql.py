"""Load the DuckDB reference SQL used to test each query.

Each package keeps its statements in its own ``sql`` folder. A ``{{name}}`` placeholder includes the
statement of that name, so that shared steps are written once.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def list_statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the statement ``name`` and recursively expand its includes."""
    sql = list_statement_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: load_statement(match[1]), sql)
