"""Reference SQL for the queries, used to validate their results against another engine."""

import inspect
from collections.abc import Callable
from pathlib import Path

SHARED_SQL_PATH = Path(__file__).with_name("terms.sql")


def load_sql_definition(query: Callable, name: str | None = None) -> str | None:
    """Load ``<name>.sql`` from the directory of ``query`` and prepend the shared SQL definitions.

    The file named after the query defines its full result. Where SQL cannot reproduce the result, as with
    file sizes and estimates, a differently named file defines the deterministic part.
    """
    path = Path(inspect.getfile(query)).with_name(f"{name or query.__name__}.sql")
    if not path.exists():
        return None
    return f"{SHARED_SQL_PATH.read_text()}SELECT * FROM (\n{path.read_text()})"
