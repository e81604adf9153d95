"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its ``sql`` folder. A definition specifies a query's expected result
without regard for performance, and tests compare the Spark output against it. A ``${name}``
placeholder expands to the SQL of another definition.
"""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_LIBRARY_DIR = Path(__file__).parent


def load_sql_definition(name: str, roots: Sequence[Path] = (SQL_LIBRARY_DIR,)) -> str:
    """Load the SQL for ``name``, recursively expanding references to other definitions."""
    matching_paths = [path for root in roots for path in root.glob(f"*/sql/{name}.sql")]
    if len(matching_paths) != 1:
        raise LookupError(
            f"expected one SQL definition of {name}, found {len(matching_paths)}"
        )
    sql = matching_paths[0].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: load_sql_definition(match[1], roots), sql
    )
