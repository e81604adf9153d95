"""Column name helpers. Names may contain spaces, dots or backticks."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote ``name`` as a single Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def order_keys_tenant_last(keys: Sequence[str]) -> list[str]:
    """Move the tenant column to the end of ``keys`` to speed up sorting.

    Spark resolves most comparisons using an 8-byte prefix of the first sort key. Leading with the
    low-cardinality tenant column would make nearly all of them fall back to slow row comparisons.
    """
    return sorted(keys, key=lambda name: name == "source_db")


def as_column(value: Column | str) -> Column:
    """Resolve a string as an exact column name, or return a ``Column`` unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value
