"""Helpers for passing a few rows between query plans as literals, preserving their types."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, to_json
from pyspark.sql.types import ArrayType, StructType

_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def struct_to_json(record: Column) -> Column:
    """Serialize a struct to JSON that round-trips through ``struct_array_literal``."""
    return to_json(record, _JSON_TIMESTAMP_OPTIONS)


def struct_array_literal(json_records: Iterable[str], schema: StructType) -> Column:
    """Build a literal array of structs from JSON object strings."""
    return from_json(
        lit(f"[{','.join(json_records)}]"), ArrayType(schema), _JSON_TIMESTAMP_OPTIONS
    )
