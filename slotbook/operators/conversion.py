"""Strict casts that fail on invalid or lossy values, regardless of the session's ANSI mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, octet_length, raise_error, when
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    VarcharType,
)

from slotbook.functions.names import as_column, quoted
from slotbook.schemas import DOUBLE, to_dataframe_type, build_schema

# Stricter than Spark's casts, which also accept 1d, 2f, nan and inf as numbers.
NUMBER_PATTERN = r"\A *[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)? *\z"


def is_lossy_cast(
    value: Column | str,
    dtype: DataType,
    source_type: DataType | None = None,
    number_pattern: str = NUMBER_PATTERN,
) -> Column:
    """Return whether casting ``value`` from ``source_type`` to ``dtype`` would lose data.

    String length is measured in characters, and numeric strings must match ``number_pattern``.
    Truncating a fraction to an integer is lossy; nulls and rounding to a decimal's scale are not.
    """
    value = as_column(value)
    if isinstance(dtype, VarcharType):
        text = value.cast("string")
        # Check the byte length first because it is cheap and rules out nearly every row.
        too_long = (octet_length(text) > dtype.length) & (length(text) > dtype.length)
        return value.isNotNull() & too_long
    is_lossy = value.try_cast(dtype).isNull()
    if isinstance(source_type, StringType) and isinstance(dtype, NumericType):
        is_lossy |= ~value.rlike(number_pattern)
    if isinstance(source_type, FractionalType) and isinstance(dtype, IntegralType):
        is_lossy |= value % 1 != 0
    return value.isNotNull() & is_lossy


def checked_cast(
    name: str,
    dtype: DataType,
    source_type: DataType | None = None,
    number_pattern: str = NUMBER_PATTERN,
) -> Column:
    """Cast column ``name`` to ``dtype``, failing at execution time if ``is_lossy_cast`` is true."""
    cast_error = raise_error(f"a value of {name} does not fit {dtype.simpleString()}")
    converted = as_column(name).try_cast(to_dataframe_type(dtype))
    return (
        when(is_lossy_cast(name, dtype, source_type, number_pattern), cast_error)
        .otherwise(converted)
        .alias(name)
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, number_pattern: str = NUMBER_PATTERN
) -> DataFrame:
    """Select the columns of ``schema`` by name and convert them to its types with ``checked_cast``.

    A missing column or an unsupported cast fails immediately. Decimals round half up.
    """
    if df.schema == schema:
        return df
    source_types = {field.name.lower(): field.dataType for field in df.schema}

    def cast_if_needed(name: str, dtype: DataType) -> Column | str:
        source_type = source_types.get(name.lower())
        matches_schema = source_type == dtype and name in df.columns
        return (
            quoted(name)
            if matches_schema
            else checked_cast(name, dtype, source_type, number_pattern)
        )

    return df.select(*(cast_if_needed(field.name, field.dataType) for field in schema))


def cast_all(
    df: DataFrame, dtype: DataType = DOUBLE, number_pattern: str = NUMBER_PATTERN
) -> DataFrame:
    """Cast every column to ``dtype``, failing on values such as ``0,5``, ``1d`` or ``nan``."""
    return conform_to_schema(
        df, build_schema(**dict.fromkeys(df.columns, dtype)), number_pattern
    )
