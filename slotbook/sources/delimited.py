"""A reader for delimited text files, plus strict line and field parsers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)
from pyspark.sql.types import DataType, StructType

from slotbook import schemas
from slotbook.functions.names import as_column
from slotbook.operators.conversion import conform_to_schema

SEPARATOR = ";"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The required format for each type. Spark's casts also accept padding, scientific notation and
# partial dates, which indicate corrupt data in these files.
TYPE_PATTERNS = {
    schemas.INT: r"\A-?[0-9]+\z",
    schemas.ID: r"\A-?[0-9]+\z",
    schemas.DOUBLE: r"\A-?[0-9]+(\.[0-9]+)?\z",
    schemas.TIME: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}

# Matches a separator followed by a quoted or unquoted field. Possessive quantifiers prevent
# backtracking on long lines.
_FIELD_PATTERN = r';(?:"([^"]*+(?:""[^"]*+)*+)"|([^;"]*+))'


def csv_scan(
    spark: SparkSession,
    path: str,
    sep: str = SEPARATOR,
    schema: StructType | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read delimited files with a common header, passing ``options`` to Spark's CSV reader.

    Columns in ``schema`` are matched by header name and cast strictly; without a schema, types
    are inferred. A line with the wrong number of fields raises an error.
    """
    reader = spark.read.options(
        sep=sep,
        header=True,
        escape='"',
        inferSchema=schema is None,
        enforceSchema=False,
        mode="FAILFAST",
    )
    df = reader.options(**options).csv(str(path))
    return df if schema is None else conform_to_schema(df, schema)


def split_fields(line: Column | str) -> Column:
    """Split a semicolon-delimited line into unquoted fields. Malformed quoting yields null."""
    line = as_column(line)
    prefixed = concat(lit(SEPARATOR), line)
    # Lines never contain a line feed, so it is a safe placeholder for separators outside quotes.
    unquoted = replace(
        regexp_replace(prefixed, _FIELD_PATTERN, "\n$1$2"), lit('""'), lit('"')
    )
    return when(~line.contains('"'), split(line, SEPARATOR)).when(
        prefixed.rlike(rf"\A(?:{_FIELD_PATTERN})*+\z"),
        split(substr(unquoted, lit(2)), "\n"),
    )


def parse_field(name: str, dtype: DataType) -> Column:
    """Parse the column ``name`` as ``dtype``, returning null for empty or malformed values."""
    if dtype == schemas.TEXT:
        return expr(f"if({name} <> '', {name}, NULL)")
    cast_sql = f"try_cast({name} AS {dtype.simpleString()})"
    return expr(f"if({name} RLIKE r'{TYPE_PATTERNS[dtype]}', {cast_sql}, NULL)")
