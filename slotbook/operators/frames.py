"""Projections, unions and SQL over named DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, inline, lit
from pyspark.sql.types import StructType

from slotbook.functions.literals import struct_array_literal
from slotbook.functions.names import as_column, quoted
from slotbook.operators.grouping import transform_by_key

_REPEAT_CHUNK = 100_000


def project(
    rows: DataFrame, /, *columns: Column | str, **aliases: Column | str
) -> DataFrame:
    """Select ``columns`` (``*`` and ``alias.*`` are supported), then ``aliases`` under new names."""
    return rows.select(
        *columns, *(as_column(value).alias(name) for name, value in aliases.items())
    )


def with_column_no_pushdown(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown for later filters on it.

    Spark would otherwise inline the expression at every reference in the filter. An explode,
    even of a single value, acts as an optimizer barrier.
    """
    return rows.withColumn(name, explode(array(value)))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns of ``schema``."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).where("false")


def small_frame(
    spark: SparkSession, records: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few records without using a Python worker."""
    json_records = (
        json.dumps(record, default=lambda dt: dt.isoformat()) for record in records
    )
    return spark.range(1, numPartitions=1).select(
        inline(struct_array_literal(json_records, schema))
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def ensure_min_parallelism(table_df: DataFrame) -> DataFrame:
    """Repartition a table that has fewer file splits than cores. Use before a fan-out."""
    parallelism = table_df.sparkSession.sparkContext.defaultParallelism
    return (
        table_df.repartition(parallelism)
        if table_df.rdd.getNumPartitions() < parallelism
        else table_df
    )


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Repeat each row by the SQL expression ``times``, exploding in chunks to keep arrays small."""
    return (
        rows.selectExpr("*", f"{times} AS _times")
        .where("_times > 0")
        .selectExpr("*", f"explode(sequence(1, _times, {_REPEAT_CHUNK})) AS _from")
        .selectExpr(
            "*",
            f"explode(sequence(_from, least(_from + {_REPEAT_CHUNK - 1}, _times))) AS _n",
        )
        .drop("_times", "_from", "_n")
    )


def count_rows_by_key(
    keys: Sequence[str], partition_keys: Sequence[str] = (), /, **frames: DataFrame
) -> DataFrame:
    """Count rows per key across several DataFrames, with one count column per DataFrame.

    Uses one shuffle of partial counts instead of a chain of outer joins. Keys are null-safe.

    For materialized inputs with mostly unique keys, pass a subset of ``keys`` as
    ``partition_keys`` to repartition by those columns before aggregating.
    """
    key_cols = list(map(quoted, keys))
    tagged = (
        rows.selectExpr(*key_cols, f"{i} AS _side")
        for i, rows in enumerate(frames.values())
    )
    count_exprs = [
        expr(f"count_if(_side = {i})").alias(name) for i, name in enumerate(frames)
    ]

    def aggregate_counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key_cols).agg(*count_exprs)

    unioned = union_all(tagged)
    return (
        transform_by_key(unioned, partition_keys, aggregate_counts)
        if partition_keys
        else aggregate_counts(unioned)
    )


def is_empty(rows: DataFrame) -> Column:
    """Return an expression that is true if ``rows`` is empty. The scan stops at the first row."""
    return ~rows.exists()


def sql_over_frames(spark: SparkSession, sql: str, /, **frames: DataFrame) -> DataFrame:
    """Run Spark SQL with each DataFrame registered as a temporary view under its name.

    The views exist only for this statement. Any session views they shadow are restored, and
    cached data stays cached.
    """
    views = {quoted(name): rows for name, rows in frames.items()}
    catalog = spark.catalog
    shadowed_views = {
        name: (spark.table(name), spark.table(name).storageLevel)
        for name in views
        if catalog.tableExists(name) and catalog.getTable(name).isTemporary
    }
    try:
        for name, rows in views.items():
            # Dropping a view uncaches its plan, so add a no-op filter to protect the caller's cache.
            rows.where("true").createOrReplaceTempView(name)
        return spark.sql(sql)
    finally:
        for name in frames:
            catalog.dropTempView(name)
        for name, (rows, storage_level) in shadowed_views.items():
            rows.persist(storage_level).createOrReplaceTempView(name)


def sql_chain(
    spark: SparkSession, statements: Mapping[str, str], frames: Mapping[str, DataFrame]
) -> DataFrame:
    """Run named queries in order and return the last result.

    Each query can reference ``frames`` and earlier results by name. Names are case-insensitive.
    """
    if not statements:
        raise ValueError("there is no statement to run")
    views = {name.lower(): rows for name, rows in frames.items()}
    for name, sql in statements.items():
        result = views[name.lower()] = sql_over_frames(spark, sql, **views)
    return result
