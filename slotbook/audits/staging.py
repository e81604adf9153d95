"""Audits of the staging tables, to be run before a load."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructField

from slotbook import schemas
from slotbook.functions.dates import is_run_date
from slotbook.operators.frames import is_empty, count_rows_by_key, union_all
from slotbook.operators.ranges import date_range_join
from slotbook.plans.daily import AS_OF
from slotbook.plans.weighted import get_placement_types
from slotbook.schemas import PLACEMENT_KEY, SCHEDULE_KEY
from slotbook.scratch import materialize
from slotbook.sources.tables import Source, open_tables

# Each table's join key column, and whether the tenant is part of the key.
JOIN_KEYS = {
    "schools": ("school_id", False),
    "child_school": ("child_school_id", False),
    "type_codes": ("type_id", True),
    "enrollment": ("child_school_id", True),
    "schedules": ("schedule_key_id", True),
}


def source_emptiness_check(
    spark: SparkSession, source: Source, run_ts: datetime = AS_OF
) -> DataFrame:
    """Check for empty inputs and for missing snapshots on the run date and the following day.

    A single empty input causes the load to silently clear that day's snapshot.
    """
    tables = open_tables(spark, source)
    table_names = [*schemas.STAGING, "calendar_days", "fte_bands", "fte_history"]
    inputs = {name: tables[name] for name in table_names}
    for snapshot_ts in (run_ts, run_ts + timedelta(days=1)):
        snapshot = tables.fte_history.where(is_run_date("extract_date", snapshot_ts))
        inputs[f"snapshot_{snapshot_ts.date()}"] = snapshot
    empty_flags = spark.range(1).select(
        *(is_empty(df).alias(name) for name, df in inputs.items())
    )
    return empty_flags.unpivot([], None, "input_name", "is_empty")


def staging_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each column: row count, null count, exact distinct count and top value frequency.

    Each table is scanned once. Counting by value first limits skew to the first shuffle.
    """
    tables = open_tables(spark, source)
    return union_all(_profile_table(name, tables[name]) for name in schemas.STAGING)


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    stack_args = ", ".join(
        f"{i}, {_typed_value_sql(field)}" for i, field in enumerate(fields)
    )
    value_counts = (
        df.selectExpr(
            f"stack({len(fields)}, {stack_args}) AS (position, number, text, time)"
        )
        .groupBy("position", "number", "text", "time")
        .count()
        .selectExpr(
            "position",
            "count",
            "number IS NULL AND text IS NULL AND time IS NULL AS blank",
        )
    )
    column_placeholders = df.sparkSession.range(
        len(fields), numPartitions=1
    ).selectExpr("CAST(id AS INT) AS position", "0L AS count", "true AS blank")
    return (
        value_counts.unionByName(column_placeholders)
        .groupBy("position")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(blank, count, 0)) AS null_count"),
            expr("count_if(NOT blank) AS distinct_count"),
            expr("max(if(blank, 0, count)) AS top_count"),
        )
        .select(
            lit(table_name).alias("table_name"),
            lit(df.columns)[col("position")].alias("column_name"),
            "row_count",
            "null_count",
            "distinct_count",
            "top_count",
        )
    )


def _typed_value_sql(field: StructField) -> str:
    """Build number, text and time SQL expressions for a field; the two unused types are null."""
    field_type = {schemas.TEXT: "STRING", schemas.TIME: "TIMESTAMP_NTZ"}.get(
        field.dataType, "BIGINT"
    )
    return ", ".join(
        f"CAST({field.name if sql_type == field_type else 'NULL'} AS {sql_type})"
        for sql_type in ("BIGINT", "STRING", "TIMESTAMP_NTZ")
    )


def staging_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate join keys. ``distinct_rows`` is 1 when the rows are exact duplicates."""
    tables = open_tables(spark, source)

    def find_duplicate_keys(table_name: str, key: str, per_tenant: bool) -> DataFrame:
        tenant = col("source_db") if per_tenant else lit(None).cast("string")
        df = tables[table_name].dropna(
            subset=[key, "source_db"] if per_tenant else [key]
        )
        return (
            count_rows_by_key(df.columns, copies=df)
            .groupBy(
                lit(table_name).alias("table_name"),
                tenant.alias("source_db"),
                col(key).alias("key_id"),
            )
            .agg(F.sum("copies").alias("row_count"), count("*").alias("distinct_rows"))
            .where("row_count > 1")
        )

    return union_all(
        find_duplicate_keys(name, *key_spec) for name, key_spec in JOIN_KEYS.items()
    )


def staging_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Find unmatched foreign keys in each of the six relationships between staging tables."""
    tables = open_tables(spark, source)
    schedule_counts = count_rows_by_key(
        SCHEDULE_KEY, slots=tables.schedule_detail, schedules=tables.schedules
    )
    placement_counts = count_rows_by_key(
        PLACEMENT_KEY,
        schedules=tables.schedules,
        types=get_placement_types(tables),
        enrollments=tables.enrollment,
    )
    missing_placements = count_rows_by_key(
        PLACEMENT_KEY, row_count=tables.schedules
    ).join(
        tables.child_school.select("child_school_id").distinct(),
        "child_school_id",
        "left_anti",
    )
    missing_schools = count_rows_by_key(
        ["school_id"], row_count=tables.child_school
    ).join(tables.schools.select("school_id").distinct(), "school_id", "left_anti")
    return union_all(
        [
            _find_tenant_orphans(
                schedule_counts,
                "schedule_key_id",
                slot_schedule=("slots", "schedules"),
                schedule_slot=("schedules", "slots"),
            ),
            _find_tenant_orphans(
                placement_counts,
                "child_school_id",
                schedule_type=("schedules", "types"),
                schedule_enrollment=("schedules", "enrollments"),
            ),
            missing_placements.selectExpr(
                "'schedule_placement' AS link",
                "source_db",
                "child_school_id AS missing_id",
                "row_count",
            ),
            missing_schools.selectExpr(
                "'placement_school' AS link", "school_id AS missing_id", "row_count"
            ),
        ]
    )


def _find_tenant_orphans(
    counts: DataFrame, key: str, **links: tuple[str, str]
) -> DataFrame:
    """Find orphaned keys within each tenant.

    ``links`` maps each relationship to the count columns of its referencing and referenced tables.
    """
    stack_args = ", ".join(
        f"'{link}', {left_col}, {right_col}"
        for link, (left_col, right_col) in links.items()
    )
    return (
        counts.selectExpr(
            "source_db",
            f"{key} AS missing_id",
            f"stack({len(links)}, {stack_args}) AS (link, row_count, partners)",
        )
        .where(
            "row_count > 0 AND (partners = 0 OR source_db IS NULL OR missing_id IS NULL)"
        )
        .select("link", "source_db", "missing_id", "row_count")
    )


def join_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find placements whose slots the staging joins duplicate or drop (``factor`` 0 if dropped)."""
    tables = open_tables(spark, source)
    placement_counts = count_rows_by_key(
        PLACEMENT_KEY,
        schedule_rows=tables.schedules,
        type_rows=get_placement_types(tables),
        enrollment_rows=tables.enrollment,
    )
    roster_counts = (
        count_rows_by_key(
            ["child_school_id", "school_id"], children=tables.child_school
        )
        .join(
            count_rows_by_key(schemas.SCHOOL_KEY, schools=tables.schools), "school_id"
        )
        .groupBy("child_school_id")
        .agg(expr("sum(children * schools) AS roster_rows"))
    )
    return (
        placement_counts.dropna(subset=PLACEMENT_KEY)
        .where("schedule_rows > 0")
        .join(roster_counts, "child_school_id", "left")
        .selectExpr(
            *placement_counts.columns, "coalesce(roster_rows, 0) AS roster_rows"
        )
        .withColumn("factor", expr("type_rows * enrollment_rows * roster_rows"))
        .where("factor <> 1")
    )


def overlapping_schedules(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of overlapping schedules within a placement, which double-count days.

    Two periods overlap if and only if the later start falls within the other period. This allows
    a point-in-range join, so schedules that are far apart are never compared.
    """
    periods = materialize(
        open_tables(spark, source)
        .schedules.dropna(subset=[*PLACEMENT_KEY, "schedule_key_id"])
        .where("applies_from <= applies_to")
        .groupBy(*PLACEMENT_KEY, col("schedule_key_id").alias("key_id"))
        .agg(F.min("applies_from").alias("begins"), F.max("applies_to").alias("ends")),
        "periods",
    )
    later_periods = periods.toDF(
        *PLACEMENT_KEY, "later_key_id", "later_begins", "later_ends"
    )
    return (
        date_range_join(
            periods,
            later_periods,
            "begins",
            "ends",
            "later_begins",
            PLACEMENT_KEY,
            bin_days=28,
        )
        .where("begins < later_begins OR key_id < later_key_id")
        .selectExpr(
            *PLACEMENT_KEY,
            "least(key_id, later_key_id) AS first_key_id",
            "greatest(key_id, later_key_id) AS second_key_id",
            "later_begins AS overlap_from",
            "least(ends, later_ends) AS overlap_to",
        )
    )
