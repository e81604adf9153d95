"""Ad hoc queries for manually inspecting a run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from slotbook import schemas
from slotbook.functions.dates import run_timestamp_literal, is_run_date, to_day
from slotbook.functions.numbers import minutes_to_hours
from slotbook.operators.bands import band_lookup
from slotbook.operators.conversion import cast_all, conform_to_schema
from slotbook.operators.frames import is_empty, project
from slotbook.operators.joins import broadcast_if_small, tenant_join
from slotbook.operators.ordering import head
from slotbook.operators.reconcile import reconcile
from slotbook.operators.recurrence import filter_matching_weekdays
from slotbook.operators.selection import value_at
from slotbook.plans import stages
from slotbook.plans.daily import AS_OF
from slotbook.sources.tables import Source, open_tables


def slot_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return each slot with its duration in hours."""
    return open_tables(spark, source).schedule_detail.withColumn(
        "hours_worked", minutes_to_hours()
    )


def slot_fte(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per slot with the FTE of its lowest matching band, or null if none matches."""
    tables = open_tables(spark, source)
    return band_lookup(
        slot_hours(spark, tables), stages.filter_complete_bands(tables.fte_bands)
    )


def slot_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Return each slot's weekday and minute columns cast to double, for statistical tools."""
    slots = open_tables(spark, source).schedule_detail
    return cast_all(slots.select("day_number", "in_minute", "out_minute"))


def shortest_slots(spark: SparkSession, source: Source, limit: int = 20) -> DataFrame:
    """Return the ``limit`` shortest slots. Overnight slots have negative hours and sort first."""
    return head(
        slot_hours(spark, source), limit, ["hours_worked", *schemas.SLOTS.names]
    )


def median_slot_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return the upper median slot duration, ignoring nulls."""
    hours = slot_hours(spark, source).select("hours_worked").dropna()
    return value_at(hours, "hours_worked", hours.count() // 2, ["hours_worked"])


def scheduled_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Join slots to their schedules, before the placement joins drop or duplicate any rows."""
    tables = open_tables(spark, source)
    return tenant_join(tables.schedule_detail, tables.schedules, "schedule_key_id")


def schedule_validity_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the schedules with their validity bounds truncated to the day."""
    schedules = open_tables(spark, source).schedules
    return schedules.withColumns(
        {name: to_day(name) for name in ("applies_from", "applies_to")}
    )


def stamped_schedules(
    spark: SparkSession, source: Source, run_ts: datetime = AS_OF
) -> DataFrame:
    """Add the run timestamp to the staged schedules, for archiving a run's input."""
    return open_tables(spark, source).schedules.withColumn(
        "extract_ts", run_timestamp_literal(run_ts)
    )


def school_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the schools with display-friendly column names."""
    aliases = {
        "Tenant": "source_db",
        "School code": "code",
        "School name": "school_name",
    }
    return project(open_tables(spark, source).schools, "school_id", **aliases)


def current_snapshot(
    spark: SparkSession, source: Source, run_ts: datetime = AS_OF
) -> DataFrame:
    """Return the stored facts that a run at ``run_ts`` would overwrite."""
    return open_tables(spark, source).fte_history.where(
        is_run_date("extract_date", run_ts)
    )


def facts_on_their_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored facts whose day number matches the calendar weekday of their service date."""
    tables = open_tables(spark, source)
    day_names = tables.calendar_days.select(
        to_day("cal_date").alias("service_date"), "day_name"
    )
    joined = tables.fte_history.join(
        broadcast_if_small(day_names.distinct()), "service_date"
    )
    return filter_matching_weekdays(joined, "day_number", "day_name")


def storable_facts(
    spark: SparkSession, source: Source, run_ts: datetime = AS_OF
) -> DataFrame:
    """Cast the daily facts to the target schema, failing on values that a load would reject."""
    return conform_to_schema(
        stages.facts(open_tables(spark, source), run_ts), schemas.FACTS
    )


def would_clear_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether a run would produce no facts, which can happen even if no input is empty."""
    facts = stages.facts(open_tables(spark, source))
    return spark.range(1).select(is_empty(facts).alias("is_empty"))


def snapshot_readback(
    spark: SparkSession, source: Source, run_ts: datetime = AS_OF
) -> DataFrame:
    """Reconcile the run date's stored snapshot against the expected facts."""
    tables = open_tables(spark, source)
    stored = current_snapshot(spark, tables, run_ts)
    return reconcile(
        stages.facts(tables, run_ts), schemas.CHILD_KEY, stored=stored
    ).drop("phase")
