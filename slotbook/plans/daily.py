"""Queries for the daily FTE facts and for each intermediate stage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from slotbook.functions.numbers import minutes_to_hours, nan_to_null
from slotbook.operators.bands import band_join
from slotbook.operators.frames import ensure_min_parallelism
from slotbook.operators.ranges import date_range_join
from slotbook.operators.recurrence import expand_weekly
from slotbook.plans import stages
from slotbook.sources.tables import Source, open_tables

# Default run timestamp for queries, fixed so that their results are reproducible.
# Jobs that load a target default to the current time instead.
AS_OF = datetime(2024, 2, 1, 2, 30)


def daily_fte(
    spark: SparkSession, source: Source, run_ts: datetime = AS_OF
) -> DataFrame:
    """Return one FTE fact per child's weekly slot, calendar day and matching hour band.

    Rows are not aggregated or deduplicated. Nulls never match, so open-ended schedules produce no
    facts. An FTE that overflows the fact table's column type fails the query.
    """
    return stages.facts(open_tables(spark, source), run_ts)


def school_roster(spark: SparkSession, source: Source) -> DataFrame:
    """Join each child placement to its school."""
    tables = open_tables(spark, source)
    return stages.build_roster(tables.schools, tables.child_school)


def schedule_extract(
    spark: SparkSession, source: Source, run_ts: datetime = AS_OF
) -> DataFrame:
    """Join the six staging tables into weekly slots with their hours and the run timestamp."""
    return stages.extract(open_tables(spark, source), run_ts)


def schedule_days(spark: SparkSession, source: Source) -> DataFrame:
    """Join each schedule to every calendar row in its validity range."""
    tables = open_tables(spark, source)
    schedules = ensure_min_parallelism(tables.schedules)
    calendar = tables.calendar_days
    return date_range_join(
        schedules, calendar, "applies_from", "applies_to", "cal_date"
    )


def slot_occurrences(
    spark: SparkSession, source: Source, run_ts: datetime = AS_OF
) -> DataFrame:
    """Expand the extract's weekly slots into dated occurrences, including the calendar columns."""
    tables = open_tables(spark, source)
    return expand_weekly(stages.extract(tables, run_ts), tables.calendar_days)


def banded_slots(spark: SparkSession, source: Source) -> DataFrame:
    """Return each slot with its hours and the unrounded FTE of every matching band."""
    tables = open_tables(spark, source)
    slots = tables.schedule_detail.withColumn("hours_worked", minutes_to_hours())
    return band_join(slots, tables.fte_bands.withColumn("fte", nan_to_null("fte")))
