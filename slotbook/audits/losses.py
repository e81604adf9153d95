"""Audits of slots that produce no facts and of mismatches between bookings and enrollments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    date_add,
    expr,
    get,
    isnull,
    lag,
    lead,
    lit,
    when,
    zeroifnull,
)

from slotbook import schemas
from slotbook.functions.bits import bit_mask, has_bit, highest_bit, lowest_bit
from slotbook.functions.dates import day_index
from slotbook.functions.numbers import minutes_to_hours
from slotbook.operators.bands import band_lookup
from slotbook.operators.frames import count_rows_by_key, union_all
from slotbook.operators.joins import salted_join, splittable_join
from slotbook.operators.ordering import ordered_window
from slotbook.operators.recurrence import (
    MAX_PERIOD_DAYS,
    format_per_weekday,
    expand_validity_periods,
)
from slotbook.plans.presence import enrolled_periods, enrolled_ranges
from slotbook.plans.weighted import get_placement_types
from slotbook.schemas import PLACEMENT_KEY, SCHEDULE_KEY
from slotbook.sinks.parquet import output_table
from slotbook.sources.tables import Source, Tables, open_tables

# Join checks a schedule must pass, in order. Each is named after the drop reason it reports.
PLACEMENT_CHECKS = ("no_type", "no_enrollment", "no_placement", "no_school")


def slot_drop_reasons(
    spark: SparkSession, source: Source, quarantine_path: str | None = None
) -> DataFrame:
    """Return every slot that produces no facts, with the first check it fails.

    The result overwrites the table at ``quarantine_path`` and is read back from there.
    """
    table = output_table(spark, quarantine_path, "dropped-slots")
    table.overwrite(dropped_slots(open_tables(spark, source)))
    return table.read()


def dropped_slots(tables: Tables) -> DataFrame:
    """Return the slots that produce no facts, each with its drop ``reason``."""
    slots = band_lookup(
        tables.schedule_detail.withColumn("hours_worked", minutes_to_hours()),
        tables.fte_bands.withColumn("banded", lit(True)),
        payload=["banded"],
    )
    checks_passed = col("passed")
    has_date = col("day_number").between(1, 7) & has_bit("weekdays", "day_number")
    reason = (
        when(checks_passed.isNull(), "no_schedule")
        .when(
            checks_passed < len(PLACEMENT_CHECKS),
            get(lit(list(PLACEMENT_CHECKS)), checks_passed),
        )
        .when(~has_date.eqNullSafe(True), "no_date")
        .when(isnull("banded"), "no_band")
    )
    return (
        salted_join(slots, _count_schedule_checks_passed(tables), SCHEDULE_KEY, "left")
        .select(*schemas.SLOTS.names, reason.alias("reason"))
        .where("reason IS NOT NULL")
    )


def _count_placement_checks_passed(tables: Tables) -> DataFrame:
    """Count the ``PLACEMENT_CHECKS`` each placement ``passed`` before its first failure."""
    placement_counts = count_rows_by_key(
        PLACEMENT_KEY, types=get_placement_types(tables), enrollments=tables.enrollment
    )
    school_counts = count_rows_by_key(["school_id"], schools=tables.schools)
    school_matches = (
        splittable_join(tables.child_school, school_counts, ["school_id"], "left")
        .groupBy("child_school_id")
        .agg(count("schools").alias("schools"))
    )
    return placement_counts.join(school_matches, "child_school_id", "left").selectExpr(
        *PLACEMENT_KEY,
        """CASE WHEN types = 0 THEN 0 WHEN enrollments = 0 THEN 1 WHEN schools IS NULL THEN 2
                WHEN schools = 0 THEN 3 ELSE 4 END AS passed""",
    )


def _count_schedule_checks_passed(tables: Tables) -> DataFrame:
    """Return the maximum number of checks ``passed`` per schedule key.

    ``weekdays`` is a bitset of the weekdays with a calendar date in the validity period.
    """
    joined = splittable_join(
        tables.schedules, _count_placement_checks_passed(tables), PLACEMENT_KEY, "left"
    )
    schedules = joined.withColumn("passed", zeroifnull("passed"))
    valid_schedules = schedules.where(col("passed") == len(PLACEMENT_CHECKS))
    weekday_mask_sql = " | ".join(
        format_per_weekday("if(days_{d} <> 0, shiftleft(1, {d}), 0)")
    )
    return (
        union_all(
            [schedules, expand_validity_periods(valid_schedules, tables.calendar_days)]
        )
        .groupBy(*SCHEDULE_KEY)
        .agg(
            expr("max(passed) AS passed"),
            expr(f"bit_or({weekday_mask_sql}) AS weekdays"),
        )
    )


def days_outside_enrollment(spark: SparkSession, source: Source) -> DataFrame:
    """Find placements that are booked on days when they are not enrolled.

    Booked and enrolled days are each aggregated into bitsets per period and then compared,
    which avoids joining a placement's schedules to its enrollments.
    """
    tables = open_tables(spark, source)
    periods = (
        union_all([_get_booked_periods(tables), enrolled_periods(tables)])
        .groupBy(*PLACEMENT_KEY, "period_start")
        .agg(bit_or("booked").alias("booked"), bit_or("enrolled").alias("enrolled"))
        .where("booked IS NOT NULL")
        .withColumn("uncovered", expr("booked & ~coalesce(enrolled, 0)"))
    )
    return (
        periods.groupBy(*PLACEMENT_KEY)
        .agg(
            F.sum(bit_count("booked")).alias("booked_days"),
            F.sum(bit_count("uncovered")).alias("uncovered_days"),
            F.min(date_add("period_start", lowest_bit("uncovered"))).alias(
                "first_uncovered"
            ),
            F.max(date_add("period_start", highest_bit("uncovered"))).alias(
                "last_uncovered"
            ),
        )
        .where("uncovered_days > 0")
    )


def _get_booked_periods(tables: Tables) -> DataFrame:
    weekday_masks = (
        tables.schedule_detail.where("day_number BETWEEN 1 AND 7")
        .groupBy(*SCHEDULE_KEY)
        .agg(bit_or(bit_mask("day_number")).alias("weekdays"))
    )
    schedules = tables.schedules.dropna(subset=PLACEMENT_KEY)
    booked_schedules = splittable_join(
        schedules, weekday_masks.hint("merge"), SCHEDULE_KEY
    )
    booked_mask_sql = " | ".join(format_per_weekday("getbit(weekdays, {d}) * days_{d}"))
    periods = expand_validity_periods(
        booked_schedules, tables.calendar_days, MAX_PERIOD_DAYS
    )
    return periods.selectExpr(
        *PLACEMENT_KEY, "period_start", f"{booked_mask_sql} AS booked"
    )


def enrolled_without_booking(spark: SparkSession, source: Source) -> DataFrame:
    """Find date ranges in which a placement is enrolled but has no active schedule.

    Covers the calendar's full date range, including days missing from the calendar. Only interval
    boundaries are examined, and their deltas are summed per day before the per-placement sort.
    """
    tables = open_tables(spark, source)
    calendar_day = day_index("cal_date")
    calendar_start, calendar_stop = (
        tables.calendar_days.agg(F.min(calendar_day), F.max(calendar_day) + 1)
        .fillna(0)
        .first()
    )
    bounded_schedules = tables.schedules.dropna(
        subset=[*PLACEMENT_KEY, "applies_from", "applies_to"]
    )
    scheduled_ranges = bounded_schedules.select(
        *PLACEMENT_KEY,
        (day_index(expr("applies_from - INTERVAL 1 MICROSECOND")) + 1).alias(
            "first_day"
        ),
        (day_index("applies_to") + 1).alias("stop_day"),
    )

    def to_boundary_events(ranges: DataFrame, delta_col: str) -> DataFrame:
        start_sql = f"greatest(first_day, {calendar_start})"
        stop_sql = f"least(stop_day, {calendar_stop})"
        events_sql = f"stack(2, {start_sql}, 1, {stop_sql}, -1) AS (at, {delta_col})"
        return ranges.where(f"{start_sql} < {stop_sql}").selectExpr(
            *PLACEMENT_KEY, events_sql
        )

    window = ordered_window(PLACEMENT_KEY, "at")
    active_enrollments, active_schedules = (
        zeroifnull(F.sum(c).over(window)) for c in ("enrolls", "books")
    )
    return (
        union_all(
            [
                to_boundary_events(enrolled_ranges(tables.enrollment), "enrolls"),
                to_boundary_events(scheduled_ranges, "books"),
            ]
        )
        .groupBy(*PLACEMENT_KEY, "at")
        .agg(F.sum("enrolls").alias("enrolls"), F.sum("books").alias("books"))
        .withColumn("idle", (active_enrollments > 0) & (active_schedules == 0))
        .withColumn("was_idle", lag("idle", 1, False).over(window))
        .where("idle <> was_idle")
        .withColumn("until", lead("at").over(window))
        .where("idle")
        .selectExpr(
            *PLACEMENT_KEY,
            "date_from_unix_date(at) AS first_day",
            "date_from_unix_date(until - 1) AS last_day",
            "bigint(until - at) AS gap_days",
        )
    )
