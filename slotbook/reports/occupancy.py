"""Reports on concurrent occupancy per school."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, bit_or, col, explode, expr, lit

from slotbook.functions.bits import bit_range_mask, has_bit
from slotbook.functions.numbers import MINUTES_PER_DAY, within_one_day
from slotbook.operators.grouping import (
    repartition_by_keys,
    transform_by_key,
    estimate_partition_count,
)
from slotbook.operators.joins import splittable_join
from slotbook.operators.ordering import ordered_window
from slotbook.operators.recurrence import (
    MAX_PERIOD_DAYS,
    aggregate_by_weekday,
    expand_validity_days,
    format_per_weekday,
    weekday_value_sql,
    expand_validity_periods,
)
from slotbook.plans.presence import CHILD_DAY, child_presence, child_schedules
from slotbook.plans.weighted import SCHEDULE_FAN_OUT
from slotbook.schemas import CHILD_KEY, SCHEDULE_KEY, SCHOOL_KEY
from slotbook.scratch import materialize
from slotbook.sources.tables import Source, open_tables

_HALF_HOURS = range(MINUTES_PER_DAY // 30)
_WEEKS = range((MAX_PERIOD_DAYS + 6) // 7)
_WEEKLY_BITMASK = sum(1 << 7 * week for week in _WEEKS)


def school_peak_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Return the peak booked occupancy per school and day, and the minute it is first reached.

    Bookings recur weekly, so one sweep-line pass covers a weekday across all weeks of a period,
    with one counter per week. Arrivals and departures are pre-aggregated into a net delta per
    minute, which bounds the pass regardless of school size. Only the result has daily rows.
    """
    tables = open_tables(spark, source)
    partition_cols = [*SCHOOL_KEY, "first_day"]
    deltas = (
        child_presence(tables, tables.schedule_detail.where(within_one_day()))
        .selectExpr("*", "explode(sequence(0, 6)) AS offset")
        .withColumn("days", expr(f"shiftright(days, offset) & {_WEEKLY_BITMASK}"))
        .where("days <> 0")
        .selectExpr("*", "stack(2, in_minute, 1, out_minute, -1) AS (at, step)")
        .groupBy(*SCHOOL_KEY, expr("date_add(period_start, offset) AS first_day"), "at")
        .agg(
            *(
                expr(f"sum(step * getbit(days, {7 * week})) AS net_{week}")
                for week in _WEEKS
            )
        )
    )
    running_window = ordered_window(partition_cols, "at").rowsBetween(
        Window.unboundedPreceding, 0
    )
    occupancy_cols = (
        F.sum(f"net_{week}").over(running_window).alias(f"present_{week}")
        for week in _WEEKS
    )
    # Pack occupancy and minute into one integer so max() breaks ties by the earliest minute.
    scale = MINUTES_PER_DAY + 1
    peaks = (
        expr(f"max(present_{week} * {scale} + {MINUTES_PER_DAY} - at)")
        for week in _WEEKS
    )
    return (
        repartition_by_keys(
            deltas,
            partition_cols,
            estimate_partition_count(tables.schedules, SCHEDULE_FAN_OUT),
        )
        .select(*partition_cols, "at", *occupancy_cols)
        .groupBy(*partition_cols)
        .agg(array(*peaks).alias("peaks"))
        .selectExpr(*partition_cols, "posexplode(peaks) AS (week, peak)")
        .selectExpr(
            *SCHOOL_KEY,
            "date_add(first_day, 7 * week) AS service_date",
            f"peak DIV {scale} AS peak_children",
            f"int({MINUTES_PER_DAY} - peak % {scale}) AS peak_minute",
        )
        .where("peak_children > 0")
    )


def occupancy_by_half_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Return occupancy per school, weekday and half hour, averaged over the school's open days.

    A child's occupied half hours on a day are stored as one bitmask, so overlapping and duplicate
    slots are merged without a row per half hour. Schedules are partitioned by child before being
    expanded, so the daily rows are aggregated without a shuffle.
    """
    tables = open_tables(spark, source)
    weekday_masks = transform_by_key(
        tables.schedule_detail, SCHEDULE_KEY, _half_hours_by_weekday
    )
    schedules = splittable_join(
        child_schedules(tables), weekday_masks.hint("merge"), SCHEDULE_KEY
    )
    required_cols = [
        *SCHOOL_KEY,
        "person_id",
        "applies_from",
        "applies_to",
        *format_per_weekday("touched_{d}"),
    ]
    schedules = materialize(schedules.select(required_cols), "schedule-half-hours")
    child_days = transform_by_key(
        schedules,
        CHILD_KEY,
        lambda df: _half_hours_by_day(df, tables.calendar_days),
        SCHEDULE_FAN_OUT,
    )
    school_weekday_key = [*SCHOOL_KEY, "day_number"]
    mask_counts = child_days.groupBy(*school_weekday_key, "touched").count()
    return (
        repartition_by_keys(
            mask_counts,
            school_weekday_key,
            estimate_partition_count(schedules, SCHEDULE_FAN_OUT),
        )
        .withColumn("half_hour", explode(lit(list(_HALF_HOURS))))
        .where(has_bit("touched", "half_hour"))
        .groupBy(*school_weekday_key, (col("half_hour") * 30).alias("start_minute"))
        .agg(F.sum("count").alias("child_days"))
        .join(_open_days(schedules, tables.calendar_days), school_weekday_key)
        .withColumn("avg_children", expr("child_days / open_days"))
    )


def _half_hours_by_weekday(slots: DataFrame) -> DataFrame:
    """Build a bitmask of the half hours overlapped by each schedule's slots on each weekday."""
    slot_mask = bit_range_mask(
        expr("int(in_minute DIV 30)"), expr("int((out_minute - 1) DIV 30)")
    )
    return (
        slots.where(within_one_day())
        .withColumn("touched", slot_mask)
        .groupBy(*SCHEDULE_KEY)
        .agg(*aggregate_by_weekday("bit_or", "touched", "touched"))
    )


def _half_hours_by_day(schedules: DataFrame, calendar: DataFrame) -> DataFrame:
    """Merge the schedules' half-hour bitmasks into one per child and day."""
    return (
        expand_validity_days(schedules, calendar)
        .withColumn("touched", expr(weekday_value_sql("touched")))
        .where("touched <> 0")
        .groupBy(*CHILD_DAY, "day_number")
        .agg(bit_or("touched").alias("touched"))
    )


def _open_days(schedules: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the days with at least one scheduled slot, per school and weekday."""
    booked_sql = ", ".join(
        format_per_weekday("bit_or(if(touched_{d} <> 0, days_{d}, 0))")
    )
    return (
        expand_validity_periods(schedules, calendar, MAX_PERIOD_DAYS)
        .groupBy(*SCHOOL_KEY, "period_start")
        .agg(expr(f"array({booked_sql}) AS booked"))
        .selectExpr(*SCHOOL_KEY, "posexplode(booked) AS (i, days)")
        .groupBy(*SCHOOL_KEY, expr("i + 1 AS day_number"))
        .agg(F.sum(bit_count("days")).alias("open_days"))
    )
