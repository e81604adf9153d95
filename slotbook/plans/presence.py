"""Child presence and placement enrollment periods, with duplicates and overlaps counted once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, coalesce, expr, lit

from slotbook.functions.bits import bit_range_mask
from slotbook.functions.dates import LAST_DAY_INDEX, WEEKDAYS, day_index
from slotbook.functions.numbers import MINUTES_PER_DAY, within_one_day
from slotbook.operators.grouping import (
    repartition_by_keys,
    transform_by_key,
    estimate_partition_count,
)
from slotbook.operators.intervals import disjoint_intervals, trim_overlaps
from slotbook.operators.joins import sized_join, splittable_join, tenant_join
from slotbook.operators.ranges import DateBins
from slotbook.operators.recurrence import (
    MAX_PERIOD_DAYS,
    aggregate_by_weekday,
    weekday_value_sql,
    expand_validity_periods,
    split_shared_days,
)
from slotbook.plans.weighted import SCHEDULE_FAN_OUT, build_placement_weights
from slotbook.schemas import PLACEMENT_KEY, SCHEDULE_KEY, SCHOOL_KEY
from slotbook.scratch import materialize
from slotbook.sources.tables import Tables

CHILD_DAY = (*SCHOOL_KEY, "person_id", "service_date")
CHILD_PERIOD = ("person_id", "period_start", *SCHOOL_KEY)
WEEKDAY_MINUTES = tuple(f"minutes_{day}" for day in WEEKDAYS)


def enrolled_ranges(enrollment: DataFrame) -> DataFrame:
    """Convert each enrollment to a half-open range of day indexes, ``[first_day, stop_day)``.

    A null end date is open-ended. Drops reversed ranges and rows with a null placement or start.
    """
    last_day = coalesce(day_index("end_date"), lit(LAST_DAY_INDEX))
    return (
        enrollment.dropna(subset=[*PLACEMENT_KEY, "start_date"])
        .select(
            *PLACEMENT_KEY,
            day_index("start_date").alias("first_day"),
            (last_day + 1).alias("stop_day"),
        )
        .where("first_day < stop_day")
    )


def enrolled_periods(tables: Tables) -> DataFrame:
    """Return a bitmask of ``enrolled`` days per placement and ``MAX_PERIOD_DAYS``-day period."""
    ranges = enrolled_ranges(tables.enrollment).selectExpr(
        "*",
        "date_from_unix_date(first_day) AS begins",
        "date_from_unix_date(stop_day - 1) AS ends",
    )
    start_sql = f"bin * {MAX_PERIOD_DAYS}"
    day_mask = bit_range_mask(
        expr(f"greatest(first_day - {start_sql}, 0)"),
        expr(f"least(stop_day - {start_sql}, {MAX_PERIOD_DAYS}) - 1"),
    )
    return (
        DateBins.of(tables.calendar_days, "cal_date", MAX_PERIOD_DAYS)
        .explode(ranges, "begins", "ends", "bin")
        .groupBy(
            *PLACEMENT_KEY, expr(f"date_from_unix_date({start_sql}) AS period_start")
        )
        .agg(bit_or(day_mask).alias("enrolled"))
    )


def child_schedules(tables: Tables) -> DataFrame:
    """Return the schedules that join to a known child, with ``person_id`` and ``school_id``."""
    placements = build_placement_weights(tables).where("person_id IS NOT NULL")
    return tenant_join(tables.schedules, placements.drop("copies"), "child_school_id")


def _slot_periods(
    tables: Tables, weekly_slots: DataFrame, num_partitions: int
) -> DataFrame:
    """Join each weekly slot to every child and period of its schedule.

    If the schedules need multiple partitions, they are first materialized with their children. The
    join is then sized from its actual input, including any fan-out from the placements.
    """

    def expand_periods(df: DataFrame) -> DataFrame:
        return expand_validity_periods(df, tables.calendar_days, MAX_PERIOD_DAYS)

    required_cols = [
        *SCHEDULE_KEY,
        "person_id",
        "school_id",
        "applies_from",
        "applies_to",
    ]
    schedules = (
        child_schedules(tables)
        .where("applies_from <= applies_to")
        .select(required_cols)
    )
    if num_partitions <= 1:
        return splittable_join(
            expand_periods(schedules), weekly_slots.hint("merge"), SCHEDULE_KEY
        )
    materialized = materialize(schedules, "child-schedules")
    return sized_join(
        materialized, weekly_slots, SCHEDULE_KEY, SCHEDULE_FAN_OUT, expand_periods
    )


def child_presence(tables: Tables, slots: DataFrame) -> DataFrame:
    """Return the minutes booked by ``slots`` as disjoint intervals per child and ``days`` bitmask.

    Slots are merged per schedule and weekday first, which reduces any schedule to a few rows. The
    result stays partitioned by ``CHILD_PERIOD``, within which each day belongs to a single bitmask.
    """
    time_cols = ["in_minute", "out_minute"]
    weekday_key = [*SCHEDULE_KEY, "day_number"]
    weekly_slots = transform_by_key(
        slots, SCHEDULE_KEY, lambda df: disjoint_intervals(df, weekday_key, *time_cols)
    )
    num_partitions = estimate_partition_count(tables.schedules, SCHEDULE_FAN_OUT)
    deduplicated = (
        _slot_periods(tables, weekly_slots, num_partitions)
        .withColumn("days", expr(weekday_value_sql("days")))
        .where("days <> 0")
        .groupBy(*CHILD_PERIOD, *time_cols)
        .agg(bit_or("days").alias("days"))
    )
    partitioned = repartition_by_keys(deduplicated, CHILD_PERIOD, num_partitions)
    return trim_overlaps(
        split_shared_days(partitioned, CHILD_PERIOD),
        [*CHILD_PERIOD, "days"],
        *time_cols,
    )


def weekday_minutes(slots: DataFrame) -> DataFrame:
    """Count the minutes covered by at least one valid slot, per schedule and weekday."""
    weekday_slots = slots.dropna(subset=SCHEDULE_KEY).where(
        "day_number BETWEEN 1 AND 7"
    )
    # Convert to minute-of-week offsets so that one window per schedule covers all its weekdays.
    week_intervals = weekday_slots.where(within_one_day()).selectExpr(
        *SCHEDULE_KEY,
        f"day_number * {MINUTES_PER_DAY} + in_minute AS begins",
        f"day_number * {MINUTES_PER_DAY} + out_minute AS ends",
    )
    return (
        disjoint_intervals(week_intervals, SCHEDULE_KEY, "begins", "ends")
        .withColumn("day_number", expr(f"begins DIV {MINUTES_PER_DAY}"))
        .groupBy(*SCHEDULE_KEY)
        .agg(*aggregate_by_weekday("sum", "ends - begins", "minutes"))
        .selectExpr(
            *SCHEDULE_KEY, *(f"int({name}) AS {name}" for name in WEEKDAY_MINUTES)
        )
    )
