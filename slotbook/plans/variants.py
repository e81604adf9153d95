"""Alternative schedule queries that correct double counting and omissions in the daily facts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    lag,
    lead,
    lit,
    struct,
)

from slotbook.functions.dates import LAST_DAY_INDEX, day_index, timestamp_ntz_literal
from slotbook.functions.numbers import minutes_to_hours, slot_minutes
from slotbook.operators.bands import band_lookup
from slotbook.operators.frames import union_all
from slotbook.operators.joins import salted_join, splittable_join
from slotbook.operators.ordering import ordered_window, with_lead
from slotbook.operators.ranges import keyed_range_join
from slotbook.operators.recurrence import (
    MAX_PERIOD_DAYS,
    weekday_value_sql,
    expand_validity_periods,
    unpack_days,
)
from slotbook.plans import stages
from slotbook.plans.daily import AS_OF
from slotbook.plans.presence import (
    CHILD_DAY,
    CHILD_PERIOD,
    child_presence,
    child_schedules,
    enrolled_periods,
)
from slotbook.schemas import PLACEMENT_KEY, SCHEDULE_KEY, SCHOOL_KEY
from slotbook.scratch import materialize
from slotbook.sources.tables import Source, open_tables


def _with_lowest_band(df: DataFrame, hours: Column, bands: DataFrame) -> DataFrame:
    payload = ["exact_fte", "fte", "fte_overflows"]
    with_hours = df.withColumn("hours_worked", hours)
    return band_lookup(with_hours, stages.round_bands(bands), payload=payload)


def daily_fte_strict(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated daily facts, restricted to same-tenant schools and enrolled days.

    A slot that matches multiple bands uses the lowest. Days stay packed in bitmasks during
    enrollment filtering and deduplication, and are exploded into rows only after the last shuffle.
    """
    tables = open_tables(spark, source)
    same_tenant_schedules = child_schedules(tables).where(
        "school_source_db = source_db"
    )
    periods = expand_validity_periods(
        same_tenant_schedules, tables.calendar_days, MAX_PERIOD_DAYS
    )
    with_enrollment = splittable_join(
        periods, enrolled_periods(tables), [*PLACEMENT_KEY, "period_start"]
    )
    time_cols = ["in_minute", "out_minute"]
    deduplicated = (
        salted_join(tables.schedule_detail, with_enrollment, SCHEDULE_KEY)
        .withColumn("days", expr(f"{weekday_value_sql('days')} & enrolled"))
        .where("days <> 0")
        .groupBy(*SCHOOL_KEY, "person_id", "period_start", *time_cols)
        .agg(bit_or("days").alias("days"))
    )
    banded = _with_lowest_band(deduplicated, minutes_to_hours(), tables.fte_bands)
    daily_rows = unpack_days(banded.where("fte_overflows IS NOT NULL"), MAX_PERIOD_DAYS)
    return daily_rows.select(*CHILD_DAY, *time_cols, stages.checked_fte())


def child_day_fte(spark: SparkSession, source: Source) -> DataFrame:
    """Compute FTE from each child's total daily hours, after merging split and overlapping slots.

    ``blocks`` counts the day's contiguous intervals. ``fte`` is null if no band matches the total
    hours, and comes from the lowest band if several match.
    """
    tables = open_tables(spark, source)
    intervals = child_presence(
        tables, tables.schedule_detail.where("in_minute < out_minute")
    )
    day_totals = intervals.groupBy(*CHILD_PERIOD, "days").agg(
        F.sum(slot_minutes()).alias("booked_minutes"),
        count_if("opens_block").alias("blocks"),
    )
    bands = stages.filter_complete_bands(tables.fte_bands)
    banded = _with_lowest_band(day_totals, col("booked_minutes") / 60, bands)
    daily_rows = unpack_days(banded, MAX_PERIOD_DAYS)
    return daily_rows.select(
        *CHILD_DAY, "booked_minutes", "blocks", stages.checked_fte()
    )


def open_ended_fte(
    spark: SparkSession, source: Source, run_ts: datetime = AS_OF
) -> DataFrame:
    """Return facts for open-ended schedules, which the daily facts exclude.

    Such a schedule runs until its placement's next schedule starts, or to the end of the calendar.
    """
    tables = open_tables(spark, source)
    start_key = [*PLACEMENT_KEY, "applies_from"]
    valid_schedules = tables.schedules.dropna(subset=start_key)
    open_ended = valid_schedules.where("applies_to IS NULL")
    placements = open_ended.select(*PLACEMENT_KEY).distinct()
    starts = (
        splittable_join(valid_schedules, placements, PLACEMENT_KEY)
        .select(*start_key)
        .distinct()
    )
    next_starts = with_lead(
        starts,
        PLACEMENT_KEY,
        order_by=["applies_from"],
        period=day_index("applies_from"),
        value="applies_from",
        name="next_start",
    )
    end_ts = coalesce(
        expr("next_start - INTERVAL 1 MICROSECOND"), timestamp_ntz_literal(datetime.max)
    )
    closed_schedules = open_ended.join(next_starts, start_key).withColumn(
        "applies_to", end_ts
    )
    pruned_tables = stages.with_schedules(
        tables, materialize(closed_schedules, "closed-schedules")
    )
    return stages.facts(pruned_tables, run_ts, "schedule_key_id")


def effective_schedule_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Build a timeline per placement in which the most recently started schedule takes precedence.

    Ties are broken by the highest key, and an older schedule resumes when a newer one ends.
    ``last_day`` is null for an open-ended period. The effective schedule can change only on a start
    date or the day after an end date, so only those boundaries are evaluated; a placement's window
    partition never contains more than one row per day.
    """
    schedules = open_tables(spark, source).schedules
    max_date = date_from_unix_date(lit(LAST_DAY_INDEX))
    ranges = (
        schedules.dropna(subset=[*PLACEMENT_KEY, "schedule_key_id", "applies_from"])
        .select(
            *PLACEMENT_KEY,
            col("applies_from").cast("date").alias("from_day"),
            coalesce(col("applies_to").cast("date"), max_date).alias("to_day"),
            struct("applies_from", "schedule_key_id").alias("claim"),
        )
        .where("from_day <= to_day")
    )
    boundary_days = explode(array("from_day", date_add("to_day", 1))).alias("first_day")
    boundaries = ranges.select(*PLACEMENT_KEY, boundary_days).where(
        col("first_day") <= max_date
    )
    boundaries = materialize(boundaries.distinct(), "turns")
    candidates = keyed_range_join(
        ranges, boundaries, "from_day", "to_day", "first_day", PLACEMENT_KEY
    )
    placement_window = ordered_window(PLACEMENT_KEY, "first_day")
    return (
        union_all([candidates, boundaries])
        .groupBy(*PLACEMENT_KEY, "first_day")
        .agg(F.max("claim")["schedule_key_id"].alias("schedule_key_id"))
        .withColumn("before", lag("schedule_key_id").over(placement_window))
        .where("schedule_key_id IS DISTINCT FROM before")
        .withColumn("last_day", date_sub(lead("first_day").over(placement_window), 1))
        .where("schedule_key_id IS NOT NULL")
        .select(*PLACEMENT_KEY, "first_day", "last_day", "schedule_key_id")
    )
