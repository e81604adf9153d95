"""Child-level reports: attendance spells, double bookings and school transfers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    expr,
    lag,
)

from slotbook.functions.bits import highest_bit, lowest_bit
from slotbook.functions.dates import day_index
from slotbook.functions.numbers import from_hundredths
from slotbook.operators.joins import splittable_join
from slotbook.operators.ordering import ordered_window, with_lead
from slotbook.operators.recurrence import unpack_days
from slotbook.plans.weighted import fact_periods
from slotbook.schemas import PLACEMENT_KEY
from slotbook.scratch import materialize
from slotbook.sources.tables import Source, open_tables

CHILD = ("source_db", "person_id")

# Maximum gap in days between consecutive booked days in the same spell.
SPELL_GAP_DAYS = 14


def child_attendance_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each child's booked days into spells, splitting on gaps of more than 14 days.

    A 15-day bucket cannot contain such a gap, so facts are pre-aggregated into 15-day buckets.
    This also bounds each child's window partition, regardless of its fact count.
    """
    buckets = (
        fact_periods(open_tables(spark, source), days=SPELL_GAP_DAYS + 1)
        .where("person_id IS NOT NULL")
        .groupBy(*CHILD, "period_start")
        .agg(bit_or("days").alias("days"), F.sum("hundredths").alias("hundredths"))
        .withColumn("first_day", date_add("period_start", lowest_bit("days")))
        .withColumn("last_day", date_add("period_start", highest_bit("days")))
    )
    child_window = ordered_window(CHILD, "period_start")
    is_new_spell = (
        datediff("first_day", lag("last_day").over(child_window)) > SPELL_GAP_DAYS
    )
    running_gap_count = count_if("after_break").over(
        child_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        buckets.withColumn("after_break", is_new_spell)
        .withColumn("spell_no", (running_gap_count + 1).cast("int"))
        .groupBy(*CHILD, "spell_no")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum(bit_count("days")).alias("service_days"),
            from_hundredths(F.sum("hundredths")).alias("fte_sum"),
        )
    )


def double_booked_children(spark: SparkSession, source: Source) -> DataFrame:
    """Find children with facts at two or more schools on the same day, and count those days.

    Day bitmasks identify the months with an overlap, and only those are expanded to daily rows.
    """
    child_month_key = [*CHILD, "period_start"]
    bookings = fact_periods(open_tables(spark, source)).where("person_id IS NOT NULL")
    per_school = bookings.groupBy(*child_month_key, "school_id").agg(
        bit_or("days").alias("days")
    )
    per_school = materialize(per_school, "child-months")
    overlap_months = (
        per_school.groupBy(*child_month_key)
        .agg(expr("sum(bit_count(days)) > bit_count(bit_or(days)) AS clash"))
        .where("clash")
    )
    return (
        unpack_days(splittable_join(per_school, overlap_months, child_month_key))
        .groupBy(*CHILD, "service_date")
        .agg(count("*").alias("schools"))
        .where("schools > 1")
        .groupBy(*CHILD)
        .agg(
            count("*").alias("shared_days"),
            F.max("schools").alias("most_schools"),
            F.min("service_date").alias("first_day"),
            F.max("service_date").alias("last_day"),
        )
    )


def school_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Count transfers between schools, ordering each child's placements by start date."""
    tables = open_tables(spark, source)
    start_dates = (
        tables.enrollment.dropna(subset=[*PLACEMENT_KEY, "start_date"])
        .groupBy(*PLACEMENT_KEY)
        .agg(F.min("start_date").alias("begins"))
    )
    placements = start_dates.join(
        tables.child_school.dropna().distinct(), "child_school_id"
    )
    sort_cols = ["begins", "child_school_id", "school_id"]
    return (
        with_lead(
            placements,
            CHILD,
            sort_cols,
            day_index("begins"),
            "school_id",
            "to_school_id",
        )
        .where("school_id <> to_school_id")
        .groupBy("source_db", col("school_id").alias("from_school_id"), "to_school_id")
        .agg(count("*").alias("moves"), count_distinct("person_id").alias("children"))
    )
