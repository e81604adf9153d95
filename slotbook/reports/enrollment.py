"""Headcount and retention reports based on enrollments, independent of schedules."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    date_from_unix_date,
    expr,
    lead,
    least,
    lit,
    year,
)

from slotbook.functions.bits import bit_range_mask
from slotbook.functions.dates import to_day
from slotbook.operators.intervals import coverage_steps, disjoint_intervals
from slotbook.operators.ranges import date_range_join
from slotbook.plans.presence import enrolled_ranges
from slotbook.schemas import PLACEMENT_KEY
from slotbook.sources.tables import Source, open_tables

RETENTION_MONTHS = 12


def enrolled_headcount_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Count enrolled placements per tenant and calendar day.

    Uses a running sum of start and end events to avoid exploding placements into daily rows.
    """
    tables = open_tables(spark, source)
    bounds = "first_day", "stop_day"
    disjoint_ranges = disjoint_intervals(
        enrolled_ranges(tables.enrollment), PLACEMENT_KEY, *bounds
    )
    change_points = coverage_steps(disjoint_ranges, ["source_db"], *bounds)
    next_change_day = lead("at").over(Window.partitionBy("source_db").orderBy("at"))
    headcount_ranges = change_points.select(
        "source_db",
        date_from_unix_date("at").alias("first_day"),
        date_from_unix_date(next_change_day - 1).alias("last_day"),
        col("depth").alias("enrolled"),
    ).where("enrolled > 0")
    calendar = tables.calendar_days.select(
        to_day("cal_date").alias("cal_day")
    ).distinct()
    daily_counts = date_range_join(
        headcount_ranges, calendar, "first_day", "last_day", "cal_day"
    )
    return daily_counts.select("source_db", "cal_day", "enrolled")


def _month_number(date_col: str) -> Column:
    return year(date_col) * 12 + F.month(date_col) - 1


def enrollment_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each monthly cohort's placements enrolled 0 to 12 months later."""
    enrollments = (
        open_tables(spark, source)
        .enrollment.dropna(subset=[*PLACEMENT_KEY, "start_date"])
        .where("end_date IS NULL OR end_date >= start_date")
        .withColumn("first_month", _month_number("start_date"))
        .groupBy(*PLACEMENT_KEY, "first_month")
        .agg(
            F.max(
                coalesce(
                    _month_number("end_date"), col("first_month") + RETENTION_MONTHS
                )
            ).alias("last_month")
        )
        .withColumn(
            "cohort", F.min("first_month").over(Window.partitionBy(*PLACEMENT_KEY))
        )
    )
    start_offset = expr("first_month - cohort")
    end_offset = expr("last_month - cohort")
    placements = (
        enrollments.where(start_offset <= RETENTION_MONTHS)
        .groupBy(*PLACEMENT_KEY, "cohort")
        .agg(
            bit_or(
                bit_range_mask(start_offset, least(end_offset, lit(RETENTION_MONTHS)))
            ).alias("months")
        )
    )
    retained_sql = ", ".join(
        f"sum(getbit(months, {month}))" for month in range(RETENTION_MONTHS + 1)
    )
    return (
        placements.groupBy("source_db", "cohort")
        .agg(
            count("*").alias("cohort_size"), expr(f"array({retained_sql}) AS by_month")
        )
        .selectExpr("*", "posexplode(by_month) AS (months_after, retained)")
        .selectExpr(
            "source_db",
            "make_date(int(cohort DIV 12), cohort % 12 + 1, 1) AS cohort_month",
            "months_after",
            "cohort_size",
            "retained",
            "retained / cohort_size AS retention",
        )
    )
