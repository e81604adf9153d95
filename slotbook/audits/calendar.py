"""Audits of the warehouse calendar, which the fact computation uses without validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    date_from_unix_date,
    dayofweek,
    explode,
    isnull,
    lit,
    weekday,
    when,
    zeroifnull,
)

from slotbook.functions.dates import (
    FRENCH_WEEKDAYS,
    day_index,
    midnight,
    weekday_number,
)
from slotbook.functions.numbers import from_hundredths
from slotbook.operators.ranges import date_range_join
from slotbook.plans.weighted import (
    sum_weights,
    build_period_weights,
    build_weekly_weights,
)
from slotbook.scratch import materialize
from slotbook.sources.tables import Source, open_tables


def calendar_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report each calendar issue by day, with the number of schedules active at midnight."""
    tables = open_tables(spark, source)
    invalid_days = materialize(
        _find_invalid_days(tables.calendar_days), "calendar-faults"
    )
    periods = tables.schedules.groupBy("applies_from", "applies_to").count()
    day_starts = invalid_days.select("day", midnight("day").alias("instant"))
    active_schedule_counts = (
        date_range_join(periods, day_starts, "applies_from", "applies_to", "instant")
        .groupBy("day")
        .agg(F.sum("count").alias("schedules"))
    )
    return invalid_days.join(active_schedule_counts, "day", "left").select(
        date_from_unix_date("day").alias("cal_day"),
        explode("issues").alias("issue"),
        "calendar_rows",
        zeroifnull("schedules").alias("schedules_in_force"),
    )


def _generate_day_range(calendar: DataFrame) -> DataFrame:
    """Generate every ``day`` index from the calendar's first date to its last, inclusive."""
    days = calendar.select(day_index("cal_date").alias("day"))
    start, stop = days.selectExpr(
        "coalesce(min(day), 0)", "coalesce(max(day) + 1, 0)"
    ).first()
    return calendar.sparkSession.range(start, stop).selectExpr("int(id) AS day")


def _find_invalid_days(calendar: DataFrame) -> DataFrame:
    indexed_calendar = calendar.withColumn("day", day_index("cal_date"))
    has_correct_label = weekday_number("day_name").eqNullSafe(weekday("cal_date") + 1)
    day_stats = indexed_calendar.groupBy("day").agg(
        count("*").alias("rows"),
        bool_or(col("cal_date") != midnight("day")).alias("timed"),
        bool_or(~has_correct_label).alias("mislabelled"),
    )
    issues = array(
        when(isnull("rows"), "missing"),
        when(col("rows") > 1, "repeated"),
        when(col("timed"), "time_of_day"),
        when(col("mislabelled"), "bad_label"),
    )
    return (
        _generate_day_range(calendar)
        .join(day_stats, "day", "left")
        .withColumns(
            {"calendar_rows": zeroifnull("rows"), "issues": array_compact(issues)}
        )
        .where("size(issues) > 0")
        .select("day", "calendar_rows", "issues")
    )


def repair_calendar(calendar: DataFrame) -> DataFrame:
    """Rebuild the calendar's date range with one correctly labelled row per day, at midnight."""
    days = _generate_day_range(calendar).select(midnight("day").alias("cal_date"))
    day_name = lit(list(FRENCH_WEEKDAYS))[weekday("cal_date")]
    return days.withColumns(
        {"day_of_week": dayofweek("cal_date"), "day_name": day_name}
    )


def calendar_repair_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the change in fact count and FTE per tenant and month from repairing the calendar.

    Unchanged months are omitted.
    """
    tables = open_tables(spark, source)
    weekly_weights = materialize(build_weekly_weights(tables), "schedule-weeks")
    repaired = build_period_weights(
        weekly_weights, repair_calendar(tables.calendar_days)
    )
    negated_baseline = build_period_weights(
        weekly_weights.withColumn("copies", -weekly_weights.copies),
        tables.calendar_days,
    )
    return (
        sum_weights(repaired.unionByName(negated_baseline), "source_db", "period_start")
        .where("fact_rows <> 0 OR hundredths <> 0")
        .select(
            "source_db",
            col("period_start").alias("service_month"),
            col("fact_rows").alias("row_change"),
            from_hundredths("hundredths").alias("fte_change"),
        )
    )
