"""Short-term forecasts of each school's daily FTE."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, datediff, expr, greatest, lit

from slotbook.functions.dates import to_day
from slotbook.functions.numbers import from_hundredths
from slotbook.plans.daily import AS_OF
from slotbook.plans.weighted import sum_weights, fact_days
from slotbook.schemas import SCHOOL_KEY
from slotbook.sources.tables import Source, open_tables

LOOKBACK_WEEKS = 3


def school_fte_forecast(
    spark: SparkSession, source: Source, run_ts: datetime = AS_OF, days: int = 14
) -> DataFrame:
    """Return each school's forecast and booked FTE for ``days`` days starting on the run date.

    The forecast is the median of the same weekday in the three weeks before the run date.
    Bookings repeat weekly and drift slowly, and the median is robust to a missing or duplicated
    calendar day. Schools with no fact rows before the run date are excluded.
    """
    tables = open_tables(spark, source)
    run_date = run_ts.date()
    calendar = tables.calendar_days.where(
        to_day("cal_date") < run_date + timedelta(days)
    )
    facts = fact_days(tables.replace(calendar_days=calendar))
    # Clamp days before the lookback window to one offset: they only show that a school exists.
    min_offset = lit(-7 * LOOKBACK_WEEKS - 1)
    offset = greatest(datediff("service_date", lit(run_date)), min_offset)
    schools = (
        sum_weights(facts, *SCHOOL_KEY, offset.alias("offset"))
        .groupBy(*SCHOOL_KEY)
        .agg(
            expr("map_from_entries(collect_list((offset, hundredths))) AS totals"),
            F.min("offset").alias("earliest"),
        )
        .where("earliest < 0")
    )
    same_weekdays = ", ".join(
        f"coalesce(totals[ahead % 7 - {7 * week}], 0)"
        for week in range(1, LOOKBACK_WEEKS + 1)
    )
    median = f"sort_array(array({same_weekdays}))[{LOOKBACK_WEEKS // 2}]"
    return schools.withColumn(
        "ahead", expr(f"explode(sequence(0, {days - 1}))")
    ).select(
        *SCHOOL_KEY,
        date_add(lit(run_date), "ahead").alias("service_date"),
        from_hundredths(expr("coalesce(totals[ahead], 0)")).alias("actual_fte"),
        expr(f"greatest({median}, 0) / 100 AS forecast_fte"),
    )
