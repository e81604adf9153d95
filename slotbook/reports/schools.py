"""Daily and monthly FTE reports per school."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    datediff,
    desc,
    lag,
    lead,
    least,
    lit,
    row_number,
    try_divide,
)

from slotbook.functions.numbers import from_hundredths
from slotbook.operators.frames import union_all, with_column_no_pushdown
from slotbook.operators.grouping import transform_by_key
from slotbook.operators.ordering import ordered_window
from slotbook.operators.recurrence import unpack_days
from slotbook.plans.weighted import (
    SCHEDULE_FAN_OUT,
    sum_weights,
    build_daily_weights,
    build_period_weights,
    fact_periods,
    fact_school_days,
    build_weekly_weights,
)
from slotbook.schemas import SCHOOL_KEY
from slotbook.scratch import materialize
from slotbook.sources.tables import Source, Tables, open_tables

ANOMALY_MAD_MULTIPLIER = 3

_FTE_SCALE = 10_000


def _aggregate_child_months(monthly_weights: DataFrame) -> DataFrame:
    """Aggregate FTE and a bitmask of days with facts, per school, child and month."""
    return monthly_weights.groupBy(*SCHOOL_KEY, "person_id", "period_start").agg(
        F.sum("hundredths").alias("hundredths"), bit_or("days").alias("days")
    )


def school_daily_fte(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fact count, distinct child count and total FTE per school and day.

    Each child's days are deduplicated as monthly bitmasks to avoid shuffling one row per child
    and day. Each task holds the daily rows for a bounded number of schedules.
    """
    tables = open_tables(spark, source)
    weekly_weights = materialize(build_weekly_weights(tables), "schedule-weeks")
    calendar = tables.calendar_days
    return transform_by_key(
        weekly_weights,
        SCHOOL_KEY,
        lambda df: _aggregate_school_days(df, calendar),
        SCHEDULE_FAN_OUT,
    )


def _aggregate_school_days(weekly_weights: DataFrame, calendar: DataFrame) -> DataFrame:
    child_days = unpack_days(
        _aggregate_child_months(build_period_weights(weekly_weights, calendar)).drop(
            "hundredths"
        )
    )
    return (
        union_all(
            [
                build_daily_weights(weekly_weights, calendar).drop("person_id"),
                child_days,
            ]
        )
        .groupBy(*SCHOOL_KEY, "service_date")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            count("person_id").alias("children"),
            from_hundredths(F.sum("hundredths")).alias("fte_sum"),
        )
    )


def monthly_fte_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up monthly FTE by school, with subtotals by tenant and by month, and a grand total."""
    rollup_df = (
        _aggregate_child_months(fact_periods(open_tables(spark, source)))
        .selectExpr("*", "source_db AS child_tenant", "period_start AS service_month")
        .rollup("service_month", *SCHOOL_KEY)
        .agg(
            F.expr(
                "decode(grouping_id(), 0, 'school', 1, 'tenant', 3, 'month', 'total') AS level"
            ),
            F.expr("sum(hundredths) AS hundredths"),
            F.expr("count(DISTINCT child_tenant, person_id) AS children"),
            F.expr("bit_count(bit_or(days)) AS days"),
        )
    )
    # Each bitmask covers only one month, so the grand total sums the monthly day counts instead.
    stacked_df = rollup_df.selectExpr(
        *SCHOOL_KEY,
        """stack(2, level, service_month, hundredths, children, if(level = 'total', 0, days),
                    if(level = 'month', 'total', NULL), NULL, 0L, 0L, days)
           AS (rollup_level, service_month, hundredths, children, days)""",
    )
    return (
        stacked_df.where("rollup_level IS NOT NULL")
        .groupBy("rollup_level", "service_month", *SCHOOL_KEY)
        .agg(
            from_hundredths(F.sum("hundredths")).alias("fte_sum"),
            F.sum("children").alias("children"),
            F.sum("days").alias("service_days"),
        )
        .withColumn("avg_daily_fte", F.expr("double(fte_sum) / service_days"))
    )


def monthly_fte_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each school's month-over-month FTE change by cause.

    Changes are attributed to children who joined, left, or whose FTE increased or decreased.
    Rows with a null ``person_id`` are treated as one child. ``previous_fte`` plus gains minus
    losses equals ``current_fte``.
    """
    school_month_key = [*SCHOOL_KEY, "service_month"]
    month_pair_sql = """stack(2, period_start, NULL, hundredths,
                             add_months(period_start, 1), hundredths, NULL)
                    AS (service_month, earlier, later)"""
    child_months = (
        fact_periods(open_tables(spark, source))
        .selectExpr(*SCHOOL_KEY, "person_id", month_pair_sql)
        .groupBy(*school_month_key, "person_id")
        .agg(F.sum("earlier").alias("earlier"), F.sum("later").alias("later"))
    )
    metrics = {
        "previous_fte": "earlier",
        "joined_fte": "if(earlier IS NULL, later, 0)",
        "left_fte": "if(later IS NULL, earlier, 0)",
        "increase_fte": "greatest(later - earlier, 0)",
        "decrease_fte": "greatest(earlier - later, 0)",
        "current_fte": "later",
    }
    return child_months.groupBy(*school_month_key).agg(
        *(
            from_hundredths(F.expr(f"zeroifnull(sum({expr}))")).alias(name)
            for name, expr in metrics.items()
        )
    )


def top_schools_by_month(
    spark: SparkSession, source: Source, top_n: int = 3
) -> DataFrame:
    """Return the top schools by FTE per tenant and month, with their name and share of tenant FTE.

    Spark applies the rank limit within each partition before the shuffle, so no single task
    has to process all of a tenant's schools.
    """
    tables = open_tables(spark, source)
    monthly_fte = sum_weights(
        fact_periods(tables), *SCHOOL_KEY, F.expr("period_start AS service_month")
    )
    monthly_fte = materialize(monthly_fte, "school-months")
    tenant_month_key = ["source_db", "service_month"]
    rank_window = Window.partitionBy(*tenant_month_key).orderBy(
        desc("hundredths"), "school_id"
    )
    totals = monthly_fte.groupBy(*tenant_month_key).agg(
        F.sum("hundredths").alias("total")
    )
    names = tables.schools.groupBy(*SCHOOL_KEY).agg(
        F.min("school_name").alias("school_name")
    )
    return (
        monthly_fte.withColumn("school_rank", row_number().over(rank_window))
        .where(col("school_rank") <= top_n)
        .join(totals, tenant_month_key)
        .join(names, list(SCHOOL_KEY), "left")
        .select(
            *tenant_month_key,
            "school_rank",
            "school_id",
            "school_name",
            from_hundredths("hundredths").alias("fte_sum"),
            try_divide("hundredths", "total").alias("tenant_share"),
        )
    )


def _gap_fill_school_days(tables: Tables) -> DataFrame:
    """Return daily ``hundredths`` from each school's first to last fact, filling gaps with 0.

    One row per day keeps a school's window partition bounded regardless of its child count.
    """
    next_date = lead("service_date").over(ordered_window(SCHOOL_KEY, "service_date"))
    return (
        fact_school_days(tables)
        .withColumn(
            "idle_days", coalesce(datediff(next_date, "service_date") - 1, lit(0))
        )
        .withColumn("offset", F.expr("explode(sequence(0, idle_days))"))
        .selectExpr(
            *SCHOOL_KEY,
            "date_add(service_date, offset) AS service_date",
            "if(offset = 0, hundredths, 0) AS hundredths",
        )
    )


def school_fte_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each school's gap-filled daily FTE with its 28-day moving average and 52-week lag."""
    school_window = ordered_window(SCHOOL_KEY, "service_date")
    running_window = school_window.rowsBetween(Window.unboundedPreceding, 0)
    daily_fte = _gap_fill_school_days(open_tables(spark, source)).withColumns(
        {
            "running": F.sum("hundredths").over(running_window),
            "day_no": row_number().over(school_window),
        }
    )
    rolling_sum = col("running") - lag("running", 28, 0).over(school_window)
    return daily_fte.select(
        *SCHOOL_KEY,
        "service_date",
        from_hundredths("hundredths").alias("fte_sum"),
        (rolling_sum / (100 * least("day_no", lit(28)))).alias("avg_28_days"),
        from_hundredths(lag("hundredths", 364).over(school_window)).alias(
            "fte_year_before"
        ),
    )


def school_day_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Find days on which a school's FTE is an outlier for that weekday.

    ``usual_fte`` is the median for that weekday over the previous eight weeks, and ``spread`` is
    the median absolute deviation (MAD). A day is flagged if it deviates by more than
    ``3 * max(spread, 1)``. Medians are computed in ten-thousandths of an FTE to keep them exact
    integers.
    """

    def with_median(df: DataFrame, exprs: Iterable[str], output_col: str) -> DataFrame:
        with_array = with_column_no_pushdown(
            df, "r", F.expr(f"sort_array(array({', '.join(exprs)}))")
        )
        return with_array.selectExpr(
            "* EXCEPT (r)", f"(r[3] + r[4]) DIV 2 AS {output_col}"
        )

    def to_fte(col_name: str) -> Column:
        scaled = col(col_name).cast("decimal(18,0)") * F.expr("0.0001BD")
        return scaled.cast("decimal(20,4)").alias(col_name)

    school_window = ordered_window(SCHOOL_KEY, "service_date")
    weekly_lags = {
        f"week_{n}": lag("level", 7 * n).over(school_window) for n in range(1, 9)
    }
    max_deviation_sql = (
        f"greatest({', '.join(f'abs(level - {week})' for week in weekly_lags)})"
    )
    candidates = (
        _gap_fill_school_days(open_tables(spark, source))
        .withColumn("level", F.expr("hundredths * 100"))
        .withColumns(weekly_lags)
        .where("week_8 IS NOT NULL")
        .where(F.expr(max_deviation_sql) > ANOMALY_MAD_MULTIPLIER * _FTE_SCALE)
    )
    with_baseline = with_median(candidates, weekly_lags, "usual_fte")
    return (
        with_median(
            with_baseline,
            (f"abs({week} - usual_fte)" for week in weekly_lags),
            "spread",
        )
        .where(
            f"abs(level - usual_fte) > {ANOMALY_MAD_MULTIPLIER} * greatest(spread, {_FTE_SCALE})"
        )
        .select(
            *SCHOOL_KEY,
            "service_date",
            from_hundredths("hundredths").alias("fte_sum"),
            to_fte("usual_fte"),
            to_fte("spread"),
        )
    )
