"""Pre-aggregated, weighted facts for queries that only need totals.

Rows that would fan out in joins are counted instead, and each schedule's slots are aggregated
into one weekly profile before any join. A schedule with a billion slots, or a placement with
a thousand duplicates in staging, then becomes a single row with a large weight.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from slotbook.concurrency import run_concurrently
from slotbook.functions.numbers import from_hundredths, minutes_to_hours, to_hundredths
from slotbook.operators.bands import band_join
from slotbook.operators.frames import count_rows_by_key
from slotbook.operators.grouping import (
    gathered,
    repartition_by_keys,
    transform_by_key,
    estimate_partition_count,
)
from slotbook.operators.joins import (
    narrowed,
    salted_join,
    sized_join,
    splittable_join,
    tenant_join,
)
from slotbook.operators.recurrence import (
    aggregate_by_weekday,
    expand_validity_days,
    format_per_weekday,
    weekday_value_sql,
    expand_validity_periods,
)
from slotbook.plans.stages import FTE_OVERFLOW_MESSAGE, round_bands
from slotbook.schemas import PLACEMENT_KEY, SCHEDULE_KEY, SCHOOL_KEY
from slotbook.scratch import materialize
from slotbook.sources.tables import Tables

# Estimated rows per schedule after the calendar join. Used only to size partitions.
SCHEDULE_FAN_OUT = 12


def get_placement_types(tables: Tables) -> DataFrame:
    """Return the type table with ``type_id`` renamed to its join key, ``child_school_id``."""
    return tables.type_codes.withColumnRenamed("type_id", "child_school_id")


def build_placement_weights(tables: Tables) -> DataFrame:
    """Return each placement's child and school, with its per-slot join fan-out as ``copies``.

    ``school_source_db`` is the tenant of the school row, which may differ from the placement's.
    """
    placement_counts = count_rows_by_key(
        PLACEMENT_KEY, types=get_placement_types(tables), enrollments=tables.enrollment
    )
    schools = tables.schools.withColumnRenamed("source_db", "school_source_db")
    schools = count_rows_by_key(["school_id", "school_source_db"], school_rows=schools)
    roster = tables.child_school.join(schools, "school_id")
    return roster.join(
        placement_counts.where("types > 0 AND enrollments > 0"), "child_school_id"
    ).select(
        *PLACEMENT_KEY,
        "person_id",
        "school_id",
        "school_source_db",
        expr("types * enrollments * school_rows AS copies"),
    )


def build_weekly_profiles(slots: DataFrame, bands: DataFrame) -> DataFrame:
    """Compute each schedule's fact count and total FTE for one occurrence of each weekday."""
    return transform_by_key(
        slots, SCHEDULE_KEY, lambda df: _aggregate_profiles(df, bands)
    )


def _aggregate_profiles(slots: DataFrame, bands: DataFrame) -> DataFrame:
    rounded_bands = round_bands(bands).withColumn("hundredths", to_hundredths("fte"))
    with_hours = slots.where("day_number BETWEEN 1 AND 7").withColumn(
        "hours_worked", minutes_to_hours()
    )
    return (
        band_join(with_hours, rounded_bands, payload=["hundredths", "fte_overflows"])
        .groupBy(*SCHEDULE_KEY)
        .agg(
            *aggregate_by_weekday("sum", "1", "rows"),
            *aggregate_by_weekday("sum", "hundredths", "hundredths"),
            expr("bit_or(if(fte_overflows, shiftleft(1, day_number), 0)) AS overflows"),
        )
    )


@dataclass(frozen=True)
class FactWeights:
    """The placement weights, weekly profiles and calendar needed to weight a schedule."""

    placements: DataFrame
    profiles: DataFrame
    calendar: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> "FactWeights":
        """Build the weights from the staging tables, calendar and bands."""
        profiles = build_weekly_profiles(tables.schedule_detail, tables.fte_bands)
        # Hint a sort-merge join: profiles compress so well that Spark would broadcast too many.
        return cls(
            build_placement_weights(tables),
            profiles.hint("merge"),
            tables.calendar_days,
        )

    def stored(self) -> "FactWeights":
        """Materialize the weights for reuse across batches of schedules."""
        spark = self.calendar.sparkSession
        dfs = [self.placements, self.profiles]
        placements, profiles = run_concurrently(
            spark, lambda df: materialize(df, "weights"), dfs
        )
        return FactWeights(placements, profiles, self.calendar)

    def narrowed_to(self, stored_schedules: DataFrame) -> "FactWeights":
        """Return weights for a schedule batch. If it is small, prune the rest before shuffling."""
        row_count = stored_schedules.count()
        placements = narrowed(
            self.placements, stored_schedules, PLACEMENT_KEY, row_count
        )
        profiles = narrowed(self.profiles, stored_schedules, SCHEDULE_KEY, row_count)
        return FactWeights(placements, profiles, self.calendar)

    def placed(self, schedules: DataFrame) -> DataFrame:
        """Join each schedule to its placement.

        An optional ``sign`` column multiplies the weight: -1 retracts a schedule.
        """
        valid_schedules = schedules.where("applies_from <= applies_to")
        joined = tenant_join(valid_schedules, self.placements, "child_school_id")
        if "sign" in schedules.columns:
            joined = joined.withColumn("copies", expr("copies * sign"))
        return joined

    def weeks(self, schedules: DataFrame) -> DataFrame:
        """Join each schedule to its placement and weekly profile."""
        return splittable_join(self.placed(schedules), self.profiles, SCHEDULE_KEY)


def repartition_by_school(df: DataFrame) -> DataFrame:
    """Co-locate each school's rows so that their expanded days are pre-aggregated before a shuffle.

    Rows are rebalanced on a hash column that is then dropped. No downstream step can rely on a
    school being in a single partition, so Spark is free to split skewed partitions.
    """
    hashed = df.withColumn("_school", xxhash64(*SCHOOL_KEY))
    return hashed.hint("rebalance", "_school").drop("_school")


def _checked_hundredths_sql(value_sql: str, overflow_sql: str) -> str:
    return f"if({overflow_sql}, raise_error('{FTE_OVERFLOW_MESSAGE}'), {value_sql}) AS hundredths"


def build_daily_weights(weekly_weights: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute ``fact_rows`` and ``hundredths`` for each schedule and calendar row with facts."""
    row_count_sql = weekday_value_sql("rows")
    hundredths_sql = weekday_value_sql("hundredths")
    booked_days = expand_validity_days(weekly_weights, calendar).where(
        f"{row_count_sql} > 0"
    )
    return booked_days.selectExpr(
        "*",
        f"copies * {row_count_sql} AS fact_rows",
        _checked_hundredths_sql(
            f"copies * {hundredths_sql}", "getbit(overflows, day_number) = 1"
        ),
    )


def build_period_weights(
    weekly_weights: DataFrame, calendar: DataFrame, days: int | None = None
) -> DataFrame:
    """Compute ``build_daily_weights`` totals per month, or per ``days`` days, without daily rows.

    Adds the columns ``period_start`` and ``days``, a bitmask of the period's days with facts.
    """

    def build_total_sql(prefix: str) -> str:
        terms = " + ".join(format_per_weekday(prefix + "_{d} * bit_count(days_{d})"))
        return f"copies * calendar_copies * ({terms})"

    booked_mask_sql = " | ".join(format_per_weekday("if(rows_{d} > 0, days_{d}, 0)"))
    overflow_sql = " OR ".join(
        format_per_weekday("getbit(overflows, {d}) = 1 AND days_{d} <> 0")
    )
    period_weights = expand_validity_periods(weekly_weights, calendar, days).selectExpr(
        "*",
        f"{booked_mask_sql} AS days",
        f"{build_total_sql('rows')} AS fact_rows",
        _checked_hundredths_sql(build_total_sql("hundredths"), overflow_sql),
    )
    return period_weights.where("days <> 0")


def build_weekly_weights(tables: Tables) -> DataFrame:
    """Apply ``FactWeights.weeks`` to all staged schedules."""
    return FactWeights.of(tables).weeks(tables.schedules)


def fact_days(tables: Tables) -> DataFrame:
    """Return all daily facts, pre-aggregated by ``build_daily_weights``."""
    return build_daily_weights(build_weekly_weights(tables), tables.calendar_days)


def fact_periods(tables: Tables, days: int | None = None) -> DataFrame:
    """Return all daily facts, pre-aggregated by ``build_period_weights``."""
    return build_period_weights(
        build_weekly_weights(tables), tables.calendar_days, days
    )


def count_occurrences_by_duration(tables: Tables) -> DataFrame:
    """Count ``fact_rows`` per tenant and ``hours_worked``, assuming exactly one matching band."""
    schedule_placements = tenant_join(
        tables.schedules, build_placement_weights(tables), "child_school_id"
    )
    count_exprs = format_per_weekday(
        "sum(copies * calendar_copies * bit_count(days_{d})) AS times_{d}"
    )
    periods = expand_validity_periods(schedule_placements, tables.calendar_days)
    occurrence_counts = periods.groupBy(*SCHEDULE_KEY).agg(*map(expr, count_exprs))
    slots = tables.schedule_detail.where("day_number BETWEEN 1 AND 7")
    return (
        salted_join(slots, occurrence_counts, SCHEDULE_KEY)
        .groupBy("source_db", minutes_to_hours().alias("hours_worked"))
        .agg(expr(f"sum({weekday_value_sql('times')}) AS fact_rows"))
        .where("fact_rows > 0")
    )


def sum_weights(days: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``fact_rows`` and ``hundredths`` by ``keys``."""
    sums = expr("sum(fact_rows) AS fact_rows"), expr("sum(hundredths) AS hundredths")
    return days.groupBy(*keys).agg(*sums)


def with_fte_sum(totals: DataFrame) -> DataFrame:
    """Convert ``hundredths`` to the decimal column ``fte_sum``, preserving column order."""
    converted = totals.withColumn("hundredths", from_hundredths("hundredths"))
    return converted.withColumnRenamed("hundredths", "fte_sum")


def school_day_totals(weekly_weights: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sum ``fact_rows`` and ``hundredths`` for each school and day with facts."""
    return sum_weights(
        build_daily_weights(repartition_by_school(weekly_weights), calendar),
        *SCHOOL_KEY,
        "service_date",
    )


def fact_school_days(tables: Tables) -> DataFrame:
    """Compute ``school_day_totals`` for all staged schedules, for use in per-school windows.

    If the schedules need multiple partitions, they are first materialized with their placements.
    That copy is used to size all downstream partitions and detect schools too large for one task.
    """
    weights = FactWeights.of(tables)
    calendar = tables.calendar_days
    if estimate_partition_count(tables.schedules, SCHEDULE_FAN_OUT) <= 1:
        return school_day_totals(weights.weeks(tables.schedules), calendar)
    required_cols = [*SCHEDULE_KEY, "school_id", "applies_from", "applies_to", "copies"]
    schedule_placements = materialize(
        weights.placed(tables.schedules).select(required_cols), "placed-schedules"
    )
    weekly_weights = sized_join(
        schedule_placements, weights.profiles, SCHEDULE_KEY, SCHEDULE_FAN_OUT
    )
    daily_weights = build_daily_weights(
        gathered(weekly_weights, SCHOOL_KEY, schedule_placements, SCHEDULE_FAN_OUT),
        calendar,
    )
    totals = sum_weights(daily_weights, *SCHOOL_KEY, "service_date")
    return repartition_by_keys(
        totals,
        SCHOOL_KEY,
        estimate_partition_count(schedule_placements, SCHEDULE_FAN_OUT),
    )


def facts_to_weights(facts: DataFrame) -> DataFrame:
    """Convert stored fact rows to the weighted form expected by ``sum_weights``."""
    return facts.withColumns({"fact_rows": lit(1), "hundredths": to_hundredths("fte")})
