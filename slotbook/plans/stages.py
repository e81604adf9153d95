"""The stages of the FTE computation, as DataFrame transformations.

The matching rules are deliberately literal: duplicate rows fan out in joins, enrollment dates are
never used as filters, and each slot is banded independently. ``slotbook.audits`` measures the
impact on the results, and ``slotbook.plans.variants`` provides stricter alternatives.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, raise_error, when

from slotbook import schemas
from slotbook.functions.dates import run_timestamp_literal, to_day
from slotbook.functions.numbers import minutes_to_hours, nan_to_null
from slotbook.operators.bands import band_join
from slotbook.operators.conversion import is_lossy_cast
from slotbook.operators.joins import narrowed, salted_join, tenant_join
from slotbook.operators.recurrence import expand_weekly
from slotbook.sources.tables import Tables

FTE_OVERFLOW_MESSAGE = f"a value of fte does not fit {schemas.FTE.simpleString()}"


def build_roster(schools: DataFrame, child_school: DataFrame) -> DataFrame:
    """Join placements to schools on ``school_id`` only, since placements have no tenant column."""
    columns = dict.fromkeys([*schools.columns, *child_school.columns])
    return child_school.join(schools, "school_id").selectExpr(*columns)


def placed_schedules(tables: Tables) -> DataFrame:
    """Join each schedule to its child, school and enrollment.

    The type table adds no columns, but its join can still drop or duplicate rows. The roster join
    ignores tenants, so an id shared by two tenants produces rows for both. The four placement
    tables are joined first, so that the larger schedules table is shuffled only once for them.
    """
    enrollments = tenant_join(
        tables.enrollment, tables.type_codes, {"child_school_id": "type_id"}
    )
    roster = build_roster(tables.schools.select("school_id"), tables.child_school)
    placements = enrollments.join(roster, "child_school_id")
    return tenant_join(tables.schedules, placements, "child_school_id")


def extract_slots(
    slots: DataFrame, schedule_placements: DataFrame, run_ts: datetime | None
) -> DataFrame:
    """Join weekly slots to ``placed_schedules`` and return the twelve extract columns."""
    with_hours = slots.withColumn("hours_worked", minutes_to_hours()).drop(
        "in_minute", "out_minute"
    )
    return _finalize_extract(
        salted_join(with_hours, schedule_placements, schemas.SCHEDULE_KEY), run_ts
    )


def _finalize_extract(joined: DataFrame, run_ts: datetime | None) -> DataFrame:
    return joined.withColumn("extract_ts", run_timestamp_literal(run_ts)).selectExpr(
        *schemas.EXTRACT.names
    )


def extract(tables: Tables, run_ts: datetime | None = None) -> DataFrame:
    """Join the six staging tables into slots with hours, using join pushdown where supported."""
    if tables.joined_slots:
        return _finalize_extract(tables.joined_slots(), run_ts)
    return extract_slots(tables.schedule_detail, placed_schedules(tables), run_ts)


def with_schedules(tables: Tables, stored_schedules: DataFrame) -> Tables:
    """Replace the schedules. For a small batch, unrelated rows are pruned before any shuffle."""
    row_count = stored_schedules.count()
    with_type_id = stored_schedules.withColumnRenamed("child_school_id", "type_id")
    return tables.replace(
        schedules=stored_schedules,
        schedule_detail=narrowed(
            tables.schedule_detail, stored_schedules, schemas.SCHEDULE_KEY, row_count
        ),
        enrollment=narrowed(
            tables.enrollment, stored_schedules, ["child_school_id"], row_count
        ),
        child_school=narrowed(
            tables.child_school, stored_schedules, ["child_school_id"], row_count
        ),
        type_codes=narrowed(tables.type_codes, with_type_id, ["type_id"], row_count),
    )


def with_incoming(tables: Tables) -> Tables:
    """Simulate the next load's input by appending the new tenants' rows and replacing the bands."""
    incoming = tables.incoming_rows
    combined_tables = {
        name: tables[name].union(
            incoming.where(incoming.table_name == name).select(tables[name].columns)
        )
        for name in schemas.INCOMING_TABLES
    }
    return tables.replace(**combined_tables, fte_bands=tables.incoming_bands)


def filter_complete_bands(bands: DataFrame) -> DataFrame:
    """Drop bands whose bounds or FTE are null or NaN."""
    return bands.dropna(subset=["min_hours", "max_hours", "fte"])


def round_bands(bands: DataFrame) -> DataFrame:
    """Round each band's ``fte`` half up to the stored type and add the ``fte_overflows`` flag.

    Rounding is done once per band rather than once per fact. ``exact_fte`` is the unrounded value.
    """
    exact_fte = nan_to_null("fte")
    return bands.withColumns(
        {
            "exact_fte": exact_fte,
            "fte_overflows": is_lossy_cast(exact_fte, schemas.FTE),
            "fte": exact_fte.try_cast(schemas.FTE),
        }
    )


def with_rounded_fte(slots: DataFrame, bands: DataFrame) -> DataFrame:
    """Join each slot to every band matching its hours, adding ``fte`` and ``fte_overflows``."""
    return band_join(slots, round_bands(bands), payload=["fte", "fte_overflows"])


def checked_fte() -> Column:
    """Return a banded row's rounded ``fte`` as an expression that fails the job on overflow."""
    overflow_check = when(col("fte_overflows"), raise_error(FTE_OVERFLOW_MESSAGE))
    return overflow_check.otherwise(col("fte")).alias("fte")


def expand_slot_dates(slots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Expand each weekly slot into one row per matching calendar row, adding ``service_date``."""
    calendar_days = calendar.select(
        "cal_date", "day_name", to_day("cal_date").alias("service_date")
    )
    return expand_weekly(slots, calendar_days).drop(
        "cal_date", "day_name", "applies_from", "applies_to"
    )


def select_fact_columns(banded_slots: DataFrame, *leading: str) -> DataFrame:
    """Select any ``leading`` columns, then the seven fact columns, from dated, banded slots."""
    with_fact_cols = banded_slots.withColumns(
        {"fte": checked_fte(), "extract_date": to_day("extract_ts")}
    )
    return with_fact_cols.selectExpr(*leading, *schemas.FACTS.names)


def build_slot_facts(
    slots: DataFrame, calendar: DataFrame, bands: DataFrame, *leading: str
) -> DataFrame:
    """Build facts from extracted slots. Bands are joined first, before slots fan out by date."""
    return select_fact_columns(
        expand_slot_dates(with_rounded_fte(slots, bands), calendar), *leading
    )


def facts(tables: Tables, run_ts: datetime | None = None, *leading: str) -> DataFrame:
    """Build one fact per slot, calendar day and matching band from the staging tables."""
    return build_slot_facts(
        extract(tables, run_ts), tables.calendar_days, tables.fte_bands, *leading
    )
