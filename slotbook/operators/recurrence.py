"""Weekly recurrence on the warehouse calendar.

Dates always come from calendar rows and weekdays from their labels, so missing, duplicate or
mislabelled calendar rows affect every result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit

from slotbook.functions.dates import FRENCH_WEEKDAYS, WEEKDAYS, weekday_number
from slotbook.functions.names import as_column
from slotbook.operators.frames import with_column_no_pushdown
from slotbook.operators.ordering import ordered_window
from slotbook.operators.ranges import DateBins, date_range_join

MAX_MONTH_DAYS = 31
MAX_PERIOD_DAYS = 62


def aggregate_by_weekday(agg_func: str, value_sql: str, prefix: str) -> list[Column]:
    """Aggregate ``value_sql`` by ``day_number`` into columns ``<prefix>_1`` to ``<prefix>_7``."""
    return [
        expr(f"{agg_func}(if(day_number = {d}, {value_sql}, 0)) AS {prefix}_{d}")
        for d in WEEKDAYS
    ]


def weekday_value_sql(prefix: str) -> str:
    """Return SQL that selects one of ``<prefix>_1`` to ``<prefix>_7`` by ``day_number``."""
    return f"CASE day_number {' '.join(f'WHEN {d} THEN {prefix}_{d}' for d in WEEKDAYS)} END"


def format_per_weekday(template: str) -> list[str]:
    """Format the SQL ``template`` once per weekday, substituting the day number for ``{d}``."""
    return [template.format(d=d) for d in WEEKDAYS]


def filter_matching_weekdays(
    df: DataFrame,
    number_col: str,
    label_col: str,
    weekday_names: Sequence[str] = FRENCH_WEEKDAYS,
) -> DataFrame:
    """Keep rows whose weekday label exactly matches the name for their day number."""
    return df.where(as_column(number_col) == weekday_number(label_col, weekday_names))


def _with_day_number(
    calendar: DataFrame, weekday_names: Sequence[str] = FRENCH_WEEKDAYS
) -> DataFrame:
    numbered = calendar.withColumn(
        "day_number", weekday_number("day_name", weekday_names)
    )
    return numbered.where("day_number IS NOT NULL")


def expand_weekly(
    slots: DataFrame,
    calendar: DataFrame,
    weekday_names: Sequence[str] = FRENCH_WEEKDAYS,
) -> DataFrame:
    """Join each weekly slot to the calendar rows that match its weekday and validity range."""
    calendar_days = _with_day_number(calendar, weekday_names)
    return date_range_join(
        slots, calendar_days, "applies_from", "applies_to", "cal_date", ["day_number"]
    )


def expand_validity_days(schedules: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join each schedule to the calendar rows in its validity range, regardless of weekday.

    Adds ``service_date`` and ``day_number``.
    """
    calendar_days = _with_day_number(calendar).selectExpr(
        "cal_date", "date(cal_date) AS service_date", "day_number"
    )
    return date_range_join(
        schedules, calendar_days, "applies_from", "applies_to", "cal_date"
    )


def expand_validity_periods(
    schedules: DataFrame, calendar: DataFrame, period_days: int | None = None
) -> DataFrame:
    """Return the ``expand_validity_days`` matches, grouped by month or by ``period_days`` days.

    Adds ``period_start`` and ``days_1`` to ``days_7``: one bitmask per weekday, holding the matched
    days as offsets from the period start. Calendar rows that are duplicated or have a time of day
    produce additional rows for the period, whose days each count ``calendar_copies`` times.
    """
    if period_days is not None and not 0 < period_days <= MAX_PERIOD_DAYS:
        raise ValueError(f"a period has 1 to {MAX_PERIOD_DAYS} days")
    period_length = period_days or MAX_MONTH_DAYS
    offset_template = (
        f"pmod(unix_date(date({{}})), {period_days})" if period_days else "day({}) - 1"
    )
    # _origin is the first day of the row's period, with the row's time of day preserved.
    calendar_offsets = (
        _with_day_number(calendar)
        .withColumn("offset", expr(offset_template.format("cal_date")))
        .selectExpr(
            "day_number", "offset", "cal_date - make_dt_interval(offset) AS _origin"
        )
    )
    periods = (
        calendar_offsets.groupBy("_origin", "offset", "day_number")
        .agg(expr("count(*) AS calendar_copies"))
        .groupBy("_origin", "calendar_copies")
        .agg(*aggregate_by_weekday("bit_or", "shiftleft(1L, offset)", "_all"))
        .selectExpr("*", "date(_origin) AS period_start")
    )
    valid_schedules = schedules.where("applies_from <= applies_to").selectExpr(
        "*",
        f"date_sub(date(applies_from), {offset_template.format('applies_from')}) AS _first_period",
    )
    bins = DateBins.of(calendar_offsets, "_origin", period_length)
    schedule_periods = bins.join(
        valid_schedules, periods, "_first_period", "applies_to", "_origin"
    )
    ceil_adjustment = "INTERVAL 1 DAY - INTERVAL 1 MICROSECOND"
    first_offset = (
        f"greatest((applies_from - _origin + {ceil_adjustment}) DIV INTERVAL 1 DAY, 0)"
    )
    last_offset = (
        f"least((applies_to - _origin) DIV INTERVAL 1 DAY, {period_length - 1})"
    )
    validity_mask = expr(
        f"shiftleft(-1L, int({first_offset})) & (shiftleft(2L, int({last_offset})) - 1)"
    )
    return (
        with_column_no_pushdown(schedule_periods, "_valid", validity_mask)
        .selectExpr("*", *format_per_weekday("_all_{d} & _valid AS days_{d}"))
        .drop("_first_period", "_origin", "_valid", *format_per_weekday("_all_{d}"))
    )


def split_shared_days(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split days shared by multiple rows of a group into single-day rows, leaving the rest packed.

    Any two ``days`` bitmasks in a group are then equal or disjoint, so the bitmask can replace its
    individual days as a grouping key. Each group is processed in a single task.
    """
    window = ordered_window(keys, "days")
    preceding_mask = bit_or("days").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_sql = (
        f"if(days & _shared = 0, array(-1), sequence(-1, {MAX_PERIOD_DAYS - 1}))"
    )
    split_mask_sql = (
        "days & if(_offset < 0, ~_shared, _shared & shiftleft(1L, _offset))"
    )
    return (
        periods.withColumn(
            "_shared", col("days").bitwiseAND(coalesce(preceding_mask, lit(0)))
        )
        .withColumn("_shared", bit_or("_shared").over(group_window))
        .selectExpr("*", f"explode({offsets_sql}) AS _offset")
        .selectExpr("* EXCEPT (days, _shared, _offset)", f"{split_mask_sql} AS days")
        .where("days <> 0")
    )


def unpack_days(periods: DataFrame, period_length: int = MAX_MONTH_DAYS) -> DataFrame:
    """Explode each period's ``days`` bitmask into one row per day, adding ``service_date``."""
    return (
        periods.selectExpr("*", f"explode(sequence(0, {period_length - 1})) AS _offset")
        .where("getbit(days, _offset) = 1")
        .selectExpr(
            "* EXCEPT (_offset)", "date_add(period_start, _offset) AS service_date"
        )
    )
