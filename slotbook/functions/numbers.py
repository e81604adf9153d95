"""Slot durations and FTE arithmetic.

FTE is summed as integer hundredths, which is as exact as decimal addition and much cheaper.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, isnan, lit, when

from slotbook.functions.names import as_column
from slotbook.schemas import FTE_SUM

MINUTES_PER_DAY = 1440


def slot_minutes(
    in_minute: Column | str = "in_minute", out_minute: Column | str = "out_minute"
) -> Column:
    """Return the slot duration in minutes. Overnight slots are negative (no midnight wrap)."""
    return as_column(out_minute).cast("long") - as_column(in_minute)


def minutes_to_hours(
    in_minute: Column | str = "in_minute", out_minute: Column | str = "out_minute"
) -> Column:
    """Return the unrounded slot duration in hours."""
    return slot_minutes(in_minute, out_minute) / 60


def within_one_day() -> Column:
    """Check whether a slot has a positive duration and falls within a single day."""
    return expr(
        f"0 <= in_minute AND in_minute < out_minute AND out_minute <= {MINUTES_PER_DAY}"
    )


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return when(~isnan(as_column(value)), as_column(value))


def to_hundredths(fte: Column | str) -> Column:
    """Convert a decimal with scale 2 to integer hundredths, treating null as 0."""
    return coalesce((as_column(fte) * 100).cast("long"), lit(0))


def from_hundredths(hundredths: Column | str) -> Column:
    """Convert integer hundredths to a decimal with scale 2."""
    return (as_column(hundredths).cast("decimal(18,0)") * expr("0.01BD")).cast(FTE_SUM)
