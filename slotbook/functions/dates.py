"""Date, weekday and run timestamp helpers. Timestamps are NTZ and ignore the session time zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    date_from_unix_date,
    hour,
    lit,
    make_dt_interval,
    nullif,
    unix_date,
)

from slotbook.functions.names import as_column

# The warehouse calendar's day labels, from Monday (day 1) to Sunday (day 7).
FRENCH_WEEKDAYS = (
    "LUNDI",
    "MARDI",
    "MERCREDI",
    "JEUDI",
    "VENDREDI",
    "SAMEDI",
    "DIMANCHE",
)

WEEKDAYS = range(1, 8)

# The day index of 9999-12-31, the sentinel for an open-ended date range.
LAST_DAY_INDEX = 2_932_896


def to_day(value: Column | str) -> Column:
    """Cast a timestamp or string to a date, returning null for unparseable strings."""
    return as_column(value).try_cast("date")


def day_index(value: Column | str) -> Column:
    """Convert a date or timestamp to the number of days since 1970-01-01."""
    return unix_date(as_column(value).cast("date"))


def midnight(epoch_day: Column | str) -> Column:
    """Convert days since 1970-01-01 to a timestamp at the start of that day."""
    return date_from_unix_date(epoch_day).cast("timestamp_ntz")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    timestamp = as_column(timestamp)
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def weekday_number(
    label: Column | str, names: Sequence[str] = FRENCH_WEEKDAYS
) -> Column:
    """Return the 1-based position of ``label`` in ``names``, or null without an exact match."""
    return nullif(array_position(lit(list(names)), as_column(label)), lit(0)).cast(
        "int"
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal with the same wall-clock time in every session."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def run_timestamp_literal(run_ts: datetime | None = None) -> Column:
    """Return the run timestamp as a literal. Defaults to now, evaluated once at call time."""
    return timestamp_ntz_literal(run_ts or datetime.now())


def is_run_date(day: Column | str, run_ts: datetime | None = None) -> Column:
    """Check whether ``day`` equals the run date, which defaults to today."""
    return as_column(day) == lit((run_ts or datetime.now()).date())
