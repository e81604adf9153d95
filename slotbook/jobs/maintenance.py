"""Retention and backfill jobs for a target's snapshots."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql.functions import col

from slotbook import schemas
from slotbook.functions.dates import to_day
from slotbook.operators.conversion import checked_cast, conform_to_schema
from slotbook.operators.recurrence import expand_weekly
from slotbook.plans import stages
from slotbook.sinks.target import Target
from slotbook.sources.tables import Tables

log = logging.getLogger(__name__)


def expired_snapshots(
    dates: Sequence[date], run_date: date, retention_days: int
) -> list[date]:
    """Return the dates that are at least ``retention_days`` old, except each month's latest."""
    if retention_days < 0:
        raise ValueError("the number of days to keep cannot be negative")
    month_ends = {(day.year, day.month): day for day in sorted(dates)}.values()
    cutoff = run_date - timedelta(days=retention_days)
    return sorted(day for day in set(dates) - set(month_ends) if day <= cutoff)


def apply_retention(
    target: Target, run_date: date, retention_days: int = 7
) -> list[date]:
    """Atomically delete the ``expired_snapshots`` from the target and return their dates."""
    expired = expired_snapshots(target.snapshot_dates(), run_date, retention_days)
    target.delete_snapshots(*expired)
    log.info("removed snapshots: %s", ", ".join(map(str, expired)) or "none")
    return expired


def backfill_service_range(
    tables: Tables,
    target: Target,
    snapshot_date: date,
    start_date: date,
    end_date: date,
) -> None:
    """Recompute one snapshot's facts for service dates ``start_date`` through ``end_date``.

    The calendar is filtered first, so dates outside the range are never expanded.
    """
    if start_date > end_date:
        raise ValueError(f"the range {start_date} to {end_date} is reversed")
    calendar = tables.calendar_days.where(
        to_day("cal_date").between(start_date, end_date)
    )
    recomputed = stages.facts(
        tables.replace(calendar_days=calendar), datetime.combine(snapshot_date, time())
    )
    in_range = col("service_date").between(start_date, end_date)
    retained = target.snapshot(snapshot_date).where(~in_range.eqNullSafe(True))
    target.replace_snapshot(
        retained.unionByName(conform_to_schema(recomputed, schemas.FACTS)),
        snapshot_date,
    )


def insert_facts(
    tables: Tables, target: Target, run_ts: datetime | None = None
) -> None:
    """Append a run's facts without clearing its snapshot, e.g. for late-arriving tenant data."""
    banded = stages.with_rounded_fte(stages.extract(tables, run_ts), tables.fte_bands)
    column_exprs = {
        "service_date": to_day("cal_date"),
        "day_number": "day_number",
        "source_db": checked_cast("source_db", schemas.FACTS["source_db"].dataType),
        "person_id": "person_id",
        "school_id": "school_id",
        "fte": stages.checked_fte(),
        "extract_date": to_day("extract_ts"),
    }
    occurrences = expand_weekly(banded, tables.calendar_days)
    target.insert_select(occurrences, list(column_exprs), list(column_exprs.values()))
