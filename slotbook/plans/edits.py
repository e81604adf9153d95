"""Apply a change feed of schedule edits to the schedules table.

The latest edit for a key is determined by change timestamp, with ties broken by the highest change
id. Delivery order and duplicate deliveries do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from slotbook import schemas
from slotbook.schemas import SCHEDULE_KEY

_VALUES = [name for name in schemas.SCHEDULES.names if name not in SCHEDULE_KEY]


def filter_null_key_edits(changes: DataFrame) -> DataFrame:
    """Return the edits that cannot be applied because a schedule key column is null."""
    return changes.where("source_db IS NULL OR schedule_key_id IS NULL")


def get_latest_edits(changes: DataFrame) -> DataFrame:
    """Return the latest edit per schedule key as the struct ``edit``. Later edits sort higher."""
    edit = struct("changed_at", "change_id", expr("op = 'D' AS deletes"), *_VALUES)
    return (
        changes.dropna(subset=SCHEDULE_KEY)
        .groupBy(*SCHEDULE_KEY)
        .agg(F.max(edit).alias("edit"))
    )


def schedules_left_by(edits: DataFrame, edit_col: str = "edit") -> DataFrame:
    """Flatten the struct column ``edit_col`` into schedule rows, excluding deletes."""
    columns = (
        name if name in SCHEDULE_KEY else f"{edit_col}.{name}"
        for name in schemas.SCHEDULES.names
    )
    return edits.where(f"NOT {edit_col}.deletes").selectExpr(*columns)


def edited_schedules(schedules: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each key's latest edit as an upsert or delete, replacing all rows with that key."""
    latest_edits = get_latest_edits(changes)
    unchanged = schedules.join(latest_edits, list(SCHEDULE_KEY), "left_anti")
    return schedules_left_by(latest_edits).unionByName(unchanged)
