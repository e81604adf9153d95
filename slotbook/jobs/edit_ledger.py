"""Ledger that tracks which schedule edits have been applied to a stored table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from slotbook.operators.frames import union_all
from slotbook.operators.joins import broadcast_if_small, narrowed
from slotbook.plans.edits import get_latest_edits, schedules_left_by
from slotbook.schemas import SCHEDULE_KEY
from slotbook.sinks.parquet import Marks, ParquetTable

STEPS_BEFORE_FOLDING = 30

_STEPS_APPLIED = "edit_steps"


@dataclass(frozen=True)
class PendingEdits:
    """The new ``edit`` and the ``replaced`` edit per schedule key (null for a key's first edit).

    The edits count as applied once the table is committed with ``marks``.
    """

    rows: DataFrame
    marks: Marks

    def signed_schedules(self, staged_schedules: DataFrame) -> DataFrame:
        """Return the schedule rows that the edits add (``sign`` 1) and remove (``sign`` -1)."""
        first_edit_keys = self.rows.where("replaced IS NULL").select(*SCHEDULE_KEY)
        key_count = first_edit_keys.count()
        originals = narrowed(
            staged_schedules, first_edit_keys, SCHEDULE_KEY, key_count
        ).join(
            broadcast_if_small(first_edit_keys, key_count),
            list(SCHEDULE_KEY),
            "left_semi",
        )
        removed = union_all([schedules_left_by(self.rows, "replaced"), originals])
        added = schedules_left_by(self.rows)
        return union_all(
            [added.withColumn("sign", lit(1)), removed.withColumn("sign", lit(-1))]
        )


def stage_pending_edits(table: ParquetTable, changes: DataFrame) -> PendingEdits:
    """Stage each key's latest edit in ``changes`` if it is newer than any applied to ``table``.

    The edits are written as the next step of the table's ledger. The table itself records the
    number of applied steps, so a step whose update never committed is overwritten.
    """
    if not table.exists():
        raise FileNotFoundError(f"there is no table at {table.path} to apply edits to")
    ledger = ParquetTable(table.spark, f"{table.path}/_edits", partition_by="step")
    step = table.mark(_STEPS_APPLIED, 0) + 1
    incoming = get_latest_edits(changes)
    if step == 1:
        pending = incoming.withColumn(
            "replaced", lit(None).cast(incoming.schema["edit"].dataType)
        )
    else:
        key_cols = list(SCHEDULE_KEY)
        applied = _load_applied_edits(ledger, step - 1).join(
            incoming, key_cols, "left_semi"
        )
        latest = applied.groupBy(*key_cols).agg(F.max("edit").alias("replaced"))
        pending = incoming.join(latest, key_cols, "left").where(
            "replaced IS NULL OR edit > replaced"
        )
    ledger.overwrite(pending.withColumn("step", lit(step)), [str(step)])
    return PendingEdits(ledger.read([str(step)]).drop("step"), {_STEPS_APPLIED: step})


def _load_applied_edits(ledger: ParquetTable, last_step: int) -> DataFrame:
    """Load edits through ``last_step``, compacting into that step if there are too many steps."""
    steps = [
        partition for partition in ledger.partitions() if int(partition) <= last_step
    ]
    if len(steps) > STEPS_BEFORE_FOLDING:
        latest = (
            ledger.read(steps).groupBy(*SCHEDULE_KEY).agg(F.max("edit").alias("edit"))
        )
        steps = [*steps, str(last_step)]
        ledger.overwrite(
            latest.selectExpr("*", "NULL AS replaced", f"{last_step} AS step"), steps
        )
    return ledger.read(steps)
