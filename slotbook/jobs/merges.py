"""Jobs that merge changes into a stored table instead of reloading it."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    lit,
    when,
)
from pyspark.sql.types import StructType

from slotbook import schemas
from slotbook.functions.numbers import from_hundredths, to_hundredths
from slotbook.jobs.edit_ledger import stage_pending_edits
from slotbook.operators.conversion import conform_to_schema
from slotbook.operators.frames import count_rows_by_key, union_all
from slotbook.operators.grouping import transform_by_key
from slotbook.plans import stages
from slotbook.plans.edits import filter_null_key_edits, schedules_left_by
from slotbook.plans.presence import CHILD_DAY
from slotbook.plans.weighted import sum_weights, facts_to_weights
from slotbook.schemas import CHILD_KEY, SCHEDULE_KEY
from slotbook.scratch import materialize, tidy_scratch
from slotbook.sinks.logged import KeyedTable
from slotbook.sinks.parquet import ParquetTable
from slotbook.sources.tables import Tables

CURRENT_FTE = schemas.build_schema(
    source_db=schemas.TEXT,
    school_id=schemas.ID,
    person_id=schemas.ID,
    service_date=schemas.DATE,
    fte_sum=schemas.FTE_SUM,
    last_action=schemas.TEXT,
    changed_on=schemas.DATE,
)

_KEYED_FACTS_SCHEMA = StructType([schemas.SCHEDULES["schedule_key_id"], *schemas.FACTS])
_RUN_DAY = "run_day"


def merge_schedule_changes(
    schedules: KeyedTable, changes: DataFrame, quarantine: ParquetTable
) -> None:
    """Upsert a change feed into the stored schedules, quarantining edits with a null key.

    An edit never overwrites a newer one, even if the newer edit arrived in an earlier batch.
    """
    quarantine.create(schemas.CHANGES)
    quarantine.append(
        filter_null_key_edits(changes)
        .distinct()
        .join(quarantine.read(), "change_id", "left_anti")
    )
    edits = stage_pending_edits(schedules.log, changes)
    schedules.replace(edits.rows, schedules_left_by(edits.rows), edits.marks)


class IncrementalFacts:
    """A daily fact table that is updated incrementally from schedule edits.

    Each fact is stored with its schedule key, so an edit replaces only that schedule's facts.
    """

    def __init__(self, spark: SparkSession, path: str, tables: Tables):
        self.table = KeyedTable(spark, path, SCHEDULE_KEY)
        self._tables = tables

    def install(self, run_ts: datetime) -> None:
        """Run the initial full load unless the table exists. Later updates reuse its run date."""
        if not self.table.exists():
            self.table.start(
                _build_keyed_facts(self._tables, run_ts), {_RUN_DAY: run_ts.toordinal()}
            )

    def read(self) -> DataFrame:
        """Return the current facts, equivalent to a full run over the edited schedules."""
        return self.table.read().drop("schedule_key_id")

    def apply(self, changes: DataFrame) -> DataFrame:
        """Recompute facts for the edited schedules and return each fact's net ``row_change``.

        Already applied or superseded edits are ignored.
        """
        edits = stage_pending_edits(self.table.log, changes)
        affected = stages.with_schedules(self._tables, schedules_left_by(edits.rows))
        run_ts = datetime.fromordinal(self.table.log.mark(_RUN_DAY, 1))
        new_facts = materialize(
            _build_keyed_facts(affected, run_ts), "recomputed-facts"
        )
        old_facts = self.table.rows_of(edits.rows)
        self.table.replace(edits.rows, new_facts, edits.marks)
        fact_cols = [name for name in schemas.FACTS.names if name != "extract_date"]
        net_changes = count_rows_by_key(
            fact_cols, added=new_facts, removed=old_facts
        ).selectExpr(*fact_cols, "added - removed AS row_change")
        return net_changes.where("row_change <> 0")


def _build_keyed_facts(tables: Tables, run_ts: datetime) -> DataFrame:
    return conform_to_schema(
        stages.facts(tables, run_ts, "schedule_key_id"), _KEYED_FACTS_SCHEMA
    )


def start_current_fte(table: ParquetTable, snapshot: DataFrame, day: date) -> None:
    """Initialize the current FTE table (one row per child and day) from the snapshot of ``day``."""
    table.write_new(
        sum_weights(facts_to_weights(snapshot), *CHILD_DAY).select(
            *CHILD_DAY,
            from_hundredths("hundredths").alias("fte_sum"),
            lit("initial").alias("last_action"),
            lit(day).alias("changed_on"),
        )
    )


def merge_current_fte(
    table: ParquetTable, weighted_facts: DataFrame, day: date
) -> None:
    """Merge a full run's weighted facts into the current FTE table.

    Keys missing from the run are soft-deleted, keeping their sum, and are reinserted if they
    reappear. Unchanged rows are left as they are, so the merge is idempotent.
    """
    table.create(CURRENT_FTE)
    actions = ["initial", "inserted", "updated", "deleted"]
    # Encode stored values as numbers so Spark can use a hash aggregate instead of a sort aggregate.
    existing = table.read().select(
        *CHILD_DAY,
        to_hundredths("fte_sum").alias("old"),
        array_position(lit(actions), col("last_action")).cast("int").alias("action_no"),
        "changed_on",
    )
    action = expr(
        """CASE WHEN new IS NULL THEN if(last_action = 'deleted', NULL, 'deleted')
                WHEN old IS NULL OR last_action = 'deleted' THEN 'inserted'
                WHEN old <> new THEN 'updated' END"""
    )

    def merge_rows(df: DataFrame) -> DataFrame:
        aggregated = df.groupBy(*CHILD_DAY).agg(
            F.sum("hundredths").alias("new"),
            F.max("old").alias("old"),
            element_at(lit(actions), F.max("action_no")).alias("last_action"),
            F.max("changed_on").alias("changed_on"),
        )
        return aggregated.select(
            *CHILD_DAY,
            from_hundredths(coalesce("new", "old")).alias("fte_sum"),
            coalesce(action, "last_action").alias("last_action"),
            when(action.isNull(), col("changed_on"))
            .otherwise(lit(day))
            .alias("changed_on"),
        )

    with tidy_scratch(table.spark):
        incoming = materialize(
            weighted_facts.select(*CHILD_DAY, "hundredths"), "run-days"
        )
        table.overwrite(
            transform_by_key(union_all([existing, incoming]), CHILD_KEY, merge_rows)
        )
