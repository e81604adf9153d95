"""The nightly load, split into seven tasks that can be scheduled, resumed or timed individually."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from slotbook import schemas
from slotbook.functions.dates import run_timestamp_literal, to_day
from slotbook.jobs.run_log import RunLog
from slotbook.operators.conversion import conform_to_schema
from slotbook.plans import stages
from slotbook.scratch import materialize
from slotbook.sinks.parquet import ParquetTable
from slotbook.sinks.publishing import CommitLog
from slotbook.sinks.target import Target
from slotbook.sources.band_files import read_band_file
from slotbook.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

# Tasks in execution order, each mapped to its upstream dependencies.
TASKS = {
    "extract": (),
    "calendar": (),
    "expand": ("extract", "calendar"),
    "bands": (),
    "band_join": ("expand", "bands"),
    "shape": ("band_join",),
    "load": ("shape",),
}

# Facts compress so well that Spark cannot split even a file with millions of rows. Capping rows
# per file lets it distribute a step's output evenly across the next step's Spark tasks.
STEP_ROWS_PER_FILE = 500_000


class LoadTasks:
    """Implementations of the ``TASKS``. Each method takes upstream outputs and returns its own."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        band_file: str,
        target: Target,
        run_ts: datetime,
    ):
        self._spark = spark
        self._tables = open_tables(spark, source)
        self._band_file = band_file
        self._target = target
        self.run_ts = run_ts

    def extract(self) -> DataFrame:
        """Extract weekly slots from the staging tables, keeping the columns used downstream."""
        slots = stages.extract(self._tables, self.run_ts)
        return slots.drop("schedule_key_id", "schedule_id", "start_date", "end_date")

    def calendar(self) -> DataFrame:
        """Return the warehouse calendar."""
        return self._tables.calendar_days

    def expand(self, slots: DataFrame, calendar: DataFrame) -> DataFrame:
        """Expand each weekly slot into one row per date on which it recurs."""
        return stages.expand_slot_dates(slots, calendar)

    def bands(self) -> DataFrame:
        """Read and validate the band file."""
        return read_band_file(self._spark, self._band_file)

    def band_join(self, dated_slots: DataFrame, bands: DataFrame) -> DataFrame:
        """Join the dated slots to the bands, replacing hours with FTE."""
        return stages.with_rounded_fte(dated_slots, bands).drop("hours_worked")

    def shape(self, banded: DataFrame) -> DataFrame:
        """Select the fact columns and conform them to the target schema."""
        return conform_to_schema(stages.select_fact_columns(banded), schemas.FACTS)

    def load(self, facts: DataFrame) -> DataFrame:
        """Replace the run date's snapshot and return the loaded row count as a DataFrame."""
        self._target.create(schemas.FACTS)
        self._target.replace_snapshot(facts, self.run_ts.date())
        return facts.selectExpr("count(*) AS loaded_rows")


class TaskFlow(LoadTasks):
    """A resumable run of the load, checkpointed in ``folder``.

    The run timestamp is recorded on first use of a folder and then reused, so a run resumed after
    midnight still replaces the snapshot for its start date. A task is complete only once its
    output table is committed, so partial output is never treated as complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        band_file: str,
        target: Target,
        folder: str,
        now: datetime | None = None,
    ):
        self._outputs = {
            task: ParquetTable(spark, f"{folder}/{task}") for task in TASKS
        }
        commit_log = CommitLog(spark, f"{folder}/run")
        base_version = commit_log.begin()
        if base_version.number == 0:
            commit_log.publish(
                base_version, {"run_ts": (now or datetime.now()).isoformat()}
            )
        run_ts = datetime.fromisoformat(commit_log.latest().content["run_ts"])
        super().__init__(spark, source, band_file, target, run_ts)

    def finished(self) -> list[str]:
        """Return the names of the completed tasks."""
        return [task for task, output in self._outputs.items() if output.exists()]

    def run(self, until: str = "load") -> None:
        """Run the tasks in order, up to and including ``until``."""
        order = list(TASKS)
        for task in order[: order.index(until) + 1]:
            self.run_task(task)

    def run_task(self, task: str) -> None:
        """Run one task on its stored upstream outputs, skipping it if already complete."""
        if self._outputs[task].exists():
            log.info("task %s has already finished", task)
            return
        pending_upstream = [
            name for name in TASKS[task] if not self._outputs[name].exists()
        ]
        if pending_upstream:
            raise RuntimeError(
                f"task {task} cannot run before {' and '.join(pending_upstream)}"
            )
        inputs = [self._outputs[name].read() for name in TASKS[task]]
        self._outputs[task].write_new(getattr(self, task)(*inputs))
        log.info("task %s finished", task)


def _materialize_step(rows: DataFrame, task: str, run_ts: datetime) -> DataFrame:
    """Materialize a step's output for the next step to read in full.

    Each column costs about the same to write, so the constant audit columns are dropped and added
    back on read. Parquet statistics are disabled because these files are never filtered.
    """
    extract_ts = run_timestamp_literal(run_ts)
    audit_cols = {"extract_ts": extract_ts, "extract_date": to_day(extract_ts)}
    options = {
        "maxRecordsPerFile": STEP_ROWS_PER_FILE,
        "parquet.column.statistics.enabled": False,
        "parquet.size.statistics.enabled": False,
    }
    materialized = materialize(rows.drop(*audit_cols), task, options=options)
    return materialized.withColumns(audit_cols).select(rows.columns)


def run_timed_load(
    spark: SparkSession,
    source: Source,
    band_file: str,
    target: Target,
    run_ts: datetime | None = None,
    run_log: ParquetTable | None = None,
) -> str:
    """Run the same load as ``nightly.run_load``, materializing each step before the next begins.

    This is slower, but gives per-step timings and ensures that a ``StageError`` names the step
    that actually failed. Returns the run ID used for the entries in ``run_log``.
    """
    tasks = LoadTasks(spark, source, band_file, target, run_ts or datetime.now())
    *upstream_tasks, load_task = TASKS
    target.create(schemas.FACTS)
    run = RunLog(
        list(TASKS), tasks.run_ts, run_log, lambda: target.snapshot(tasks.run_ts.date())
    )
    with run:
        outputs: dict[str, DataFrame] = {}
        for task in upstream_tasks:
            with run.stage(task):
                rows = getattr(tasks, task)(*(outputs[name] for name in TASKS[task]))
                outputs[task] = _materialize_step(rows, task, tasks.run_ts)
                run.produced(task, outputs[task])
        with run.stage(load_task):
            tasks.load(outputs["shape"])
            run.produced(load_task, outputs["shape"])
    return run.run_id
