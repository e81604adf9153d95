"""CLI subcommand implementations."""

import inspect
import pkgutil
from argparse import Namespace
from collections.abc import Callable
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from slotbook import audits, models, plans, reports
from slotbook.jobs import exports, maintenance, merges, nightly, purge
from slotbook.jobs.task_flow import TaskFlow, run_timed_load
from slotbook.operators.frames import sql_chain
from slotbook.plans import stages
from slotbook.plans.weighted import fact_days
from slotbook.schemas import SCHEDULE_KEY
from slotbook.settings import Settings
from slotbook.sinks.exports import write_export
from slotbook.sinks.logged import KeyedTable
from slotbook.sinks.parquet import ParquetTable, ParquetTarget
from slotbook.sources.exports import infer_column_types, read_lines
from slotbook.sources.jdbc import KeyRanges
from slotbook.streaming.edits import ChangeWindows, ScheduleVersions, SchoolDayTotals
from slotbook.streaming.exports import stream_exports
from slotbook.streaming.feed import Feed
from slotbook.streaming.slots import stream_facts


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every plan, audit, report and model that takes ``(spark, source)``, keyed by name."""
    modules = [
        import_module(module_info.name)
        for package in (plans, audits, reports, models)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


class Commands:
    """Subcommand handlers. The first line of each method's docstring is its help text."""

    def __init__(self, spark: SparkSession, settings: Settings, args: Namespace):
        self.spark = spark
        self.settings = settings
        self.args = args
        self.tables = settings.tables(spark)
        self.run_ts = args.run_time or settings.run_time or datetime.now()

    def load(self) -> None:
        """Compute the facts and replace the run date's snapshot in the target."""
        load_args = (
            *self._load_arguments(),
            self.run_ts,
            self.settings.run_log(self.spark),
        )
        if self.args.check or self.args.preview:
            nightly.run_checked_load(*load_args, preview=self.args.preview).show()
        else:
            nightly.run_load(*load_args)

    def timed_load(self) -> None:
        """Run the load one step at a time, and log how long each takes."""
        run_timed_load(
            *self._load_arguments(), self.run_ts, self.settings.run_log(self.spark)
        )

    def tasks(self) -> None:
        """Run or resume the load as separate tasks."""
        flow = TaskFlow(*self._load_arguments(), self.args.folder, self.run_ts)
        if self.args.only:
            flow.run_task(self.args.only)
        else:
            flow.run()

    def catch_up(self) -> None:
        """Run the load for past run times, using the edits received as of each run."""
        nightly.run_nights(*self._load_arguments(), self.args.run_times)

    def dry_run(self) -> None:
        """Count the rows of every stage without touching the target."""
        nightly.dry_run(self.spark, self.tables, self.run_ts).show()

    def trial(self) -> None:
        """Load only the first N facts into a new trial table."""
        args = self.args
        nightly.capped_trial_load(
            self.spark, self.tables, args.rows, args.output, self.run_ts
        )

    def delete_snapshot(self) -> None:
        """Remove the run date's snapshot from the target."""
        self.settings.target(self.spark).delete_snapshots(self.run_ts.date())

    def retention(self) -> None:
        """Remove old snapshots, except the last of each month."""
        target = self.settings.target(self.spark)
        maintenance.apply_retention(target, self.run_ts.date(), self.args.keep_days)

    def backfill(self) -> None:
        """Recompute a range of service dates inside one snapshot."""
        target = self.settings.target(self.spark)
        args = self.args
        maintenance.backfill_service_range(
            self.tables, target, args.snapshot, args.first, args.last
        )

    def backup(self) -> None:
        """Copy the target to a table that does not exist yet."""
        ParquetTarget(self.spark, self.args.output).write_new(self.tables.fte_history)

    def purge(self) -> None:
        """Delete archived records of children who left before the cutoff date."""
        archive = purge.Archive(self.spark, self.args.archive)
        if not archive.exists():
            archive.store(self.tables)
        purge.purge_departed_children(archive, self.args.cutoff).show()

    def compact(self) -> None:
        """Compact a table into fewer files."""
        self._table(self.args.table).compact()

    def unused(self) -> None:
        """List a table's folders that contain no current rows."""
        print(*self._table(self.args.table).unused_folders(), sep="\n")

    def export(self) -> None:
        """Write the slot extract as semicolon-delimited files and print the output path."""
        print(write_export(stages.extract(self.tables, self.run_ts), self.args.output))

    def take_exports(self) -> None:
        """Append facts from external tenants' export files to the target."""
        target = self.settings.target(self.spark)
        quarantine_tables = (
            self._table(f"{self.args.quarantine}/{name}") for name in ("lines", "facts")
        )
        exports.append_export_facts(
            self.spark, self.args.folder, self.tables, target, *quarantine_tables
        )

    def band_exports(self) -> None:
        """Assign exactly one FTE value to every slot in a folder of export files."""
        folder = self.args.folder
        quarantine = self._table(self.args.quarantine)
        self._deliver(
            exports.assign_export_bands(
                self.spark, folder, self.settings.band_file, quarantine
            )
        )

    def export_types(self) -> None:
        """Infer the column types of each export file to detect schema drift."""
        self._deliver(infer_column_types(read_lines(self.spark, self.args.folder)))

    def merge_edits(self) -> None:
        """Upsert the schedule edits into a stored copy of the schedules."""
        schedules = KeyedTable(self.spark, self.args.table, SCHEDULE_KEY)
        if not schedules.exists():
            schedules.start(self.tables.schedules)
        quarantine = self._table(self.args.quarantine)
        merges.merge_schedule_changes(
            schedules, self.tables.schedule_changes, quarantine
        )

    def update_facts(self) -> None:
        """Incrementally update stored facts from the schedule edits and output the net change."""
        facts = merges.IncrementalFacts(self.spark, self.args.table, self.tables)
        facts.install(self.run_ts)
        self._deliver(facts.apply(self.tables.schedule_changes))

    def merge_current(self) -> None:
        """Merge a run into the current-state table, which has one row per child and day."""
        table = self._table(self.args.table)
        merges.merge_current_fte(table, fact_days(self.tables), self.run_ts.date())

    def stream(self) -> None:
        """Stream incoming slots, export files or schedule edits from a folder."""
        spark = self.spark
        args = self.args
        tables = self.tables
        feed = Feed(args.folder, args.checkpoint, args.files_per_batch, args.poll_every)
        if args.kind == "facts":
            query = stream_facts(
                spark, feed, tables, self._table(args.output), args.run_time
            )
        elif args.kind == "exports":
            sinks = (
                self._table(f"{args.output}/{name}")
                for name in ("slots", "quarantine", "ledger")
            )
            query = stream_exports(spark, feed, tables.fte_bands, *sinks)
        elif args.kind == "totals":
            query = SchoolDayTotals(spark, args.output, tables).follow(feed)
        elif args.kind == "versions":
            query = ScheduleVersions(spark, args.output).follow(feed)
        else:
            query = ChangeWindows(spark, args.output).follow(feed)
        query.awaitTermination()

    def query(self) -> None:
        """Run an audit, report or model."""
        query = available_queries()[self.args.name]
        kwargs = (
            {"run_ts": self.run_ts}
            if "run_ts" in inspect.signature(query).parameters
            else {}
        )
        self._deliver(query(self.spark, self.tables, **kwargs))

    def sql(self) -> None:
        """Run Spark SQL files in order, exposing each result as a table named after its file."""
        statements = {
            path.stem: path.read_text(encoding="utf-8") for path in self.args.files
        }
        input_tables = {name: self.tables[name] for name in self.args.table}
        self._deliver(sql_chain(self.spark, statements, input_tables))

    def fetch(self) -> None:
        """Read a table, or an aliased subquery, from one of the databases."""
        args = self.args
        ranges = KeyRanges(args.key, args.ranges) if args.key else None
        database = self.settings.database(self.spark, args.database)
        self._deliver(database.read_table(args.table, ranges))

    def _deliver(self, result: DataFrame) -> None:
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            result.show(truncate=False)

    def _load_arguments(self) -> tuple:
        return (
            self.spark,
            self.tables,
            self.settings.band_file,
            self.settings.target(self.spark),
        )

    def _table(self, path: str) -> ParquetTable:
        return ParquetTable(self.spark, path)
