"""Tables maintained from the schedule edit feed, which may deliver late or duplicate edits."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from slotbook import schemas
from slotbook.functions.dates import truncate_to_hour
from slotbook.functions.numbers import to_hundredths
from slotbook.jobs.edit_ledger import stage_pending_edits
from slotbook.operators.frames import empty_frame
from slotbook.operators.ordering import with_lead
from slotbook.plans.weighted import (
    FactWeights,
    sum_weights,
    school_day_totals,
    with_fte_sum,
)
from slotbook.schemas import SCHEDULE_KEY, SCHOOL_KEY
from slotbook.scratch import materialize
from slotbook.sinks.logged import ChangeLogTable
from slotbook.sinks.parquet import ParquetTable
from slotbook.sources.tables import Tables
from slotbook.streaming.feed import Batch, Feed

_SCHOOL_DAY = (*SCHOOL_KEY, "service_date")


class EditConsumer(ABC):
    """Base class for a table that ``update`` maintains incrementally from batches of edits.

    Updates are idempotent and independent of the order in which edits arrive.
    """

    table: ParquetTable | ChangeLogTable

    @abstractmethod
    def update(self, changes: DataFrame) -> None:
        """Apply one batch of edits to the table."""

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read()

    def follow(self, feed: Feed) -> StreamingQuery:
        """Start a streaming query that applies each micro-batch of ``feed`` to the table."""

        def process_batch(batch: Batch) -> None:
            self.update(batch.rows)

        return feed.start(feed.rows(self.table.spark, schemas.CHANGES), process_batch)


class ScheduleVersions(EditConsumer):
    """SCD Type 2 history of edited schedules. Each version is valid until the key's next edit.

    Deletes are stored as tombstones, since they may close a late-arriving version. A batch writes
    only its own edits, regardless of how much history their schedules have.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = ChangeLogTable(spark, path, SCHEDULE_KEY, _with_valid_to)
        if not self.table.exists():
            self.table.start(_with_valid_to(empty_frame(spark, schemas.CHANGES)))

    def update(self, changes: DataFrame) -> None:
        self.table.record(
            changes.dropna(subset=SCHEDULE_KEY).withColumn("valid_to", lit(None))
        )

    def read(self) -> DataFrame:
        versions = self.table.read().where("op <> 'D'")
        return versions.selectExpr(
            "change_id",
            *schemas.SCHEDULES.names,
            "changed_at AS valid_from",
            "valid_to",
        )


def _with_valid_to(edits: DataFrame) -> DataFrame:
    deduplicated = edits.select(schemas.CHANGES.names).distinct()
    order_by = ["changed_at", "change_id"]
    hour_bucket = truncate_to_hour("changed_at")
    return with_lead(
        deduplicated, SCHEDULE_KEY, order_by, hour_bucket, "changed_at", "valid_to"
    )


class ChangeWindows(EditConsumer):
    """Counts of changes, deletes, late arrivals and distinct schedules per tenant and event hour.

    Processed edits are partitioned by event date, so a batch recomputes only the dates it affects.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = ParquetTable(spark, path, "CAST(window_start AS DATE)")
        self.table.create(
            hourly_change_counts(empty_frame(spark, schemas.CHANGES)).schema
        )
        self._seen = ParquetTable(spark, f"{path}/_seen", "CAST(changed_at AS DATE)")
        self._seen.create(schemas.CHANGES)

    def update(self, changes: DataFrame) -> None:
        dates = self._seen.partitions_of(changes)
        if dates:
            new_changes = changes.distinct().join(
                self._seen.read(dates), "change_id", "left_anti"
            )
            self._seen.append(self._seen.gathered(new_changes))
            counts = hourly_change_counts(self._seen.read(dates))
            self.table.overwrite(counts, dates)


def hourly_change_counts(changes: DataFrame) -> DataFrame:
    """Count deduplicated edits per tenant and clock hour. Edits delayed over an hour are late."""
    return changes.groupBy(
        "source_db", truncate_to_hour("changed_at").alias("window_start")
    ).agg(
        expr("count(*) AS changes"),
        expr("count_if(op = 'D') AS deletes"),
        expr("count_if(received_at > changed_at + INTERVAL 1 HOUR) AS late_changes"),
        expr("count(DISTINCT schedule_key_id) AS schedules_touched"),
    )


class SchoolDayTotals(EditConsumer):
    """Daily fact counts and FTE per school, initialized from the staged schedules in ``tables``.

    An edit adds its schedule's new contribution and retracts the previous one, so a batch
    expands only the affected schedules and writes only the resulting deltas.
    """

    def __init__(self, spark: SparkSession, path: str, tables: Tables):
        self.table = school_totals_table(spark, path)
        self._staged = tables.schedules
        self._weights = FactWeights.of(tables).stored()
        if not self.table.exists():
            self.table.start(_compute_totals(self._weights, self._staged))

    def update(self, changes: DataFrame) -> None:
        edits = stage_pending_edits(self.table.log, changes)
        deltas = materialize(edits.signed_schedules(self._staged), "signed-schedules")
        self.table.record(
            _compute_totals(self._weights.narrowed_to(deltas), deltas), edits.marks
        )


def school_totals_table(spark: SparkSession, path: str) -> ChangeLogTable:
    """Open the table maintained by ``SchoolDayTotals``, for callers that only need to read it."""
    return ChangeLogTable(
        spark, path, _SCHOOL_DAY, _merge_deltas, resolves_unchanged=True
    )


def _compute_totals(weights: FactWeights, schedules: DataFrame) -> DataFrame:
    totals = school_day_totals(weights.weeks(schedules), weights.calendar)
    return with_fte_sum(totals.where("fact_rows <> 0 OR hundredths <> 0"))


def _merge_deltas(shifts: DataFrame) -> DataFrame:
    totals = sum_weights(
        shifts.withColumn("hundredths", to_hundredths("fte_sum")), *_SCHOOL_DAY
    )
    return with_fte_sum(totals.where("fact_rows > 0"))
