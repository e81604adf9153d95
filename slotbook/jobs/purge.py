"""Cascading deletion of departed children and their dependent rows from stored tables."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, coalesce, lit

from slotbook import schemas
from slotbook.concurrency import run_concurrently
from slotbook.functions.dates import to_day
from slotbook.operators.conversion import conform_to_schema
from slotbook.operators.frames import count_rows_by_key, union_all
from slotbook.operators.joins import broadcast_if_small, splittable_join
from slotbook.schemas import SCHEDULE_KEY
from slotbook.scratch import materialize, tidy_scratch
from slotbook.sinks.parquet import output_table
from slotbook.sinks.publishing import CommitLog
from slotbook.sources.tables import Tables

log = logging.getLogger(__name__)

PERSONAL_TABLES = (
    "child_school",
    "enrollment",
    "type_codes",
    "schedules",
    "schedule_detail",
    "fte_history",
)


class ErasurePendingError(RuntimeError):
    """The tables are purged, but ``folders`` from earlier runs may still contain deleted rows."""

    def __init__(self, folders: Sequence[str]):
        super().__init__(
            f"delete these folders to finish the purge: {', '.join(folders)}"
        )
        self.folders = folders


class Archive:
    """Stored copies of the ``PERSONAL_TABLES``, updated together in one atomic commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._publication = CommitLog(spark, path)

    def exists(self) -> bool:
        """Check whether the tables have been committed."""
        return self._publication.latest().number > 0

    def tables(self) -> Tables:
        """Return the latest committed version of the tables."""
        root = self._publication.folder
        folders = self._publication.latest().content
        return Tables(
            lambda name: self.spark.read.schema(schemas.TABLES[name]).parquet(
                root / folders[name]
            )
        )

    def store(self, tables: Tables) -> None:
        """Write the tables and commit them atomically."""
        base_version = self._publication.begin()
        root = self._publication.folder
        folders = {name: self._publication.fresh_folder() for name in PERSONAL_TABLES}

        def write_table(name: str) -> None:
            conform_to_schema(tables[name], schemas.TABLES[name]).write.parquet(
                root / folders[name]
            )

        run_concurrently(self.spark, write_table, folders)
        self._publication.publish(base_version, folders)

    def erase_replaced(self) -> list[str]:
        """Delete superseded folders written by this run and return those from earlier runs."""
        active_folders = set(self._publication.latest().content.values())
        self._publication.erase_own_folders(keep=active_folders)
        stale_folders = set(self._publication.data_folders()) - active_folders
        return sorted(self._publication.folder / name for name in stale_folders)


def purge_departed_children(archive: Archive, cutoff: date) -> DataFrame:
    """Delete children whose enrollments all ended before ``cutoff``, and their dependent rows.

    A placement is deleted once all its children are, and a schedule's slots once all its rows are.
    Pre-existing orphan rows are kept. Returns ``rows_before`` and ``rows_after`` per table and
    tenant. An interrupted run modifies no table, so it is safe to retry.

    The library only deletes files written in the current run. If superseded files from an earlier
    run remain, ``ErasurePendingError`` lists them; a rerun succeeds once they are deleted.
    """
    report = output_table(archive.spark, None, "purge-report")
    with tidy_scratch(archive.spark):
        before = archive.tables()
        purge_keys = _find_keys_to_purge(before, cutoff)
        if purge_keys:
            retained = {
                name: before[name].join(keys, keys.columns, "anti")
                for name, keys in purge_keys.items()
            }
            archive.store(Tables.from_frames(**retained))
        frames_to_count = {
            "rows_before": _union_with_table_name(before),
            "rows_after": _union_with_table_name(archive.tables()),
        }
        report.write_new(
            count_rows_by_key(["table_name", "source_db"], **frames_to_count)
        )
    log.info("the tables are purged; their row counts are in %s", report.path)
    if stale_folders := archive.erase_replaced():
        raise ErasurePendingError(stale_folders)
    return report.read()


def _find_keys_to_purge(tables: Tables, cutoff: date) -> Mapping[str, DataFrame]:
    """Return the keys to delete from each table, or an empty mapping if no child has departed."""
    has_ended = coalesce(to_day("end_date") < lit(cutoff), lit(False))
    placement_status = tables.enrollment.groupBy("child_school_id").agg(
        bool_and(has_ended).alias("gone")
    )
    enrolled = splittable_join(
        tables.child_school, placement_status, ["child_school_id"]
    )
    child_keys = _find_fully_deleted_keys(enrolled, ["person_id"])
    if child_keys.isEmpty():
        return {}
    placement_keys = _find_fully_deleted_keys(
        _flag_for_deletion(tables.child_school, child_keys), ["child_school_id"]
    )
    schedule_keys = _find_fully_deleted_keys(
        _flag_for_deletion(tables.schedules, placement_keys), SCHEDULE_KEY
    )
    return {
        "child_school": child_keys,
        "fte_history": child_keys,
        "enrollment": placement_keys,
        "type_codes": placement_keys.toDF("type_id"),
        "schedules": placement_keys,
        "schedule_detail": schedule_keys,
    }


def _flag_for_deletion(df: DataFrame, keys: DataFrame) -> DataFrame:
    flagged = df.join(keys.withColumn("gone", lit(True)), keys.columns, "left")
    return flagged.fillna({"gone": False})


def _find_fully_deleted_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the non-null keys whose rows are all flagged for deletion in the ``gone`` column."""
    groups = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(bool_and("gone").alias("gone"))
    )
    return broadcast_if_small(
        materialize(groups.where("gone").drop("gone"), "departed")
    )


def _union_with_table_name(tables: Tables) -> DataFrame:
    return union_all(
        tables[name].withColumn("table_name", lit(name)) for name in PERSONAL_TABLES
    )
