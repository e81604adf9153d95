"""File-based jobs that export the staging extract and ingest files from external tenants."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from slotbook import schemas
from slotbook.functions.dates import to_day
from slotbook.operators.bands import band_join, band_lookup
from slotbook.operators.conversion import conform_to_schema, is_lossy_cast
from slotbook.plans import stages
from slotbook.plans.daily import AS_OF
from slotbook.scratch import scratch_path
from slotbook.sinks.exports import export_folder, read_export, write_export
from slotbook.sinks.parquet import ParquetTable
from slotbook.sinks.target import Target
from slotbook.sources.band_files import read_band_file
from slotbook.sources.exports import ParsedExports, parse_exports, read_lines
from slotbook.sources.tables import Source, Tables, open_tables

_SLOT_COLUMNS = (
    "file_name",
    "schedule_key_id",
    "person_id",
    "school_id",
    "source_db",
    "day_number",
    "hours_worked",
)


def extract_csv_export(
    spark: SparkSession,
    source: Source,
    path: str | None = None,
    run_ts: datetime = AS_OF,
) -> DataFrame:
    """Write the staging extract to ``path`` as semicolon-delimited CSV and read it back."""
    path = path or scratch_path(spark, "export")
    write_export(stages.extract(open_tables(spark, source), run_ts), path)
    return read_export(spark, path)


def scan_exports(
    spark: SparkSession, folder: str, quarantine: ParquetTable
) -> DataFrame:
    """Parse a folder of export files into typed rows.

    Rejected lines are written to ``quarantine``, replacing earlier entries for the same file name.
    """
    return _parse_folder(spark, folder, quarantine).accepted


def _parse_folder(
    spark: SparkSession, folder: str, quarantine: ParquetTable
) -> ParsedExports:
    parsed = parse_exports(read_lines(spark, export_folder(spark, folder)))
    _quarantine_rows(quarantine, parsed.files, parsed.rejected)
    return parsed


def _quarantine_rows(
    quarantine: ParquetTable, files: DataFrame, rows: DataFrame
) -> None:
    """Replace the entries for ``files`` with ``rows``. Rewrites only if such entries exist."""
    if (
        quarantine.exists()
        and not quarantine.read().join(files, "file_name", "semi").isEmpty()
    ):
        quarantine.overwrite(
            quarantine.read().join(files, "file_name", "anti").unionByName(rows)
        )
    else:
        quarantine.append(rows)


def with_lowest_band_fte(slots: DataFrame, bands: DataFrame) -> DataFrame:
    """Return each exported slot with the unrounded FTE of its lowest matching band, or null."""
    return band_lookup(
        slots.select(*_SLOT_COLUMNS), stages.filter_complete_bands(bands)
    )


def assign_export_bands(
    spark: SparkSession, folder: str, band_file: str, quarantine: ParquetTable
) -> DataFrame:
    """Read a folder of exports and a band file, and assign exactly one FTE value to each slot."""
    bands = read_band_file(spark, band_file)
    return with_lowest_band_fte(scan_exports(spark, folder, quarantine), bands)


def append_export_facts(
    spark: SparkSession,
    folder: str,
    tables: Tables,
    target: Target,
    rejected_lines: ParquetTable,
    rejected_facts: ParquetTable,
) -> None:
    """Build and append facts from a folder of exports, using the calendar and bands in ``tables``.

    Facts that do not fit the target's types are quarantined in ``rejected_facts``, never
    truncated. The target is written last and atomically, so an interrupted run appends nothing.
    """
    parsed = _parse_folder(spark, folder, rejected_lines)
    banded = band_join(
        parsed.accepted,
        stages.round_bands(tables.fte_bands),
        payload=["fte", "exact_fte", "fte_overflows"],
    )
    reason = when(
        is_lossy_cast("source_db", schemas.FACTS["source_db"].dataType),
        "source_db_too_long",
    ).when(col("fte_overflows"), "fte_overflow")
    dated_slots = stages.expand_slot_dates(
        banded.withColumn("reason", reason), tables.calendar_days
    )
    invalid_rows = (
        dated_slots.where("reason IS NOT NULL")
        .withColumns({"fte": col("exact_fte"), "extract_date": to_day("extract_ts")})
        .select("file_name", *schemas.FACTS.names, "reason")
    )
    _quarantine_rows(rejected_facts, parsed.files, invalid_rows)
    target.create(schemas.FACTS)
    target.append(
        conform_to_schema(
            stages.select_fact_columns(dated_slots.where("reason IS NULL")),
            schemas.FACTS,
        )
    )
