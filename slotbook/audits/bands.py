"""Audits of the current hour bands and of proposed replacement band files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from slotbook.functions.numbers import from_hundredths, slot_minutes, to_hundredths
from slotbook.operators.bands import band_join
from slotbook.operators.frames import union_all
from slotbook.plans.stages import checked_fte, round_bands
from slotbook.plans.weighted import sum_weights, count_occurrences_by_duration
from slotbook.scratch import materialize
from slotbook.sources.band_files import check_band_files, usable_bands
from slotbook.sources.tables import Source, open_tables


def band_coverage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count slots by duration and flag durations that fall in a band gap or overlap."""
    tables = open_tables(spark, source)
    duration_counts = tables.schedule_detail.groupBy(
        slot_minutes().alias("slot_minutes")
    ).agg(count("*").alias("slot_rows"))
    matches = band_join(
        duration_counts.withColumn("hours_worked", col("slot_minutes") / 60),
        tables.fte_bands,
        payload=["min_hours"],
    )
    status = expr(
        "CASE WHEN slot_minutes IS NULL THEN 'unknown' WHEN band_count = 0 THEN 'gap'"
        " WHEN band_count = 1 THEN 'ok' ELSE 'overlap' END"
    )
    return (
        union_all([duration_counts, matches])
        .groupBy("slot_minutes", "slot_rows")
        .agg(count("min_hours").alias("band_count"))
        .withColumn("status", status)
    )


def band_file_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each proposed band file and report its first invalid line, if any."""
    return check_band_files(open_tables(spark, source).band_files)


def band_revision_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare current and revised fact counts and FTE per tenant for each valid band file.

    Band assignment depends only on slot duration, so schedules are expanded once into counts
    per tenant and duration, and every proposed file is evaluated against those counts.
    """
    tables = open_tables(spark, source)
    duration_counts = materialize(count_occurrences_by_duration(tables), "slot-lengths")
    current_totals = _aggregate_banded_totals(
        duration_counts, tables.fte_bands.withColumn("weight", lit(1))
    )
    proposed_bands = usable_bands(tables.band_files).withColumn("weight", lit(1))
    proposed_bands = materialize(proposed_bands, "proposed-bands")

    # Zero-weight placeholder rows match at zero hours, so every (file, tenant) pair gets a row.
    tenants = duration_counts.selectExpr(
        "source_db", "0D AS hours_worked", "0L AS fact_rows"
    )
    files = proposed_bands.selectExpr(
        "file_name", "0D AS min_hours", "0D AS max_hours", "0 AS weight"
    )
    revised_totals = _aggregate_banded_totals(
        duration_counts.union(tenants.distinct()),
        union_all([proposed_bands, files.distinct()]),
        "file_name",
    )
    current_hundredths = zeroifnull("current_hundredths")
    baseline = current_totals.toDF("source_db", "current_rows", "current_hundredths")
    return revised_totals.join(baseline, "source_db", "left").select(
        "file_name",
        "source_db",
        zeroifnull("current_rows").alias("current_rows"),
        from_hundredths(current_hundredths).alias("current_fte"),
        col("fact_rows").alias("revised_rows"),
        from_hundredths("hundredths").alias("revised_fte"),
        from_hundredths(col("hundredths") - current_hundredths).alias("fte_change"),
    )


def _aggregate_banded_totals(
    duration_counts: DataFrame, bands: DataFrame, *band_keys: str
) -> DataFrame:
    payload = [*band_keys, "weight", "fte", "fte_overflows"]
    banded = (
        band_join(duration_counts, round_bands(bands), payload=payload)
        .withColumn("fact_rows", expr("fact_rows * weight"))
        .withColumn("hundredths", col("fact_rows") * to_hundredths(checked_fte()))
    )
    return sum_weights(banded, *band_keys, "source_db")
