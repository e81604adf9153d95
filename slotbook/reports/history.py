"""Reports on the fact history table, which stores a full snapshot per run."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    percentile,
    posexplode,
    row_number,
    when,
)

from slotbook import schemas
from slotbook.functions.numbers import from_hundredths
from slotbook.operators.frames import repeat_rows
from slotbook.operators.joins import broadcast_if_small
from slotbook.plans.weighted import sum_weights, facts_to_weights, with_fte_sum
from slotbook.scratch import materialize
from slotbook.sinks.parquet import output_table
from slotbook.sources.tables import Source, open_tables

SHORT_RATIO_THRESHOLD = 0.75
INFLATED_RATIO_THRESHOLD = 1.5

_FACT_COLUMNS = [name for name in schemas.FACTS.names if name != "extract_date"]


def _snapshot_dates(history: DataFrame) -> list[date]:
    """Return the sorted distinct extract dates. Safe to collect: there is at most one per day."""
    return sorted(
        row[0] for row in history.select("extract_date").dropna().distinct().collect()
    )


def _date_array(dates: list[date]) -> Column:
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"CAST(array({date_literals}) AS ARRAY<DATE>)")


def _with_snapshot_index(history: DataFrame, dates: list[date]) -> DataFrame:
    """Add ``snapshot``, the index of the extract date in ``dates``, dropping unmatched rows."""
    index_lookup = history.sparkSession.range(1).select(
        posexplode(_date_array(dates)).alias("snapshot", "extract_date")
    )
    return history.join(broadcast_if_small(index_lookup, len(dates)), "extract_date")


def snapshot_school_totals(history: DataFrame) -> DataFrame:
    """Return the row count and total FTE per snapshot and school."""
    return with_fte_sum(
        sum_weights(facts_to_weights(history), "extract_date", *schemas.SCHOOL_KEY)
    )


def snapshot_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Return point-in-time facts from the latest snapshot on or before each service date.

    A tenant missing from a run falls back to its previous snapshot.
    """
    history = open_tables(spark, source).fte_history
    run_key = ["source_db", "extract_date"]
    next_run = lead("extract_date").over(
        Window.partitionBy("source_db").orderBy("extract_date")
    )
    runs = (
        history.select(*run_key).dropna().distinct().withColumn("superseded", next_run)
    )
    return (
        history.where("extract_date <= service_date")
        .join(broadcast_if_small(materialize(runs, "tenant-snapshots")), run_key)
        .where("superseded IS NULL OR service_date < superseded")
        .select(*history.columns)
    )


def snapshot_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the child-days added, removed or changed between consecutive snapshots.

    Each row counts as new in its own snapshot and as old in the next, so a single aggregation
    compares all consecutive pairs.
    """
    history = open_tables(spark, source).fte_history
    dates = _snapshot_dates(history)
    diff_key = [*schemas.SCHOOL_KEY, "person_id", "service_date"]
    date_array = _date_array(dates)
    compared_index = col("compared")
    return (
        facts_to_weights(_with_snapshot_index(history, dates))
        .withColumn("compared", expr("explode(array(snapshot, snapshot + 1))"))
        .where(compared_index.between(1, len(dates) - 1))
        .groupBy("compared", *diff_key)
        .agg(
            expr("count_if(snapshot < compared) AS old_rows"),
            expr("sum(if(snapshot < compared, hundredths, 0)) AS old_hundredths"),
            expr("count_if(snapshot = compared) AS new_rows"),
            expr("sum(if(snapshot = compared, hundredths, 0)) AS new_hundredths"),
        )
        .where("old_rows <> new_rows OR old_hundredths <> new_hundredths")
        .select(
            date_array[compared_index].alias("extract_date"),
            *diff_key,
            date_array[compared_index - 1].alias("previous_date"),
            expr(
                "if(old_rows = 0, 'added', if(new_rows = 0, 'removed', 'changed')) AS change_type"
            ),
            "old_rows",
            from_hundredths("old_hundredths").alias("old_fte"),
            "new_rows",
            from_hundredths("new_hundredths").alias("new_fte"),
        )
    )


def fact_versions(history: DataFrame) -> DataFrame:
    """Return one row per fact and range of consecutive snapshots with the same duplicate count."""
    dates = _snapshot_dates(history)
    date_array = _date_array(dates)
    fact_window = Window.partitionBy(*_FACT_COLUMNS, "copies").orderBy("snapshot")
    return (
        _with_snapshot_index(history, dates)
        .groupBy(*_FACT_COLUMNS, "snapshot")
        .agg(count("*").alias("copies"))
        .withColumn("run", col("snapshot") - row_number().over(fact_window))
        .groupBy(*_FACT_COLUMNS, "copies", "run")
        .agg(
            date_array[F.min("snapshot")].alias("first_extract_date"),
            date_array[F.max("snapshot")].alias("last_extract_date"),
        )
        .select(*_FACT_COLUMNS, "first_extract_date", "last_extract_date", "copies")
    )


def snapshot_from_versions(versions: DataFrame, extract_date: date) -> DataFrame:
    """Rebuild the exact snapshot for ``extract_date`` from the output of ``fact_versions``."""
    return (
        versions.where(
            lit(extract_date).between(
                col("first_extract_date"), col("last_extract_date")
            )
        )
        .transform(repeat_rows, "copies")
        .select(*_FACT_COLUMNS, lit(extract_date).alias("extract_date"))
    )


def snapshot_versions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Losslessly compact the snapshots using ``fact_versions``.

    Writes the versions to a new table at ``output`` and returns that table's contents.
    """
    table = output_table(spark, output, "fact-versions")
    table.write_new(fact_versions(open_tables(spark, source).fte_history))
    return table.read()


def snapshot_health(spark: SparkSession, source: Source) -> DataFrame:
    """Classify snapshot row counts against each tenant's median: missing, short, inflated or ok."""
    history = open_tables(spark, source).fte_history
    counts = materialize(
        history.groupBy("source_db", "extract_date").count().dropna(), "snapshot-sizes"
    )
    all_extract_dates = explode(_date_array(_snapshot_dates(counts)))
    row_count = col("fact_rows")
    median = col("median_rows")
    status = (
        when(row_count == 0, "missing")
        .when(row_count < SHORT_RATIO_THRESHOLD * median, "short")
        .when(row_count > INFLATED_RATIO_THRESHOLD * median, "inflated")
        .otherwise("ok")
    )
    return (
        counts.select("source_db")
        .distinct()
        .withColumn("extract_date", all_extract_dates)
        .join(counts, ["extract_date", "source_db"], "left")
        .selectExpr("extract_date", "source_db", "coalesce(count, 0) AS fact_rows")
        .withColumn(
            "median_rows",
            percentile(row_count, 0.5).over(Window.partitionBy("source_db")),
        )
        .withColumn("status", status)
    )
