"""Ingest external tenants' export files as they arrive and assign FTE bands to their slots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from slotbook import schemas
from slotbook.concurrency import run_concurrently
from slotbook.jobs.exports import with_lowest_band_fte
from slotbook.operators.frames import union_all
from slotbook.sinks.parquet import ParquetTable
from slotbook.sources.exports import file_lines, parse_exports, check_no_hidden_files
from slotbook.streaming.feed import Batch, Feed

LEDGER = schemas.build_schema(
    file_name=schemas.TEXT,
    accepted_lines=schemas.ID,
    rejected_lines=schemas.ID,
    unbanded_lines=schemas.ID,
    fte_sum=schemas.DOUBLE,
)


def stream_exports(
    spark: SparkSession,
    feed: Feed,
    bands: DataFrame,
    slots: ParquetTable,
    quarantine: ParquetTable,
    ledger: ParquetTable,
) -> StreamingQuery:
    """Append each file's banded slots, its rejected lines and one ledger row, exactly once.

    The ledger is written last, so any file it lists is fully committed to the other two tables.
    The query fails if the folder contains a hidden file, which Spark would silently skip.
    """
    check_no_hidden_files(spark, feed.folder)
    ledger.create(LEDGER)

    def process_batch(batch: Batch) -> None:
        check_no_hidden_files(spark, feed.folder)
        parsed = parse_exports(batch.rows)
        banded_slots = with_lowest_band_fte(parsed.accepted, bands)
        lines = union_all(
            [
                parsed.files,
                parsed.rejected,
                banded_slots.withColumn("accepted", lit(True)),
            ]
        )
        ledger_entries = lines.groupBy("file_name").agg(
            expr("count(accepted) AS accepted_lines"),
            expr("count(reason) AS rejected_lines"),
            expr("count(accepted) - count(fte) AS unbanded_lines"),
            expr("coalesce(sum(fte), 0) AS fte_sum"),
        )
        outputs = {slots: banded_slots, quarantine: parsed.rejected}
        run_concurrently(
            spark, lambda table: batch.append_once(table, outputs[table]), outputs
        )
        batch.append_once(ledger, ledger_entries)

    return feed.start(file_lines(feed.text(spark)), process_batch)
