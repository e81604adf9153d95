"""Build facts incrementally from a stream of slots."""

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from slotbook import schemas
from slotbook.operators.joins import narrowed
from slotbook.plans import stages
from slotbook.schemas import SCHEDULE_KEY
from slotbook.scratch import materialize
from slotbook.sinks.parquet import ParquetTable
from slotbook.sources.tables import Tables
from slotbook.streaming.feed import Batch, Feed


def stream_facts(
    spark: SparkSession,
    feed: Feed,
    tables: Tables,
    fact_table: ParquetTable,
    run_ts: datetime | None = None,
) -> StreamingQuery:
    """Append the facts for each slot in ``feed`` to ``fact_table`` exactly once.

    The other tables are static, so they are joined once at startup. A micro-batch that references
    few schedules shuffles only those. ``run_ts`` defaults to each batch's processing time.
    """
    schedules_df = stages.placed_schedules(tables).where("applies_from <= applies_to")
    schedules_df = materialize(schedules_df, "placed-schedules")
    calendar_df = tables.calendar_days
    bands_df = tables.fte_bands
    fact_table.create(schemas.to_dataframe_schema(schemas.FACTS))

    def append_facts(batch: Batch) -> None:
        keys_df = materialize(batch.rows.select(*SCHEDULE_KEY).distinct(), "batch-keys")
        batch_schedules_df = narrowed(
            schedules_df, keys_df, SCHEDULE_KEY, keys_df.count()
        )
        slots_df = stages.extract_slots(batch.rows, batch_schedules_df, run_ts)
        batch.append_once(
            fact_table, stages.build_slot_facts(slots_df, calendar_df, bands_df)
        )

    return feed.start(feed.rows(spark, schemas.SLOTS), append_facts)
