"""Pre-load checks for data that would cause the next load to fail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from slotbook import schemas
from slotbook.operators.conversion import is_lossy_cast
from slotbook.plans.stages import with_incoming, with_rounded_fte
from slotbook.plans.weighted import count_occurrences_by_duration
from slotbook.sources.tables import Source, open_tables


def load_blockers(spark: SparkSession, source: Source) -> DataFrame:
    """Check that the name and FTE values of each tenant with facts fit the target schema.

    A load fails on the first value that does not fit, without identifying the tenant.
    """
    tables = open_tables(spark, source)
    return (
        with_rounded_fte(count_occurrences_by_duration(tables), tables.fte_bands)
        .groupBy("source_db")
        .agg(
            expr("sum(fact_rows) AS fact_rows"),
            expr("sum(if(fte_overflows, fact_rows, 0)) AS overflowing_rows"),
        )
        .withColumn(
            "name_too_long",
            is_lossy_cast("source_db", schemas.FACTS["source_db"].dataType),
        )
        .withColumn("blocks_load", expr("name_too_long OR overflowing_rows > 0"))
    )


def incoming_blockers(spark: SparkSession, source: Source) -> DataFrame:
    """Run ``load_blockers`` as if the new tenants' rows and the new bands were already staged."""
    return load_blockers(spark, with_incoming(open_tables(spark, source)))
