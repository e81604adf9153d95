"""The banding step as a chain of SQL statements, for teams that prefer to maintain it in SQL."""

from pyspark.sql import DataFrame, SparkSession

from slotbook.operators.frames import sql_chain
from slotbook.operators.joins import NARROW_ROW_BYTES, broadcast_if_small
from slotbook.sources.tables import Source, open_tables

# Explode each band into one row per hour bucket it overlaps, which provides an equi-join key.
BANDING_STATEMENTS = {
    "slots": """
        SELECT *, (CAST(out_minute AS BIGINT) - in_minute) / 60 AS hours_worked
        FROM schedule_detail JOIN schedules USING (source_db, schedule_key_id)
    """,
    "banded": """
        WITH hourly AS (
            SELECT *, explode(sequence(floor(least(greatest(min_hours, 0), 24)),
                                       floor(least(greatest(max_hours, 0), 24)))) AS hour
            FROM fte_bands
            WHERE min_hours <= max_hours AND NOT isnan(max_hours))
        SELECT slots.*, nanvl(hourly.fte, NULL) AS `Correspondance ETP`
        FROM slots JOIN hourly
          ON hour = floor(least(greatest(hours_worked, 0), 24))
         AND hours_worked BETWEEN min_hours AND max_hours
    """,
    "shaped": """
        SELECT schedule_key_id, source_db, day_number,
               date(applies_from) AS first_day, date(applies_to) AS last_day,
               hours_worked, `Correspondance ETP` AS fte
        FROM banded
    """,
}


def banded_schedules(spark: SparkSession, source: Source) -> DataFrame:
    """Return each schedule's slots with their validity dates, hours and every matching FTE."""
    tables = open_tables(spark, source)
    inputs = {
        "schedules": tables.schedules,
        "schedule_detail": tables.schedule_detail,
        # Scale the size estimate, since a band can explode into one row per hour bucket (0-24).
        "fte_bands": broadcast_if_small(
            tables.fte_bands, row_bytes=25 * NARROW_ROW_BYTES
        ),
    }
    return sql_chain(spark, BANDING_STATEMENTS, inputs)
