"""The named input tables used by all queries and jobs."""

import os
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from slotbook import schemas
from slotbook.operators.conversion import conform_to_schema


class Tables:
    """Exposes the tables in ``schemas.TABLES`` as attributes, such as ``tables.schedules``.

    Tables are loaded lazily, so a query needs only those it reads. ``joined_slots`` lets a source
    push down the join of the staging tables; it returns the extract without its timestamp.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        joined_slots: Callable[[], DataFrame] | None = None,
    ):
        self._open = cache(load_table)
        self.joined_slots = joined_slots and cache(joined_slots)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str | os.PathLike) -> "Tables":
        """Load tables from ``<folder>/<name>.parquet``, each a file or a single-schema folder.

        A missing column raises an error. Passing the schema to the reader would fill it with nulls.
        """

        def load_table(name: str) -> DataFrame:
            return conform_to_schema(
                spark.read.parquet(f"{folder}/{name}.parquet"), schemas.TABLES[name]
            )

        return cls(load_table)

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> "Tables":
        """Build ``Tables`` from existing DataFrames."""
        return cls(frames.__getitem__)

    def replace(self, **frames: DataFrame) -> "Tables":
        """Return a copy with the given tables replaced."""
        joined_slots = (
            None if frames.keys() & schemas.STAGING.keys() else self.joined_slots
        )
        return Tables(
            lambda name: frames[name] if name in frames else self[name], joined_slots
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return self[name]


Source = Tables | str | os.PathLike


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return the tables for ``source``, either a folder of Parquet tables or a ``Tables``."""
    return source if isinstance(source, Tables) else Tables.from_folder(spark, source)
