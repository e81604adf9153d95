"""Storage-independent interface for the fact table that jobs load."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, raise_error, when
from pyspark.sql.types import StructType

from slotbook.functions.names import as_column
from slotbook.operators.conversion import conform_to_schema


class TableExistsError(FileExistsError):
    """Raised when a create-only write targets an existing table."""


class Target(ABC):
    """A table of snapshots, each consisting of the rows with the same date in ``date_column``.

    Writes match columns by name and cast them strictly to the table's types. They are atomic:
    a write that fails, on an invalid value or for any other reason, leaves the table unchanged.
    """

    date_column: str

    @property
    @abstractmethod
    def schema(self) -> StructType:
        """The table's declared schema."""

    @abstractmethod
    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def write_new(self, df: DataFrame) -> None:
        """Create the table from ``df``. Raises ``TableExistsError`` if it exists."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows."""

    @abstractmethod
    def snapshot(self, snapshot_date: date) -> DataFrame:
        """Read the snapshot for ``snapshot_date``."""

    @abstractmethod
    def snapshot_dates(self) -> list[date]:
        """Return the sorted dates of all non-empty snapshots."""

    @abstractmethod
    def delete_snapshots(self, *dates: date) -> None:
        """Delete the given snapshots if they exist. Rows with a null date are never deleted."""

    @abstractmethod
    def _swap_snapshot(self, df: DataFrame, snapshot_date: date) -> None:
        """Overwrite the snapshot for ``snapshot_date`` with ``df``, whose rows all have that date."""

    def replace_snapshot(self, df: DataFrame, snapshot_date: date) -> None:
        """Replace the snapshot for ``snapshot_date`` with ``df``.

        An empty DataFrame clears the snapshot, and a row with any other date raises an error.
        """
        row_date = as_column(self.date_column)
        mismatch_error = raise_error(
            f"a row's {self.date_column} is not {snapshot_date}"
        )
        validated = when(row_date == lit(snapshot_date), row_date).otherwise(
            mismatch_error
        )
        self._swap_snapshot(
            conform_to_schema(df, self.schema).withColumn(self.date_column, validated),
            snapshot_date,
        )

    def insert_select(
        self, df: DataFrame, columns: Sequence[str], projection: Sequence[Column | str]
    ) -> None:
        """Insert a projection of ``df`` into the listed columns, setting the others to null."""
        if len(columns) != len(projection):
            raise ValueError(
                f"{len(columns)} columns are listed for {len(projection)} values"
            )
        values = {
            name.lower(): as_column(value) for name, value in zip(columns, projection)
        }
        if len(values) != len(columns):
            raise ValueError("a column is listed twice")
        names = self.schema.names
        unknown_columns = sorted(values.keys() - {name.lower() for name in names})
        if unknown_columns:
            raise ValueError(f"the table has no column {', '.join(unknown_columns)}")
        self.append(
            df.select(
                *(values.get(name.lower(), lit(None)).alias(name) for name in names)
            )
        )
