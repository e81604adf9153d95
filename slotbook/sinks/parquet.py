"""Parquet tables in cluster storage, with atomic commits via ``slotbook.sinks.publishing``."""

from collections.abc import Collection, Mapping
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, raise_error, when
from pyspark.sql.types import StructType

from slotbook.functions.names import as_column, quoted
from slotbook.operators.conversion import conform_to_schema
from slotbook.operators.frames import empty_frame
from slotbook.schemas import to_dataframe_schema
from slotbook.scratch import scratch_path
from slotbook.sinks.publishing import Commit, CommitLog
from slotbook.sinks.target import TableExistsError, Target

# Progress markers, such as a stream's last batch ID, committed atomically with the data.
Marks = Mapping[str, int]

_PARTITION_COLUMN = "_part"
_OUT_OF_PARTITION_MESSAGE = (
    "some rows belong outside the partitions that are being replaced"
)

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ParquetTable:
    """A Parquet table that supports overwriting individual partitions.

    ``partition_by`` is a SQL expression with bounded cardinality, such as a date. It is fixed
    when the table is first written. A partition's label is its value as a string.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = str(path)
        self._publication = CommitLog(spark, path)
        self._partition_by = partition_by

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._publication.latest().number > 0

    @property
    def schema(self) -> StructType:
        """The table's declared schema."""
        return StructType.fromJson(self._content()["schema"])

    def partitions(self) -> list[str]:
        """Return the sorted partition labels."""
        return sorted(self._content()["partitions"])

    def mark(self, name: str, default: int) -> int:
        """Return the last committed value of the progress marker ``name``, or ``default``."""
        return self._publication.latest().content.get("marks", {}).get(name, default)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or selected partitions. The result is unaffected by later writes."""
        metadata = self._content()
        schema = to_dataframe_schema(StructType.fromJson(metadata["schema"]))
        paths = [
            self._publication.folder / folder
            for label, folders in metadata["partitions"].items()
            if partitions is None or label in partitions
            for folder in folders
        ]
        if not paths:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        base_commit = self._publication.begin()
        if base_commit.number == 0:
            self._publish(base_commit, schema, {})

    def write_new(self, df: DataFrame) -> None:
        """Create the table from ``df``. Raises ``TableExistsError`` if it exists."""
        base_commit = self._publication.begin()
        if base_commit.number:
            raise TableExistsError(f"the table {self.path} already exists")
        self._write(base_commit, df, replaced=None)

    def append(self, df: DataFrame, marks: Marks | None = None) -> None:
        """Append ``df``, creating the table if it does not exist."""
        self._write(self._publication.begin(), df, replaced=(), marks=marks)

    def overwrite(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        marks: Marks | None = None,
    ) -> None:
        """Overwrite all or selected partitions. ``df`` may be derived from this table."""
        if partitions is not None and not partitions:
            raise ValueError("there is no partition to overwrite")
        self._write(self._publication.begin(), df, replaced=partitions, marks=marks)

    def drop(self, partitions: Collection[str]) -> None:
        """Drop the given partitions from the table."""
        base_commit = self._publication.latest()
        current = self._content()["partitions"]
        retained = {
            label: folders
            for label, folders in current.items()
            if label not in partitions
        }
        if retained != current:
            self._publish(base_commit, self.schema, retained)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition labels of the rows in ``df``."""
        values = self._with_partition(df).select(_PARTITION_COLUMN).distinct()
        return [
            row[0] or _NULL_PARTITION
            for row in values.selectExpr(f"string({_PARTITION_COLUMN})").collect()
        ]

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by partition to avoid small files. Large partitions are split."""
        return (
            self._with_partition(df)
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def compact(self) -> None:
        """Compact the table into fewer files. Run this after many small appends."""
        self._write(
            self._publication.latest(), self.gathered(self.read()), replaced=None
        )

    def unused_folders(self) -> list[str]:
        """List the data folders that the latest commit does not reference, for storage cleanup.

        Call this only when no write is in progress, since uncommitted folders also appear unused.
        """
        active = {
            folder
            for folders in self._content()["partitions"].values()
            for folder in folders
        }
        root, unused = self._publication.folder, []
        for data_folder in set(self._publication.data_folders()) - active:
            partition_folders = set(self._partition_folders(data_folder).values())
            unused += (
                partition_folders - active
                if partition_folders & active
                else [data_folder]
            )
        return sorted(root / folder for folder in unused)

    def _content(self) -> dict:
        commit = self._publication.latest()
        if commit.number == 0:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return commit.content

    def _partitioning(self) -> str | None:
        return self._publication.latest().content.get(
            "partition_by", self._partition_by
        )

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"{self._partitioning() or 'string(NULL)'} AS {_PARTITION_COLUMN}"
        )

    def _partition_folders(self, data_folder: str) -> dict[str, str]:
        names = self._publication.folder.entries(data_folder)
        return {
            unquote(name.removeprefix(f"{_PARTITION_COLUMN}=")): f"{data_folder}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _write(
        self,
        base_commit: Commit,
        df: DataFrame,
        replaced: Collection[str] | None,
        marks: Marks | None = None,
    ) -> None:
        schema = (
            StructType.fromJson(base_commit.content["schema"])
            if base_commit.number
            else df.schema
        )
        new_folders = self._write_files(conform_to_schema(df, schema), replaced)
        if replaced and new_folders.keys() - set(replaced):
            raise ValueError(_OUT_OF_PARTITION_MESSAGE)
        partitions = {
            label: list(folders)
            for label, folders in base_commit.content.get("partitions", {}).items()
            if replaced is not None and label not in replaced
        }
        for label, folder in new_folders.items():
            partitions.setdefault(label, []).append(folder)
        self._publish(base_commit, schema, partitions, marks)

    def _write_files(
        self, df: DataFrame, replaced: Collection[str] | None
    ) -> dict[str, str]:
        """Write ``df`` to a new data folder and return the folder of each non-empty partition."""
        folder = self._publication.fresh_folder()
        path = self._publication.folder / folder
        if self._partitioning() is None:
            df.write.parquet(path)
            return {_NULL_PARTITION: folder}
        if replaced and len(replaced) == 1 and _NULL_PARTITION not in replaced:
            # Write a single partition directly to avoid the sort that partitionBy adds.
            (label,) = replaced
            # Validate in a column expression, because a filter could be pushed down below a join.
            in_partition = expr(self._partitioning()) == label
            first_col = df.columns[0]
            validated = when(in_partition, as_column(first_col)).otherwise(
                raise_error(_OUT_OF_PARTITION_MESSAGE)
            )
            df.withColumn(first_col, validated).write.parquet(path)
            is_empty = self.spark.read.schema(df.schema).parquet(path).isEmpty()
            return {} if is_empty else {label: folder}
        self._with_partition(df).write.partitionBy(_PARTITION_COLUMN).parquet(path)
        return self._partition_folders(folder)

    def _publish(
        self,
        base_commit: Commit,
        schema: StructType,
        partitions: dict[str, list[str]],
        marks: Marks | None = None,
    ) -> None:
        metadata = {
            "partition_by": self._partitioning(),
            "partitions": partitions,
            "marks": {**base_commit.content.get("marks", {}), **(marks or {})},
            "schema": schema.jsonValue(),
        }
        self._publication.publish(base_commit, metadata)


class ParquetTarget(ParquetTable, Target):
    """A fact table in cluster storage, with one partition per snapshot."""

    def __init__(
        self, spark: SparkSession, path: str, date_column: str = "extract_date"
    ):
        super().__init__(spark, path, partition_by=quoted(date_column))
        self.date_column = date_column
        if self._partitioning() != quoted(date_column):
            raise ValueError(f"the table {path} is not partitioned by {date_column}")

    def snapshot(self, snapshot_date: date) -> DataFrame:
        return self.read([date.isoformat(snapshot_date)])

    def snapshot_dates(self) -> list[date]:
        return [
            date.fromisoformat(label)
            for label in self.partitions()
            if label != _NULL_PARTITION
        ]

    def delete_snapshots(self, *dates: date) -> None:
        self.drop([date.isoformat(snapshot_date) for snapshot_date in dates])

    def _swap_snapshot(self, df: DataFrame, snapshot_date: date) -> None:
        self.overwrite(df, [date.isoformat(snapshot_date)])


def output_table(spark: SparkSession, path: str | None, label: str) -> ParquetTable:
    """Return the table at ``path``, or a new one in the shared scratch folder if none is given."""
    return ParquetTable(spark, path or scratch_path(spark, label))
