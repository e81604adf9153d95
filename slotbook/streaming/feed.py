"""A streaming file source that consumes a landing folder in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from slotbook.folders import Folder
from slotbook.scratch import tidy_scratch
from slotbook.sinks.parquet import ParquetTable


@dataclass(frozen=True)
class Batch:
    """One micro-batch of a stream. Spark replays an unfinished batch after a restart."""

    rows: DataFrame
    stream_id: str
    number: int

    def append_once(self, table: ParquetTable, df: DataFrame) -> None:
        """Append ``df`` idempotently, skipping it if this batch already committed to ``table``."""
        if table.mark(self.stream_id, -1) < self.number:
            table.append(df, {self.stream_id: self.number})


@dataclass(frozen=True)
class Feed:
    """The source folder and checkpoint location of a stream.

    The query stops after processing all available files, unless ``poll_every`` sets a trigger
    interval such as "1 minute". Restarting with the same ``checkpoint`` resumes where it stopped.
    """

    folder: str
    checkpoint: str
    files_per_batch: int = 1000
    poll_every: str | None = None

    def rows(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the folder's Parquet files as a stream."""
        return self._reader(spark).schema(schema).parquet(self.folder)

    def text(self, spark: SparkSession) -> DataFrame:
        """Read the folder's text files as a stream of lines, splitting only on LF."""
        return self._reader(spark).text(self.folder, lineSep="\n")

    def start(
        self, stream: DataFrame, handler: Callable[[Batch], None]
    ) -> StreamingQuery:
        """Call ``handler`` for each micro-batch of ``stream``, then clean up its scratch data."""
        checkpoint_folder = Folder(stream.sparkSession, self.checkpoint)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with tidy_scratch(stream.sparkSession):
                handler(
                    Batch(
                        batch_df,
                        checkpoint_folder.read_json("metadata")["id"],
                        batch_id,
                    )
                )

        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.start(checkpointLocation=self.checkpoint)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)
