"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_materialized_paths: ContextVar[list[str]] = ContextVar("materialized")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where none is set, a local session gets a temporary folder. A cluster is refused, because
    its executors would each see a different one.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="slotbook-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/slotbook/{label}-{uuid4().hex}"


def materialize(
    rows: DataFrame,
    label: str,
    compression: str | None = None,
    options: Mapping[str, bool | int | str] | None = None,
) -> DataFrame:
    """Write ``rows`` to the checkpoint directory as Parquet and read the result back.

    This truncates the lineage and gives Spark real size statistics for choosing join strategies.
    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    _materialized_paths.get([]).append(path)
    rows.write.options(**options or {}).parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def tidy_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created within this context.

    DataFrames built inside the context cannot be used after it exits.
    """
    created_paths: list[str] = []
    token = _materialized_paths.set(created_paths)
    try:
        yield
    finally:
        _materialized_paths.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, created_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
