from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from slotbook.scratch import materialize, get_checkpoint_dir, tidy_scratch
from slotbook.sinks.parquet import ParquetTable, ParquetTarget
from slotbook.sinks.publishing import ConcurrentWriteError
from tests.support import row_multiset, make_df


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "k int, v string", values)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = ParquetTable(spark, tmp_path / "my table", partition_by="k % 2")
    table.write_new(rows((1, "a"), (2, "b"), (None, "c")))
    return table


def test_table_reopened_by_path_reads_latest_state(spark, table, rows):
    for batch_id in range(5):
        table.append(rows((3, "d")), {"batch": batch_id})
    reopened = ParquetTable(spark, table.path)
    assert row_multiset(reopened.read(["1"])) == row_multiset(
        [(1, "a")] + [(3, "d")] * 5
    )
    before = row_multiset(reopened.read())
    reopened.compact()
    assert row_multiset(table.read()) == before
    assert len(table.read().inputFiles()) == 3
    assert table.mark("batch", -1) == 4


def test_overwrite_replaces_only_target_partitions(table, rows):
    even_files = table.read(["0"]).inputFiles()
    before_df = table.read()
    table.overwrite(rows((1, "d"), (3, "e")), ["1"])
    assert row_multiset(table.read()) == row_multiset(
        [(1, "d"), (2, "b"), (3, "e"), (None, "c")]
    )
    assert table.read(["0"]).inputFiles() == even_files
    assert before_df.count() == 3


@pytest.mark.parametrize("partitions", [["1"], ["1", "7"]])
def test_overwrite_rejects_rows_outside_target_partitions(table, rows, partitions):
    with pytest.raises(Exception, match="outside the partitions"):
        table.overwrite(rows((1, "x"), (2, "y")), partitions)
    assert table.read().count() == 3


def test_direct_parquet_read_does_not_expose_deleted_rows(spark, table):
    table.drop(["1"])
    with pytest.raises(AnalysisException):
        spark.read.parquet(table.path)
    assert (
        spark.read.schema(table.schema)
        .parquet(table.path, recursiveFileLookup=True)
        .isEmpty()
    )


def test_concurrent_write_fails_second_commit(spark, table, rows, monkeypatch):
    write_files = table._write_files

    def write_after_concurrent_append(*args):
        ParquetTable(spark, table.path).append(rows((5, "first")))
        return write_files(*args)

    monkeypatch.setattr(table, "_write_files", write_after_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        table.overwrite(rows((1, "x")), ["1"])
    assert row_multiset(table.read(["1"])) == row_multiset([(1, "a"), (5, "first")])


def test_unused_folders_are_reported_but_not_deleted(table, rows):
    table.overwrite(rows((1, "x")), ["1"])
    (unused_dir,) = table.unused_folders()
    assert unused_dir.endswith("=1") and any(Path(unused_dir).glob("*.parquet"))


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        ParquetTable(spark, tmp_path).overwrite(rows((1, "a")))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_target_rejects_table_not_partitioned_by_extract_date(spark, table):
    with pytest.raises(ValueError, match="not partitioned by extract_date"):
        ParquetTarget(spark, table.path)


def test_tidy_scratch_removes_only_data_created_in_context(spark):
    def get_data_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outside_dir = get_data_dir(materialize(spark.range(1), "outside"))
    with tidy_scratch(spark):
        inside_dir = get_data_dir(materialize(spark.range(1), "inside"))
        assert inside_dir.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert outside_dir.exists() and not inside_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))
