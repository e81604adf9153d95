from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from slotbook import schemas
from slotbook.jobs import maintenance, task_flow
from slotbook.jobs.task_flow import TASKS, TaskFlow, run_timed_load
from slotbook.sinks.parquet import ParquetTable, ParquetTarget
from tests.support import (
    RUN_TS,
    TODAY,
    YESTERDAY,
    row_multiset,
    make_fact,
    make_df,
    jan,
    make_one_child_tables,
)

RETAINED_FACTS = [make_fact(1, YESTERDAY), make_fact(22, YESTERDAY), make_fact(2, None)]
STALE_FACTS = [make_fact(1), make_fact(29)]
FRESH_FACTS = [make_fact(1), make_fact(8), make_fact(15)]


@pytest.fixture
def target(spark, tmp_path):
    target = ParquetTarget(spark, tmp_path / "facts")
    target.write_new(make_df(spark, schemas.FACTS, RETAINED_FACTS + STALE_FACTS))
    return target


@pytest.fixture
def run_log(spark, tmp_path):
    return ParquetTable(spark, tmp_path / "log")


def read_log_column(run_log, column):
    return [row[column] for row in run_log.read().orderBy("step_no").collect()]


def test_timed_load_prunes_columns_and_limits_rows_per_intermediate_file(
    spark, band_file, target, monkeypatch
):
    task_outputs = {}
    materialize = task_flow.materialize

    def materialize_spy(df, task, **kwargs):
        task_outputs[task] = materialize(df, task, **kwargs)
        return task_outputs[task]

    monkeypatch.setattr(task_flow, "materialize", materialize_spy)
    monkeypatch.setattr(task_flow, "STEP_ROWS_PER_FILE", 2)
    run_timed_load(spark, make_one_child_tables(spark), band_file, target, RUN_TS)
    assert row_multiset(target.read()) == row_multiset(RETAINED_FACTS + FRESH_FACTS)

    common_columns = {
        "source_db",
        "school_id",
        "person_id",
        "service_date",
        "day_number",
    }
    task_columns = {
        "expand": {"hours_worked"},
        "band_join": {"fte", "fte_overflows"},
        "shape": {"fte"},
    }
    for task, columns in task_columns.items():
        assert set(task_outputs[task].columns) == common_columns | columns
        assert sorted(
            row_multiset(task_outputs[task].select("_metadata.file_name")).values()
        ) == [1, 2]


def test_task_flow_resumes_after_midnight_and_skips_completed_tasks(
    spark, band_file, target, tmp_path
):
    flow_dir = tmp_path / "flow"
    initial_flow = TaskFlow(
        spark,
        make_one_child_tables(spark),
        band_file,
        target,
        flow_dir,
        datetime(2024, 2, 1, 23, 50),
    )
    initial_flow.run(until="expand")
    with pytest.raises(RuntimeError, match="cannot run before shape"):
        initial_flow.run_task("load")
    assert row_multiset(target.read()) == row_multiset(RETAINED_FACTS + STALE_FACTS)

    # Simulate the uncommitted files left behind by an interrupted task.
    spark.range(1).write.parquet(str(flow_dir / "band_join" / "_data" / "cut-off"))
    missing_input_dir = tmp_path / "absent"
    resumed_flow = TaskFlow(
        spark,
        missing_input_dir,
        band_file,
        target,
        flow_dir,
        datetime(2024, 2, 2, 0, 10),
    )
    assert resumed_flow.finished() == ["extract", "calendar", "expand"]
    resumed_flow.run()
    assert resumed_flow.finished() == list(TASKS)
    assert row_multiset(target.read()) == row_multiset(RETAINED_FACTS + FRESH_FACTS)


def test_insert_facts_is_append_only(spark, target):
    maintenance.insert_facts(make_one_child_tables(spark), target, RUN_TS)
    assert row_multiset(target.read()) == row_multiset(
        RETAINED_FACTS + STALE_FACTS + FRESH_FACTS
    )


def test_backfill_replaces_only_given_date_range_and_snapshot(spark, target):
    null_date_fact = (None, *make_fact(1, YESTERDAY)[1:])
    target.append(make_df(spark, schemas.FACTS, [null_date_fact]))
    for _ in range(2):
        maintenance.backfill_service_range(
            make_one_child_tables(spark),
            target,
            YESTERDAY,
            jan(8).date(),
            jan(22).date(),
        )
    expected_facts = [make_fact(day, YESTERDAY) for day in (1, 8, 15)]
    assert row_multiset(target.read()) == row_multiset(
        [*expected_facts, null_date_fact, make_fact(2, None), *STALE_FACTS]
    )


def test_retention_keeps_last_week_and_latest_snapshot_per_month(spark, target):
    old_dates = [
        date(2023, 1, 5),
        date(2023, 12, 20),
        date(2023, 12, 29),
        *(jan(d).date() for d in (25, 26)),
    ]
    target.append(
        make_df(spark, schemas.FACTS, [make_fact(1, day) for day in old_dates])
    )
    assert maintenance.apply_retention(target, TODAY) == [
        date(2023, 12, 20),
        date(2024, 1, 25),
    ]
    assert maintenance.apply_retention(target, TODAY) == []
    assert row_multiset(target.read()) == row_multiset(
        RETAINED_FACTS + STALE_FACTS + [make_fact(1, day) for day in old_dates[::2]]
    )
