import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from slotbook.jobs.purge import (
    PERSONAL_TABLES,
    Archive,
    ErasurePendingError,
    purge_departed_children,
)
from tests.support import TODAY, row_multiset, make_fact, jan, make_one_child_tables

# Child 100 has left. It shared placement 11 with child 200, who is still enrolled elsewhere.
# Schedule key 2 is used by both placement 10 and placement 11. Child 300 was never enrolled.
PURGED_ROWS = {
    "child_school": [(10, 100, 1), (11, 100, 1)],
    "enrollment": [(10, "A", jan(1), jan(31, 23))],
    "type_codes": [(10, "other tenant")],
    "schedules": [(1, 1, 10, "A", jan(1), jan(15)), (2, 2, 10, "A", jan(1), jan(15))],
    "schedule_detail": [(1, "A", 1, 480, 960)] * 2,
    "fte_history": [make_fact(1), make_fact(1, None)],
}
RETAINED_ROWS = {
    "child_school": [(11, 200, 1), (12, 200, 1), (13, 300, 1), (None, None, 1)],
    "enrollment": [(11, "A", jan(1), jan(2)), (12, "A", jan(1), datetime(2024, 2, 1))],
    "type_codes": [(11, "A"), (99, None)],
    "schedules": [(2, 1, 11, "A", jan(1), jan(15))],
    "schedule_detail": [
        (1, "a", 1, 480, 960),
        (2, "A", 1, 480, 960),
        (None, "A", 1, 0, 1),
    ],
    "fte_history": [(*make_fact(1)[:3], None, *make_fact(1)[4:])],
}


@pytest.fixture
def archive(spark, tmp_path):
    archive = Archive(spark, tmp_path)
    archive.store(
        make_one_child_tables(
            spark,
            **{
                name: PURGED_ROWS[name] + RETAINED_ROWS[name]
                for name in PERSONAL_TABLES
            }
        )
    )
    return archive


def rows_on_disk(root_dir):
    files = root_dir.rglob("*.parquet")
    return row_multiset(
        row.values() for file in files for row in pq.read_table(file).to_pylist()
    )


def test_purge_removes_departed_child_from_all_files(archive, tmp_path):
    report = purge_departed_children(archive, TODAY)
    assert row_multiset(
        report.where("table_name IN ('child_school', 'type_codes')")
    ) == row_multiset(
        [
            ("child_school", None, 6, 4),
            ("type_codes", "other tenant", 1, 0),
            ("type_codes", "A", 1, 1),
            ("type_codes", None, 1, 1),
        ]
    )
    assert (
        purge_departed_children(archive, TODAY)
        .where("rows_before <> rows_after")
        .isEmpty()
    )
    assert rows_on_disk(tmp_path) == row_multiset(
        row for rows in RETAINED_ROWS.values() for row in rows
    )


def test_purge_recovers_from_failed_run_and_reports_leftover_files(
    spark, archive, tmp_path
):
    tables = archive.tables()
    failing_df = tables.schedules.withColumn(
        "schedule_id", raise_error("broke off").cast("long")
    )
    with pytest.raises(Exception, match="broke off"):
        archive.store(
            tables.replace(schedules=failing_df, enrollment=tables.enrollment.limit(0))
        )

    reopened = Archive(spark, tmp_path)
    with pytest.raises(ErasurePendingError) as exc_info:
        purge_departed_children(reopened, TODAY)
    assert all(
        row_multiset(reopened.tables()[name]) == row_multiset(RETAINED_ROWS[name])
        for name in PERSONAL_TABLES
    )
    for folder in exc_info.value.folders:
        shutil.rmtree(folder)
    purge_departed_children(reopened, TODAY)
    assert rows_on_disk(tmp_path) == row_multiset(
        row for rows in RETAINED_ROWS.values() for row in rows
    )
