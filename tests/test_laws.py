"""Tests for cross-query invariants and for input changes that must not affect results."""

import pytest
from pyspark.sql.functions import expr, lit

from slotbook import schemas
from slotbook.audits.blockers import load_blockers
from slotbook.audits.losses import days_outside_enrollment, slot_drop_reasons
from slotbook.definitions import load_sql_definition
from slotbook.plans.variants import (
    child_day_fte,
    daily_fte_strict,
    effective_schedule_periods,
)
from slotbook.reports.history import snapshot_from_versions, snapshot_versions
from slotbook.reports.occupancy import occupancy_by_half_hour, school_peak_occupancy
from slotbook.sinks.parquet import ParquetTable
from slotbook.sources.tables import Tables
from tests.support import (
    ONE_CHILD_ROWS,
    TODAY,
    YESTERDAY,
    assert_matches_sql,
    row_multiset,
    make_one_child_tables,
)


@pytest.fixture
def tables(spark, awkward_folder):
    return Tables.from_folder(spark, awkward_folder)


@pytest.mark.parametrize(
    "query",
    [
        daily_fte_strict,
        child_day_fte,
        days_outside_enrollment,
        effective_schedule_periods,
    ],
)
def test_duplicating_input_rows_does_not_change_result(
    spark, tables, awkward_folder, query
):
    duplicated_tables = Tables(lambda name: tables[name].union(tables[name]))
    assert_matches_sql(
        query(spark, duplicated_tables),
        load_sql_definition(query.__name__),
        awkward_folder,
    )


@pytest.mark.parametrize(
    "query", [child_day_fte, school_peak_occupancy, occupancy_by_half_hour]
)
def test_splitting_slots_into_adjacent_intervals_does_not_change_result(
    spark, tables, awkward_folder, query
):
    slots = tables.schedule_detail
    split_minute = lit(600)
    spans_split = expr(
        "(in_minute BETWEEN 0 AND 599 AND out_minute BETWEEN 601 AND 1440) IS TRUE"
    )
    halves = [
        slots.where(spans_split).withColumn(column, split_minute)
        for column in ("in_minute", "out_minute")
    ]
    split_tables = tables.replace(
        schedule_detail=slots.where(~spans_split).union(halves[0]).union(halves[1])
    )
    assert_matches_sql(
        query(spark, split_tables), load_sql_definition(query.__name__), awkward_folder
    )


def test_snapshots_can_be_rebuilt_from_their_versions(spark, tables, tmp_path):
    snapshot_versions(spark, tables, tmp_path / "versions")
    versions = ParquetTable(spark, tmp_path / "versions").read()
    history = tables.fte_history
    for day in (YESTERDAY, TODAY):
        rebuilt = snapshot_from_versions(versions, day)
        assert rebuilt.columns == schemas.FACTS.names
        assert row_multiset(rebuilt) == row_multiset(
            history.where(history.extract_date == day)
        )


def test_slot_drop_reasons_overwrites_previous_output(spark, tmp_path):
    slot_drop_reasons(
        spark, make_one_child_tables(spark, schools=[]), tmp_path / "dropped"
    )
    slot_drop_reasons(
        spark, make_one_child_tables(spark, enrollment=[]), tmp_path / "dropped"
    )
    stored = ParquetTable(spark, tmp_path / "dropped").read()
    assert stored.collect() == [(1, "A", 1, 480, 960, "no_enrollment")]


def test_load_blockers_reports_tenant_that_would_fail_load(spark):
    overrides = {
        name: [
            tuple("x" * 41 if value == "A" else value for value in row) for row in rows
        ]
        for name, rows in {
            **ONE_CHILD_ROWS,
            "fte_bands": [(0.0, 9.0, 1.0), (8.0, 9.0, 10.0)],
        }.items()
    }
    result = load_blockers(spark, make_one_child_tables(spark, **overrides))
    assert result.collect() == [("x" * 41, 6, 3, True, True)]
