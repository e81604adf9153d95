from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, raise_error

from slotbook import schemas
from slotbook.jobs import edit_ledger, merges
from slotbook.plans.weighted import facts_to_weights
from slotbook.sinks import logged
from slotbook.sinks.logged import KeyedTable
from slotbook.sinks.parquet import ParquetTable
from tests.support import (
    RUN_TS,
    TODAY,
    YESTERDAY,
    row_multiset,
    edit,
    make_fact,
    make_df,
    jan,
    make_one_child_tables,
)


def make_schedule(key, last_day):
    return key, 1, 10, "A", jan(1), jan(last_day)


@pytest.fixture
def feed(spark):
    return lambda *edits: make_df(spark, schemas.CHANGES, edits)


@pytest.fixture
def schedules(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "schedules", schemas.SCHEDULE_KEY)
    rows = [make_schedule(key, 15) for key in (1, 1, 2, 3, 3, None)]
    table.start(make_df(spark, schemas.SCHEDULES, rows))
    return table


@pytest.fixture
def quarantine(spark, tmp_path):
    return ParquetTable(spark, tmp_path / "quarantine")


@pytest.mark.parametrize("steps", [30, 1], ids=["ledger in steps", "ledger folded"])
def test_merge_keeps_latest_edit_per_key_across_batches(
    schedules, quarantine, feed, monkeypatch, steps
):
    monkeypatch.setattr(edit_ledger, "STEPS_BEFORE_FOLDING", steps)
    null_key_edit = edit(9, "U", 0, None)
    first_batch = feed(
        edit(2, "U", 5, 1, 20),
        edit(1, "U", 5, 1, 10),
        edit(3, "D", 5, 2),
        null_key_edit,
        null_key_edit,
    )
    late_batch = feed(edit(4, "U", 1, 1, 2), edit(5, "U", 1, 2), edit(6, "I", 1, 4, 8))
    for changes in (first_batch, late_batch, first_batch, late_batch):
        merges.merge_schedule_changes(schedules, changes, quarantine)
    unchanged = [make_schedule(key, 15) for key in (3, 3, None)]
    assert row_multiset(schedules.read()) == row_multiset(
        [make_schedule(1, 20), make_schedule(4, 8), *unchanged]
    )
    assert row_multiset(quarantine.read()) == row_multiset([null_key_edit])


def test_failed_merge_is_atomic_and_can_be_retried(
    schedules, quarantine, feed, monkeypatch
):
    before = row_multiset(schedules.read())
    changes = feed(edit(1, "D", 0, 3))
    failing_df = schedules.read().withColumn("schedule_id", raise_error("broke off"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="broke off"):
        patch.setattr(merges, "schedules_left_by", lambda _: failing_df)
        merges.merge_schedule_changes(schedules, changes, quarantine)
    assert row_multiset(schedules.read()) == before
    merges.merge_schedule_changes(schedules, changes, quarantine)
    assert row_multiset(schedules.read()) == before - row_multiset(
        [make_schedule(3, 15)] * 2
    )


def test_merge_writes_only_changed_rows(schedules, quarantine, feed):
    base_files = schedules.log.read().inputFiles()
    before_df = schedules.read()
    changes = feed(edit(1, "U", 0, 1), edit(2, "D", 0, 2))
    merges.merge_schedule_changes(schedules, changes, quarantine)
    assert sorted(schedules.log.read(["base"]).inputFiles()) == sorted(base_files)
    assert schedules.log.read(["changes"]).count() == 3
    assert (before_df.count(), schedules.read().count()) == (6, 4)


@pytest.mark.parametrize(("base_rows", "folded"), [(4, True), (100, False)])
def test_changes_are_compacted_into_base_only_above_threshold(
    spark, tmp_path, monkeypatch, base_rows, folded
):
    monkeypatch.setattr(logged, "STEPS_BETWEEN_TIDYING", 3)
    table = KeyedTable(spark, tmp_path, ["k"])
    expected = dict.fromkeys(range(base_rows), 0)
    table.start(make_df(spark, "k int, v int", expected.items()))
    base_files = set(table.log.read().inputFiles())
    for step, key in enumerate([1, 2, 1], 1):
        expected[key], update_df = step, make_df(spark, "k int, v int", [(key, step)])
        table.replace(update_df, update_df)
    assert row_multiset(table.read()) == row_multiset(expected.items())
    assert base_files.isdisjoint(table.log.read().inputFiles()) == folded


def test_incremental_facts_return_only_net_changes(spark, tmp_path, feed):
    tables = make_one_child_tables(
        spark, schedule_detail=[(key, "A", 1, 480, 960) for key in (1, 2)]
    )
    facts = merges.IncrementalFacts(spark, tmp_path / "facts", tables)
    facts.install(RUN_TS)
    facts.install(RUN_TS + timedelta(days=1))
    changes = feed(edit(1, "D", 0, 1), edit(2, "I", 0, 2, 22))
    assert row_multiset(facts.apply(changes)) == row_multiset(
        [(*make_fact(22)[:-1], 1)]
    )
    assert facts.apply(changes).isEmpty()
    assert row_multiset(facts.read()) == row_multiset(
        make_fact(day) for day in (1, 8, 15, 22)
    )


def test_merge_current_fte_upserts_soft_deletes_and_reinserts(spark, tmp_path):
    table = ParquetTable(spark, tmp_path / "current")
    tomorrow = TODAY + timedelta(days=1)

    def make_null_person_facts(*rows):
        return make_df(spark, schemas.FACTS, rows).withColumn(
            "person_id", lit(None).cast("long")
        )

    def read_state():
        return {row.service_date.day: tuple(row)[4:] for row in table.read().collect()}

    merges.start_current_fte(
        table,
        make_null_person_facts(make_fact(1), make_fact(2), make_fact(3)),
        YESTERDAY,
    )
    run_df = make_null_person_facts(
        make_fact(1, fte="0.50"),
        make_fact(1, fte="0.50"),
        make_fact(2, fte="0.25"),
        make_fact(4),
    )
    expected = {
        1: (1, "initial", YESTERDAY),
        2: (Decimal("0.25"), "updated", TODAY),
        3: (1, "deleted", TODAY),
        4: (1, "inserted", TODAY),
    }
    for day in (TODAY, tomorrow):
        merges.merge_current_fte(table, facts_to_weights(run_df), day)
        assert read_state() == expected
    merges.merge_current_fte(
        table,
        facts_to_weights(run_df.union(make_null_person_facts(make_fact(3)))),
        tomorrow,
    )
    assert read_state() == {**expected, 3: (1, "inserted", tomorrow)}
