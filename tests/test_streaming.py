"""Test that each stream produces complete output after a mid-batch failure and restart."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from slotbook import schemas
from slotbook.plans.edits import edited_schedules
from slotbook.reports.schools import school_daily_fte
from slotbook.scratch import materialize
from slotbook.sinks.parquet import ParquetTable
from slotbook.sinks.publishing import CommitLog
from slotbook.sources.tables import Tables
from slotbook.streaming.edits import ChangeWindows, ScheduleVersions, SchoolDayTotals
from slotbook.streaming.exports import stream_exports
from slotbook.streaming.feed import Feed
from slotbook.streaming.slots import stream_facts
from tests.support import (
    RUN_TS,
    make_arrow_table,
    row_multiset,
    edit,
    make_fact,
    make_df,
    jan,
    make_one_child_tables,
)


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return Feed(str(tmp_path / "feed"), str(tmp_path / "progress"), files_per_batch=1)


def write_feed_batches(feed, schema, *batches):
    for index, rows in enumerate(batches):
        pq.write_table(make_arrow_table(schema, rows), f"{feed.folder}/{index}.parquet")


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Return a runner that fails a stream after its nth commit, then reruns it to completion."""

    def run(start_query, writes: int) -> None:
        publish = CommitLog.publish
        commit_counter = count(1)

        def publish_then_fail(commit_log, base, content):
            publish(commit_log, base, content)
            if next(commit_counter) == writes:
                raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch:
            patch.setattr(CommitLog, "publish", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_stream_facts_keeps_duplicate_slots_and_is_idempotent_on_replay(
    spark, feed, tmp_path, run_with_a_stop
):
    monday_slot = (1, "A", 1, 480, 960)
    write_feed_batches(
        feed,
        schemas.SLOTS,
        [monday_slot, (None,) * 5],
        [monday_slot, (1, "A", 2, 480, 960)],
    )
    facts = ParquetTable(spark, tmp_path / "facts")
    run_with_a_stop(
        lambda: stream_facts(spark, feed, make_one_child_tables(spark), facts, RUN_TS),
        writes=2,
    )
    assert row_multiset(facts.read()) == row_multiset(
        make_fact(day) for day in (1, 8, 15, 1, 8, 15, 2, 9)
    )


def test_export_files_are_ingested_exactly_once(spark, feed, tmp_path, run_with_a_stop):
    # The export rows, including the malformed ones, are synthetic test data.
    Path(feed.folder, "a.csv").write_text(
        "HoursWorked\n8\n3\n7.25\n\n7,5\nHoursWorked\n"
    )
    Path(feed.folder, "b.csv").write_text("HoursWorked\n")
    slots, quarantine, ledger = (ParquetTable(spark, tmp_path / name) for name in "sql")
    bands = make_one_child_tables(spark).fte_bands
    run_with_a_stop(
        lambda: stream_exports(spark, feed, bands, slots, quarantine, ledger), writes=2
    )
    assert row_multiset(ledger.read()) == row_multiset(
        [("a.csv", 3, 2, 1, 1.25), ("b.csv", 0, 0, 0, 0.0)]
    )
    assert (slots.read().count(), quarantine.read().count()) == (3, 2)


def test_stream_exports_rejects_hidden_files(spark, feed, tmp_path):
    Path(feed.folder, "_north.csv").write_text("HoursWorked\n8\n")
    outputs = (ParquetTable(spark, tmp_path / name) for name in "sql")
    with pytest.raises(ValueError, match="_north.csv"):
        stream_exports(spark, feed, make_one_child_tables(spark).fte_bands, *outputs)


def test_version_history_orders_late_edits_by_event_time(
    spark, feed, tmp_path, run_with_a_stop
):
    first_batch = [
        edit(1, "I", 0, 1),
        edit(4, "D", 200, 1),
        edit(5, "U", 300, 1),
        edit(6, "U", 0, None),
    ]
    write_feed_batches(
        feed,
        schemas.CHANGES,
        first_batch,
        [edit(3, "U", 90, 1), edit(2, "U", 90, 1), first_batch[0]],
    )
    history = ScheduleVersions(spark, tmp_path / "versions")
    run_with_a_stop(lambda: history.follow(feed), writes=1)
    valid_to_offsets = {
        row.change_id: row.valid_to and row.valid_to - RUN_TS
        for row in history.read().collect()
    }
    minute = timedelta(minutes=1)
    assert valid_to_offsets == {
        1: 90 * minute,
        2: 90 * minute,
        3: 200 * minute,
        5: None,
    }


@pytest.mark.parametrize("writes", [1, 2])
def test_edits_are_counted_once_in_hourly_event_time_windows(
    spark, feed, tmp_path, run_with_a_stop, writes
):
    def delay_arrival(change, minutes):
        return *change[:3], change[2] + timedelta(minutes=minutes), *change[4:]

    first_batch = [edit(1, "U", 0, 1), edit(1, "U", 0, 1), edit(2, "D", 30, None)]
    late_batch = [
        first_batch[0],
        delay_arrival(edit(3, "U", 29, 1), 3000),
        delay_arrival(edit(4, "d", 1, 2), 60),
    ]
    write_feed_batches(feed, schemas.CHANGES, first_batch, late_batch)
    windows = ChangeWindows(spark, tmp_path / "windows")
    run_with_a_stop(lambda: windows.follow(feed), writes)
    assert row_multiset(windows.read()) == row_multiset(
        [
            ("A", datetime(2024, 2, 1, 2), 3, 0, 1, 2),
            ("A", datetime(2024, 2, 1, 3), 1, 1, 0, 0),
        ]
    )


@pytest.mark.parametrize("writes", [1, 2])
def test_streamed_school_totals_match_full_recompute(
    spark, awkward_folder, feed, tmp_path, run_with_a_stop, writes
):
    tables = Tables.from_folder(spark, awkward_folder)
    changes = tables.schedule_changes.collect()
    random.Random(writes).shuffle(changes)
    write_feed_batches(feed, schemas.CHANGES, changes[:90], changes[70:])
    totals = SchoolDayTotals(spark, tmp_path / "totals", tables)
    run_with_a_stop(lambda: totals.follow(feed), writes)
    edited_tables = tables.replace(
        schedules=edited_schedules(tables.schedules, tables.schedule_changes)
    )
    assert row_multiset(totals.read()) == row_multiset(
        school_daily_fte(spark, edited_tables).drop("children")
    )


def test_noop_edit_still_supersedes_older_edits(spark, tmp_path):
    totals = SchoolDayTotals(spark, tmp_path / "totals", make_one_child_tables(spark))
    before = row_multiset(totals.read())
    for change in (edit(2, "U", 9, 1, last_day=15), edit(1, "D", 0, 1)):
        totals.update(make_df(spark, schemas.CHANGES, [change]))
    assert row_multiset(totals.read()) == before != Counter()
    totals.update(make_df(spark, schemas.CHANGES, [edit(3, "D", 10, 1)]))
    assert totals.read().isEmpty()


@pytest.fixture
def many_children(spark, configure):
    """Scale ``make_one_child_tables`` to 1,000 children and disable automatic broadcast joins."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ids = range(1, 1001)
    tables = make_one_child_tables(
        spark,
        child_school=[(10 * i, 100 * i, 1) for i in ids],
        type_codes=[(10 * i, "A") for i in ids],
        enrollment=[(10 * i, "A", jan(1), None) for i in ids],
        schedules=[(i, 1, 10 * i, "A", jan(1), jan(15)) for i in ids],
        schedule_detail=[(i, "A", 1, 480, 960) for i in ids],
    )
    return Tables(lambda name: materialize(tables[name], name))


def get_shuffle_rows_by_stage(spark) -> dict[int, int]:
    """Return the number of shuffle records written by each recent stage, keyed by stage ID."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore().stageList(None, False, False, no_quantiles, []).take(150)
    )
    recent_stages = (stages.apply(i) for i in range(stages.size()))
    return {stage.stageId(): stage.shuffleWriteRecords() for stage in recent_stages}


def count_shuffled_rows(spark, action) -> int:
    last_stage_id = max(get_shuffle_rows_by_stage(spark))
    action()
    return sum(
        row_count
        for stage_id, row_count in get_shuffle_rows_by_stage(spark).items()
        if stage_id > last_stage_id
    )


def test_small_slot_batch_does_not_shuffle_static_tables(
    spark, many_children, feed, tmp_path
):
    facts = ParquetTable(spark, tmp_path / "facts")
    polling_feed = Feed(feed.folder, feed.checkpoint, poll_every="100 milliseconds")
    query = stream_facts(spark, polling_feed, many_children, facts, RUN_TS)

    def process_one_batch():
        pq.write_table(
            make_arrow_table(schemas.SLOTS, [(1, "A", 1, 480, 960)]), tmp_path / "slot"
        )
        (tmp_path / "slot").rename(Path(feed.folder, "slot.parquet"))
        while facts.read().isEmpty():
            query.processAllAvailable()

    try:
        assert 0 < count_shuffled_rows(spark, process_one_batch) < 500
    finally:
        query.stop()


def test_small_edit_batch_does_not_shuffle_static_tables(
    spark, many_children, tmp_path
):
    totals = SchoolDayTotals(spark, tmp_path / "totals", many_children)
    changes = make_df(spark, schemas.CHANGES, [edit(1, "U", 0, 1)])
    assert 0 < count_shuffled_rows(spark, lambda: totals.update(changes)) < 500
    assert totals.table.log.read(["changes"]).count() == 2
