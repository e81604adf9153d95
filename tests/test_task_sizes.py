"""Test that partition count, not partition size, grows with the input without changing results."""

import re
from decimal import Decimal

import pytest

from slotbook import schemas
from slotbook.audits import calendar
from slotbook.definitions import load_sql_definition
from slotbook.jobs import merges
from slotbook.operators import grouping, joins
from slotbook.plans import variants, weighted
from slotbook.reports import occupancy, schools
from slotbook.sinks.parquet import ParquetTable
from slotbook.streaming.edits import school_totals_table
from tests.support import (
    TODAY,
    YESTERDAY,
    assert_matches_sql,
    assert_scalable_plan,
    row_multiset,
    executed_plan,
    make_fact,
    make_df,
    jan,
    make_one_child_tables,
)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Lower ``ROWS_PER_TASK`` so the test tables are treated as large."""
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 100)


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame written during the test."""
    plans, df_class = [], type(spark.range(0))
    get_writer = df_class.write.fget

    def write_spy(df):
        plans.append(executed_plan(df))
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    return plans


def get_fixed_shuffle_keys(*plans: str) -> list[set[str]]:
    """Return the keys, excluding ``source_db``, of each shuffle that AQE cannot coalesce."""
    shuffles = re.findall(
        r"hashpartitioning\((.*)\), REPARTITION_BY_NUM", "\n".join(plans)
    )
    return [set(re.findall(r"(\w+)#", keys)) - {"source_db"} for keys in shuffles]


def get_checked_plan(spark, query, input_dir: str) -> str:
    result = query(spark, input_dir)
    assert_matches_sql(result, load_sql_definition(query.__name__), input_dir)
    assert_scalable_plan(result)
    return executed_plan(result)


def test_partition_count_scales_with_row_count(spark, configure):
    assert [
        grouping.estimate_partition_count(spark.range(n), 2) for n in (0, 500, 5000)
    ] == [0, 10, 100]
    assert grouping.estimate_partition_count(spark.range(50_000)) == 200
    configure({"spark.sql.shuffle.partitions": "1000"})
    assert grouping.estimate_partition_count(spark.range(50_000)) == 500


def test_transform_by_key_is_exact_and_avoids_hot_key_skew(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 2000)
    df = spark.range(30_000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, -1, nullif(id % 1000, 7)) AS key", "id"
    )
    sums = grouping.transform_by_key(
        df, ["key"], lambda subset_df: subset_df.groupBy("key").sum("id")
    )
    assert row_multiset(sums) == row_multiset(df.groupBy("key").sum("id"))
    partition_assignments = grouping.transform_by_key(
        df,
        ["key"],
        lambda subset_df: subset_df.selectExpr("key <=> -1", "spark_partition_id()"),
    )
    assert max(row_multiset(partition_assignments).values()) < 3000


def test_peak_occupancy_repartitions_every_sweep_line_pass(spark, awkward_folder):
    keys = get_fixed_shuffle_keys(
        get_checked_plan(spark, occupancy.school_peak_occupancy, awkward_folder)
    )
    assert {"schedule_key_id"} in keys and {"school_id", "first_day"} in keys
    assert {"school_id", "person_id", "period_start"} in keys


def test_child_day_fte_repartitions_by_schedule_and_child_period(spark, awkward_folder):
    keys = get_fixed_shuffle_keys(
        get_checked_plan(spark, variants.child_day_fte, awkward_folder)
    )
    assert {"schedule_key_id"} in keys and {
        "school_id",
        "person_id",
        "period_start",
    } in keys


def test_half_hour_occupancy_merges_overlaps_without_shuffling_by_date(
    spark, monkeypatch
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 50_000)
    overlapping_slots = [(1, "A", 1, 480, 520), (1, "A", 1, 500, 540)]
    children = [(10, person, 1) for person in range(5000)]
    tables = make_one_child_tables(
        spark, child_school=children, schedule_detail=overlapping_slots
    )
    result = occupancy.occupancy_by_half_hour(spark, tables)
    assert row_multiset(result) == row_multiset(
        [("A", 1, 1, start, 15_000, 3, 5000.0) for start in (480, 510)]
    )
    assert not re.search(
        r"Exchange hashpartitioning.*service_date", executed_plan(result)
    )


def test_repartitioned_half_hour_occupancy_matches_sql_on_edge_cases(
    spark, awkward_folder
):
    plan = get_checked_plan(spark, occupancy.occupancy_by_half_hour, awkward_folder)
    assert {"school_id", "person_id"} in get_fixed_shuffle_keys(plan)


def test_school_totals_merge_large_change_log_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    def make_totals(counts_by_school: dict[int, int]):
        base_schema = (
            "source_db string, school_id long, service_date date, fact_rows long"
        )
        rows = [
            ("A", school, TODAY, n, Decimal(n) / 2)
            for school, n in counts_by_school.items()
        ]
        return make_df(spark, f"{base_schema}, fte_sum decimal(18,2)", rows)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    table = school_totals_table(spark, str(tmp_path / "totals"))
    table.start(make_totals({1: 4, 2: 4, 3: 4}))
    table.record(make_totals({2: -4, 3: 1, 4: 2}))
    table.record(make_totals({3: -2}))
    result = table.read()
    assert row_multiset(result) == row_multiset(make_totals({1: 4, 3: 3, 4: 2}))
    assert executed_plan(result).count("Exchange") == 1


def test_prefilter_drops_most_rows_when_batch_is_too_large_to_broadcast(spark):
    batch_df = spark.range(200_000).selectExpr("int(id * 10) AS id")
    filtered_df = joins.narrowed(spark.range(2_000_000), batch_df, ["id"], 200_000)
    assert filtered_df.where("id % 10 = 0").count() == 200_000
    assert filtered_df.count() < 300_000


def test_merge_current_fte_repartitions_by_child(spark, tmp_path, written_plans):
    table = ParquetTable(spark, tmp_path / "current")
    snapshot_df = make_df(
        spark, schemas.FACTS, [make_fact(1), make_fact(2), make_fact(8, fte="0.50")]
    )
    merges.start_current_fte(table, snapshot_df, YESTERDAY)
    children = [(10, person, 1) for person in (*range(100, 140), None, None)]
    run_df = weighted.fact_days(make_one_child_tables(spark, child_school=children))
    merges.merge_current_fte(table, run_df, TODAY)
    assert row_multiset(
        table.read().select("fte_sum", "last_action", "changed_on")
    ) == {
        (1, "initial", YESTERDAY): 1,
        (1, "deleted", TODAY): 1,
        (1, "updated", TODAY): 1,
        (1, "inserted", TODAY): 118,
        (2, "inserted", TODAY): 3,
    }
    assert {"school_id", "person_id"} in get_fixed_shuffle_keys(*written_plans)


@pytest.mark.parametrize(
    "key", ["id % 1000", "if(id % 3 = 0, 1, nullif(id % 1000, 7))"]
)
def test_sized_join_matches_inner_join_and_avoids_skew(spark, monkeypatch, key):
    def duplicate_rows(df):
        return df.selectExpr("*", "explode(array(1, 2)) AS half")

    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 4000)
    left_df = spark.range(30_000, numPartitions=10).selectExpr(f"{key} AS key", "id")
    right_df = spark.range(1002).selectExpr(
        "int(nullif(id % 1000, 9)) AS key", "id AS tag"
    )
    joined_df = joins.sized_join(left_df, right_df, ["key"], 2, duplicate_rows)
    assert row_multiset(joined_df) == row_multiset(
        duplicate_rows(left_df).join(right_df, "key")
    )
    partition_sizes = row_multiset(
        joined_df.selectExpr("spark_partition_id()")
    ).values()
    assert (
        len(partition_sizes) >= 15 and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_slot_period_join_repartitions_by_schedule_key(spark, awkward_folder):
    plan = get_checked_plan(spark, variants.child_day_fte, awkward_folder)
    assert [keys - {"_lane"} for keys in get_fixed_shuffle_keys(plan)].count(
        {"schedule_key_id"}
    ) == 3


def make_multi_child_tables(spark, school_ids: list[int]):
    """Build test tables with one child per entry in ``school_ids``, each with its own schedule."""
    ids = range(len(school_ids))
    return make_one_child_tables(
        spark,
        schools=[(school, "S", "School", "A") for school in set(school_ids)],
        child_school=[(n, n, school) for n, school in enumerate(school_ids)],
        type_codes=[(n, "A") for n in ids],
        enrollment=[(n, "A", jan(1), None) for n in ids],
        schedules=[(n, 1, n, "A", jan(1), jan(15)) for n in ids],
        schedule_detail=[(n, "A", 1, 480, 960) for n in ids],
    )


def test_repartitioning_colocates_small_groups_and_splits_hot_key(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 3000)
    df = spark.range(30_000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, NULL, id % 1000) AS k"
    )
    repartitioned_df = grouping.gathered(df, ["k"], df)
    assert row_multiset(repartitioned_df) == row_multiset(df)
    key_partition_counts = row_multiset(
        repartitioned_df.selectExpr("k", "spark_partition_id()")
    )
    assert sum(key is not None for key, _ in key_partition_counts) == 1000
    assert max(key_partition_counts.values()) <= 5000


def test_school_fte_trend_aggregates_without_shuffling_by_date(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 50_000)
    result = schools.school_fte_trend(
        spark, make_multi_child_tables(spark, [*range(100)] * 50)
    )
    assert row_multiset(row[:4] for row in result.collect()) == row_multiset(
        ("A", school, jan(day).date(), 50 * (day % 7 == 1))
        for school in range(100)
        for day in range(1, 16)
    )
    assert not re.search(r"Exchange .*(service_date|REBALANCE)", executed_plan(result))


@pytest.mark.parametrize("at_first_school", [50, 5000])
def test_school_daily_fte_repartitions_by_school(spark, monkeypatch, at_first_school):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 50_000)
    school_sizes = dict.fromkeys(range(100), 50) | {0: at_first_school}
    tables = make_multi_child_tables(
        spark, [school for school, n in school_sizes.items() for _ in range(n)]
    )
    result = schools.school_daily_fte(spark, tables)
    mondays = [jan(day).date() for day in (1, 8, 15)]
    expected = [
        ("A", school, day, n, n, n)
        for school, n in school_sizes.items()
        for day in mondays
    ]
    assert row_multiset(result) == row_multiset(expected)
    assert {"school_id"} in get_fixed_shuffle_keys(executed_plan(result))
