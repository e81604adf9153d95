from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, spark_partition_id

from slotbook.operators import bands as band_operators
from slotbook.operators import joins
from slotbook.operators.bands import band_join, band_lookup
from slotbook.operators.joins import salted_join, splittable_join, tenant_join
from slotbook.operators.ranges import (
    DateBins,
    date_range_join,
    keyed_range_join,
    matching_bins_by_key,
)
from slotbook.operators.recurrence import (
    expand_validity_days,
    expand_weekly,
    expand_validity_periods,
    filter_matching_weekdays,
)
from slotbook.plans.stages import placed_schedules
from slotbook.plans.weighted import repartition_by_school
from slotbook.sources.tables import Tables
from tests.support import (
    assert_scalable_plan,
    row_multiset,
    executed_plan,
    make_df,
    jan,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
EAGER_SKEW_SPLITS = {
    **NO_BROADCASTS,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.shuffle.targetPostShuffleInputSize": "1k",
}

timestamps = st.one_of(
    st.integers(-60, 60).map(lambda n: datetime(1970, 1, 1) + timedelta(hours=12 * n)),
    st.sampled_from([None, datetime(1900, 1, 1), datetime(9999, 12, 31)]),
)
EDGE_CASE_NUMBERS = [
    None,
    float("nan"),
    float("inf"),
    float("-inf"),
    -30.0,
    0.0,
    0.5,
    3.0,
    3.1,
    24.0,
    99.0,
]
numbers = st.sampled_from(EDGE_CASE_NUMBERS)


def within(low, value, high):
    return None not in (low, value, high) and low <= value <= high


def make_skewed_df(spark, num_rows=60_000):
    """Build a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS n"
    )


def test_tenant_join_matches_on_id_and_exact_tenant(spark):
    left = make_df(
        spark, "id long, source_db string", [(1, "A"), (1, "B"), (1, None), (None, "A")]
    )
    right = make_df(
        spark, "ref long, source_db string", [(1, "A"), (1, "A"), (1, "b"), (1, None)]
    )
    assert row_multiset(tenant_join(left, right, {"id": "ref"})) == row_multiset(
        [(1, "A"), (1, "A")]
    )


@pytest.mark.parametrize(
    "columns", [["key", "n"], ["key"]], ids=["different rows", "exact copies"]
)
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, configure, columns
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed = make_skewed_df(spark).select(columns)
    lookup = make_df(
        spark, "key int, tag string", [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    )
    joined = salted_join(skewed, lookup, ["key"])
    assert row_multiset(joined) == row_multiset(skewed.join(lookup, "key"))
    partition_sizes = [
        row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_skew_join_splits_hot_key_between_two_aggregations(spark, configure):
    configure(EAGER_SKEW_SPLITS)
    df = make_skewed_df(spark).withColumn("key", expr("nullif(key, 7)"))
    joined = splittable_join(df, df.groupBy("key").count(), ["key"])
    totals = joined.groupBy("key").agg(expr("sum(n + count)"))
    assert len(totals.collect()) == 40_000
    assert "skew=true" in executed_plan(totals)


def test_repartition_by_school_splits_skewed_partition(spark, configure):
    configure(EAGER_SKEW_SPLITS)
    df = make_skewed_df(spark).selectExpr(
        "n", "key AS school_id", "string(key % 2) AS source_db"
    )
    totals = repartition_by_school(df).groupBy("source_db", "school_id").sum("n")
    totals.collect()
    assert "skewed" in executed_plan(totals)


def test_placed_schedules_uses_skew_join_for_hot_key(spark, configure):
    configure(EAGER_SKEW_SPLITS)
    ids = spark.range(3000).selectExpr("id", "string(id % 2) AS source_db")
    tables = Tables.from_frames(
        schedules=make_skewed_df(spark).selectExpr(
            "n", "key AS child_school_id", "string(key % 2) AS source_db"
        ),
        enrollment=ids.withColumnRenamed("id", "child_school_id"),
        type_codes=ids.withColumnRenamed("id", "type_id"),
        child_school=ids.selectExpr("id AS child_school_id", "id % 50 AS school_id"),
        schools=ids.selectExpr("id AS school_id"),
    )
    result = placed_schedules(tables)
    assert len(result.collect()) == 22_000
    assert "skew=true" in executed_plan(result)


@given(
    st.lists(st.tuples(timestamps, timestamps), min_size=20),
    st.lists(timestamps, min_size=20),
)
def test_date_range_join_matches_nested_loop(spark, intervals, points):
    left = make_df(
        spark, "`valid from` timestamp_ntz, `valid to` timestamp_ntz", intervals
    )
    right = make_df(spark, "day timestamp_ntz", [(point,) for point in points])
    expected = [
        (a, b, point) for a, b in intervals for point in points if within(a, point, b)
    ]
    assert row_multiset(
        date_range_join(left, right, "valid from", "valid to", "day")
    ) == row_multiset(expected)


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10**6, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_dates_are_broadcast_only_below_size_threshold(
    spark, configure, monkeypatch, limit, strategy
):
    configure(NO_BROADCASTS)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    intervals = make_df(spark, "a date, b date", [(jan(2).date(), jan(9).date())])
    dates = make_df(spark, "day timestamp_ntz", [(jan(day),) for day in range(1, 20)])
    joined = date_range_join(intervals, dates, "a", "b", "day")
    assert len(joined.collect()) == 8
    assert strategy in executed_plan(joined)


def test_sentinel_dates_do_not_inflate_bin_count(spark):
    sentinels = [datetime(1900, 1, 1), datetime(9999, 12, 31)]
    dates = make_df(
        spark, "day timestamp_ntz", [(day,) for day in [*sentinels, jan(1), jan(8)]]
    )
    unbounded = make_df(spark, "a timestamp_ntz, b timestamp_ntz", [sentinels])
    assert DateBins.of(dates, "day", 7).explode(unbounded, "a", "b", "bin").count() == 4


def test_outlier_dates_add_one_bin_each_and_none_for_other_keys(spark):
    outliers = [(year, datetime(year, 1, 1)) for year in range(3000, 8000, 100)]
    dates = make_df(
        spark, "k int, day timestamp_ntz", [*outliers, (1, jan(1)), (1, jan(8))]
    )
    unbounded = make_df(
        spark, "k int, a timestamp_ntz, b timestamp_ntz", [(1, jan(2), datetime.max)]
    )
    assert (
        DateBins.of(dates, "day", 7).explode(unbounded, "a", "b", "bin").count() == 52
    )
    assert (
        matching_bins_by_key(unbounded, dates, "a", "b", "day", ["k"], 7).count() == 2
    )
    joined = keyed_range_join(unbounded, dates, "a", "b", "day", ["k"])
    assert joined.select("day").collect() == [(jan(8),)]


@pytest.mark.parametrize("length", [None, 1, 62])
@given(
    st.lists(st.tuples(timestamps, timestamps), min_size=15),
    st.lists(
        st.tuples(timestamps, st.sampled_from(["LUNDI", "DIMANCHE", "lundi"])),
        min_size=30,
    ),
)
def test_period_bitmasks_match_daily_expansion(spark, length, ranges, days):
    schedules = make_df(
        spark, "applies_from timestamp_ntz, applies_to timestamp_ntz", ranges
    )
    calendar = make_df(spark, "cal_date timestamp_ntz, day_name string", days)
    unpacked = [
        (
            row.applies_from,
            row.applies_to,
            row.period_start + timedelta(offset),
            weekday,
        )
        for row in expand_validity_periods(schedules, calendar, length).collect()
        for weekday in range(1, 8)
        for offset in range(63)
        for _ in range((row[f"days_{weekday}"] >> offset & 1) * row.calendar_copies)
    ]
    assert row_multiset(unpacked) == row_multiset(
        expand_validity_days(schedules, calendar).drop("cal_date")
    )


def test_supports_custom_weekday_names(spark):
    names = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
    calendar = make_df(
        spark,
        "cal_date timestamp_ntz, day_name string",
        [(jan(1), "Mon"), (jan(2), "Tue")],
    )
    slots = make_df(
        spark,
        "day_number int, applies_from timestamp_ntz, applies_to timestamp_ntz",
        [(2, jan(1), jan(7))],
    )
    assert row_multiset(expand_weekly(slots, calendar, names)) == row_multiset(
        [(2, jan(1), jan(7), jan(2), "Tue")]
    )
    pairs = make_df(
        spark, "n int, label string", [(7, "Sun"), (7, "sun"), (0, "x"), (None, None)]
    )
    assert row_multiset(
        filter_matching_weekdays(pairs, "n", "label", names)
    ) == row_multiset([(7, "Sun")])


@pytest.mark.parametrize("inline_limit", [100, 0], ids=["inline", "joined"])
@given(
    bands=st.lists(
        st.tuples(numbers, numbers, st.sampled_from([0.5, 1.0, None])), min_size=12
    )
)
def test_band_operators_match_nested_loop(spark, monkeypatch, inline_limit, bands):
    monkeypatch.setattr(band_operators, "INLINE_BANDS", inline_limit)
    values = [*EDGE_CASE_NUMBERS, 1.0, 3.0, 3.05, 50.0]
    df = make_df(spark, "hours_worked double", [(value,) for value in values])
    bands_df = make_df(spark, "min_hours double, max_hours double, fte double", bands)

    def find_matching_ftes(value):
        matches = [band for band in bands if within(band[0], value, band[1])]
        return [
            b[2]
            for b in sorted(
                matches, key=lambda b: (b[0], b[1], b[2] is None, b[2] or 0)
            )
        ]

    joined = band_join(df, bands_df)
    looked_up = band_lookup(df, bands_df)
    assert row_multiset(joined) == row_multiset(
        (value, fte) for value in values for fte in find_matching_ftes(value)
    )
    assert row_multiset(looked_up) == row_multiset(
        (value, [*find_matching_ftes(value), None][0]) for value in values
    )
    assert_scalable_plan(joined)
    assert_scalable_plan(looked_up)


def test_band_lookup_keeps_all_rows_when_bands_are_empty(spark):
    df = make_df(spark, "hours_worked double", [(1.0,), (None,)])
    empty_bands = make_df(spark, "min_hours double, max_hours double, fte double", [])
    assert row_multiset(band_lookup(df, empty_bands)) == row_multiset(
        [(1.0, None), (None, None)]
    )
    assert band_join(df, empty_bands).isEmpty()


def test_band_join_preserves_payload_column_names_and_values(spark):
    payload = ('it\'s "é"', datetime(2024, 3, 10, 2, 30, 0, 123456), float("inf"))
    bands = make_df(
        spark,
        "`a b` int, c int, `x.y` string, t timestamp_ntz, d double",
        [(1, 2, *payload)],
    )
    joined = band_join(
        make_df(spark, "`v w` int", [(2,)]), bands, "v w", "a b", "c", ["x.y", "t", "d"]
    )
    assert joined.columns == ["v w", "x.y", "t", "d"]
    assert row_multiset(joined) == row_multiset([(2, *payload)])


@pytest.mark.parametrize("most_listed", [512, 0], ids=["listed", "joined"])
@pytest.mark.parametrize(
    "wanted", [[], [(None, None)], [(1, "l'A"), (1, "l'A"), (2, None)]]
)
def test_key_filter_keeps_all_matching_rows(spark, monkeypatch, most_listed, wanted):
    monkeypatch.setattr(joins, "_MOST_LISTED_KEYS", most_listed)
    rows = [(1, "l'A"), (1, "l'A"), (1, "B"), (2, None), (3, "l'A"), (None, None)]
    df, keys_df = (
        make_df(spark, "id long, tenant string", side) for side in (rows, wanted)
    )
    filtered = joins.narrowed(df, keys_df, ["id", "tenant"], len(wanted))
    assert row_multiset(filtered) == row_multiset(
        row for row in rows if row in wanted and None not in row
    )


def test_small_key_set_is_pushed_down_to_scan(spark, sample_folder):
    slots = Tables.from_folder(spark, sample_folder).schedule_detail
    keys_df = make_df(spark, "schedule_key_id long", [(7,), (11,)])
    plan = executed_plan(joins.narrowed(slots, keys_df, ["schedule_key_id"], 2))
    assert "PushedFilters: [In(schedule_key_id, [11,7])]" in plan and "Join" not in plan
