import random
from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import bit_count, col, expr
from pyspark.sql.types import VarcharType

from slotbook import schemas
from slotbook.functions.bits import bit_range_mask, highest_bit, lowest_bit
from slotbook.functions.dates import (
    truncate_to_hour,
    run_timestamp_literal,
    is_run_date,
    to_day,
)
from slotbook.operators import selection
from slotbook.operators.components import component_roots
from slotbook.operators.conversion import cast_all, conform_to_schema
from slotbook.operators.frames import project, repeat_rows, sql_chain, sql_over_frames
from slotbook.operators.intervals import coverage_steps, disjoint_intervals
from slotbook.operators.ordering import head, with_lead
from slotbook.operators.reconcile import reconcile
from slotbook.operators.recurrence import MAX_PERIOD_DAYS, split_shared_days
from slotbook.operators.selection import rows_at, value_at
from tests.support import row_multiset, make_df

intervals = st.lists(
    st.tuples(st.integers(-5, 40), st.integers(1, 6)).map(
        lambda i: (i[0], i[0] + i[1])
    ),
    min_size=8,
)


@given(intervals)
def test_disjoint_intervals_cover_each_point_once(spark, spans):
    df = make_df(spark, "g int, a int, b int", [(None, *span) for span in spans])
    segments = disjoint_intervals(df, ["g"], "a", "b").collect()
    covered = {point for a, b in spans for point in range(a, b)}
    assert sorted(
        point for segment in segments for point in range(segment.a, segment.b)
    ) == sorted(covered)
    assert {s.a for s in segments if s.opens_block} == {
        p for p in covered if p - 1 not in covered
    }


@given(intervals)
def test_coverage_steps_counts_active_intervals(spark, spans):
    df = make_df(spark, "g int, a int, b int", [(1, *span) for span in spans])
    depth = Counter(point for a, b in spans for point in range(a, b))
    expected = [
        (1, point, depth[point])
        for point in range(-5, 50)
        if depth[point] != depth[point - 1]
    ]
    assert row_multiset(coverage_steps(df, ["g"], "a", "b")) == row_multiset(expected)


@given(
    st.lists(
        st.sets(st.integers(0, MAX_PERIOD_DAYS - 1), max_size=9),
        min_size=6,
        max_size=12,
    )
)
def test_split_shared_days_preserves_days_in_equal_or_disjoint_masks(spark, day_sets):
    day_sets = [*day_sets, {0, 7, MAX_PERIOD_DAYS - 1}, {1, 8, MAX_PERIOD_DAYS - 1}]
    input_masks = [sum(1 << day for day in days) for days in day_sets]
    rows = [(None, *row) for row in enumerate(input_masks)]
    periods = make_df(spark, "g int, id int, days long", [*rows, (1, None, 7)])
    result = split_shared_days(periods, ["g"]).collect()
    assert [row.days for row in result if row.g == 1] == [7]
    assert [
        sum(row.days for row in result if row.id == i) for i in range(len(rows))
    ] == input_masks
    output_masks = {row.days for row in result if row.g is None}
    assert all(a == b or not a & b for a in output_masks for b in output_masks)


@given(st.sets(st.tuples(st.integers(0, 2), st.integers(0, 60)), min_size=25))
def test_with_lead_crosses_period_boundaries(spark, rows):
    result = with_lead(
        make_df(spark, "g int, t int", rows),
        ["g"],
        ["t"],
        expr("t DIV 10"),
        "t",
        "next",
    )
    expected = [
        (g, t, min((u for h, u in rows if h == g and u > t), default=None))
        for g, t in rows
    ]
    assert row_multiset(result) == row_multiset(expected)


@pytest.mark.parametrize("sorted_rows", [5000, 200], ids=["sorted", "narrowed"])
def test_rows_at_matches_global_sort(spark, monkeypatch, sorted_rows):
    monkeypatch.setattr(selection, "SORTED_ROWS", sorted_rows)
    rng = random.Random(3)
    rows = [
        (rng.choice(["a", "Z", "é", None]), rng.choice([None, *range(400)]))
        for _ in range(2000)
    ]
    rows += [("a", 7)] * 1000
    ranked = sorted(
        rows, key=lambda r: (r[0] is None, r[0] or "", r[1] is None, r[1] or 0)
    )
    positions = [-1, 0, 1, 900, 901, 2999, 3000]
    result = rows_at(
        make_df(spark, "text string, n int", rows), positions, ["text", "n"]
    )
    assert row_multiset(result) == row_multiset(
        (pos, *ranked[pos]) for pos in positions if 0 <= pos < len(rows)
    )


def test_value_at_and_head_sort_nulls_last(spark):
    df = make_df(spark, "k int, v string", [(None, "z"), (2, None), (1, "a")])
    values = [value_at(df, "v", index, ["k"]).collect() for index in (1, 2, 3)]
    assert values == [[(None,)], [("z",)], []]
    assert head(df, 2, ["k"]).collect() == [(1, "a"), (2, None)]


def test_component_roots_handles_long_path_and_star_graphs(spark):
    path_nodes = random.Random(5).sample(range(200), 200)
    edges = [
        *pairwise(path_nodes),
        *((900, leaf) for leaf in range(500, 800)),
        (1000, 1000),
        (None, 1),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (n, 500) for n in [*range(501, 800), 900]
    ]
    assert row_multiset(
        component_roots(make_df(spark, "a long, b long", edges))
    ) == row_multiset(expected)


def test_repeat_rows_handles_null_non_positive_and_large_counts(spark):
    df = make_df(spark, "n long", [(None,), (-1,), (0,), (1,), (100_000,), (200_001,)])
    counts = repeat_rows(df, "n").groupBy("n").count()
    assert row_multiset(counts) == row_multiset((n, n) for n in (1, 100_000, 200_001))


def test_reconcile_counts_duplicates_and_is_null_safe(spark):
    expected = make_df(spark, "a int, b string", [(1, None)] * 3 + [(2, "x")])
    stored = make_df(spark, "b string, a int", [(None, 1), ("x ", 2)])
    report = reconcile(expected, stored=stored, nothing=stored.limit(0), same=expected)
    assert row_multiset(report) == row_multiset(
        [("stored", 4, 2, 3, 1), ("nothing", 4, 0, 4, 0), ("same", 4, 4, 0, 0)]
    )


TARGET_SCHEMA = schemas.build_schema(
    name=VarcharType(3), fte=schemas.FTE, n=schemas.INT
)


def test_conform_selects_by_name_rounds_half_up_and_counts_characters(spark):
    df = make_df(
        spark, "n string, extra int, FTE double, name string", [("7", 0, 0.125, "été")]
    )
    assert conform_to_schema(df, TARGET_SCHEMA).collect() == [
        ("été", Decimal("0.13"), 7)
    ]
    with pytest.raises(AnalysisException):
        conform_to_schema(df.drop("n"), TARGET_SCHEMA)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("row", [("abc ", 1.0, 1), ("a", 9.995, 1), ("a", 1.0, 2**31)])
def test_conform_raises_on_truncation_or_overflow(spark, configure, ansi, row):
    configure({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(Exception, match="does not fit"):
        conform_to_schema(
            make_df(spark, "name string, fte double, n long", [row]), TARGET_SCHEMA
        ).collect()


def test_conform_casts_double_to_int_only_for_whole_numbers(spark):
    schema = "name string, fte double, N double"
    assert (
        conform_to_schema(make_df(spark, schema, [("a", 1.0, 2.0)]), TARGET_SCHEMA)
        .first()
        .n
        == 2
    )
    with pytest.raises(Exception, match="n does not fit int"):
        conform_to_schema(
            make_df(spark, schema, [("a", 1.0, 1.9)]), TARGET_SCHEMA
        ).collect()


def test_cast_all_parses_numeric_strings(spark):
    df = make_df(spark, "`a b` string, c int, d string", [("0.5", None, "-1e2")])
    assert cast_all(df).collect() == [(0.5, None, -100.0)]


@pytest.mark.parametrize("text", ["0,5", "1d", "2f", "nan", "inf", "0x1p3"])
def test_cast_all_rejects_non_numeric_strings(spark, text):
    with pytest.raises(Exception, match="does not fit double"):
        cast_all(make_df(spark, "a string", [(text,)])).collect()


def test_project_supports_wildcards_and_column_names_with_spaces(spark):
    df = make_df(spark, "a int, `b c` int", [(1, 2)]).alias("p")
    result = project(df, "p.*", rows="b c", **{"a plus": col("a") + 1})
    assert result.first().asDict() == {"a": 1, "b c": 2, "rows": 2, "a plus": 2}


def test_sql_chain_resolves_earlier_results_case_insensitively(spark):
    statements = {
        "Doubled": "SELECT N * 2 AS `twice n`, '{braces}' AS text FROM NUMBERS -- a comment",
        "numbers": "SELECT `TWICE N` + n, text FROM doubled JOIN Numbers ON `twice n` = n * 2;",
    }
    result = sql_chain(spark, statements, {"Numbers": make_df(spark, "n int", [(2,)])})
    assert result.collect() == [(6, "{braces}")]


def test_sql_over_frames_leaves_temp_views_unchanged(spark):
    spark.range(5).createOrReplaceTempView("mine")
    frames = {"mine": spark.range(1), "passing": spark.range(2)}
    assert sql_over_frames(spark, "SELECT * FROM mine", **frames).count() == 1
    with pytest.raises(AnalysisException):
        sql_over_frames(spark, "SELECT absent FROM passing", **frames)
    assert spark.table("mine").count() == 5
    assert not spark.catalog.tableExists("passing")


def test_sql_over_frames_does_not_unpersist_cached_dataframes(spark):
    input_df = spark.range(31).cache()
    shadowed_df = spark.range(32).cache()
    shadowed_df.createOrReplaceTempView("held")
    assert sql_over_frames(spark, "SELECT * FROM held", held=input_df).count() == 31
    assert input_df.storageLevel.useMemory and shadowed_df.storageLevel.useMemory
    spark.catalog.clearCache()


def test_timestamp_functions_ignore_session_dst_gap(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 5)
    ts_col = run_timestamp_literal(dst_gap_ts)
    row = (
        spark.range(1)
        .select(
            ts_col, truncate_to_hour(ts_col), is_run_date(to_day(ts_col), dst_gap_ts)
        )
        .first()
    )
    assert row == (dst_gap_ts, datetime(2024, 3, 10, 2), True)


def test_to_day_returns_null_for_invalid_date_string(spark):
    df = make_df(spark, "t string", [("2024-01-05 23:59:59",), ("soon",)])
    assert [str(row[0]) for row in df.select(to_day("t")).collect()] == [
        "2024-01-05",
        "None",
    ]


def test_bitmasks_support_positions_up_to_62(spark):
    spans = make_df(spark, "a int, b int", [(0, 0), (0, 62), (62, 62), (3, 9)])
    mask = bit_range_mask(col("a"), col("b"))
    result = spans.select(lowest_bit(mask), highest_bit(mask), bit_count(mask))
    assert row_multiset(result) == row_multiset(
        [(0, 0, 1), (0, 62, 63), (62, 62, 1), (3, 9, 7)]
    )
