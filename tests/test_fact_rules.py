"""Tests for the fact matching rules.

Each case applies one change to a baseline of one child booked on three Mondays.
"""

from datetime import datetime
from decimal import Decimal

import pytest

from slotbook.plans.daily import daily_fte
from slotbook.plans.stages import facts
from slotbook.plans.weighted import fact_days, fact_periods
from tests.support import (
    JANUARY,
    ONE_CHILD_ROWS,
    row_multiset,
    executed_plan,
    make_fact,
    jan,
    make_one_child_tables,
)


def valid(start, end):
    return {"schedules": [(1, 1, 10, "A", start, end)]}


def slots(*time_ranges, day=1, tenant="A"):
    return {"schedule_detail": [(1, tenant, day, *minutes) for minutes in time_ranges]}


def calendar_with_labels(day, *labels):
    other_days = [row for row in JANUARY if row[0] != jan(day)]
    return {"calendar_days": other_days + [(jan(day), 0, label) for label in labels]}


# Each case is (table overrides, expected fact count, expected total FTE).
RULE_CASES = {
    "an open end gives nothing": (valid(jan(1), None), 0, "0"),
    "reversed bounds give nothing": (valid(jan(22), jan(15)), 0, "0"),
    "a start at 08:00 misses that day": (valid(jan(1, 8), jan(15)), 2, "2"),
    "a far end stops with the calendar": (
        valid(jan(1), datetime(9999, 12, 31)),
        5,
        "5",
    ),
    "day 7 is Sunday": (slots((480, 960), day=7), 2, "2"),
    "day 0 is no day": (slots((480, 960), day=0), 0, "0"),
    "a lower-case label does not count": (calendar_with_labels(8, "lundi"), 2, "2"),
    "a missing day is lost": (calendar_with_labels(8), 2, "2"),
    "a repeated day counts twice": (calendar_with_labels(8, "LUNDI", "LUNDI"), 4, "4"),
    "a wrong label is trusted": (calendar_with_labels(9, "LUNDI"), 4, "4"),
    "a shared band edge matches twice": (slots((480, 660)), 6, "2.25"),
    "a gap in the bands drops the slot": (slots((480, 915)), 0, "0"),
    "overnight hours are negative": (slots((480, 60)), 0, "0"),
    "hours are not rounded": (slots((480, 781)), 3, "2.25"),
    "a split day is banded per slot": (slots((480, 660), (780, 1020)), 9, "3.75"),
    "a second enrollment doubles": (
        {"enrollment": ONE_CHILD_ROWS["enrollment"] * 2},
        6,
        "6",
    ),
    "an expired enrollment still counts": (
        {"enrollment": [(10, "A", datetime(2023, 1, 1), datetime(2023, 12, 31))]},
        3,
        "3",
    ),
    "no type row drops the child": ({"type_codes": []}, 0, "0"),
    "a second type row doubles": ({"type_codes": [(10, "A")] * 2}, 6, "6"),
    "a school id in two tenants doubles": (
        {"schools": [(1, "S1", "First", "A"), (1, "X", "Other", "B")]},
        6,
        "6",
    ),
    "another tenant's slot does not match": (slots((480, 960), tenant="B"), 0, "0"),
}


def test_validity_bounds_are_inclusive(spark):
    assert row_multiset(daily_fte(spark, make_one_child_tables(spark))) == row_multiset(
        [make_fact(1), make_fact(8), make_fact(15)]
    )


@pytest.mark.parametrize(("change", "rows", "fte"), RULE_CASES.values(), ids=RULE_CASES)
def test_rule_produces_expected_row_count_and_fte(spark, change, rows, fte):
    result = daily_fte(spark, make_one_child_tables(spark, **change)).collect()
    assert (len(result), sum(row.fte for row in result)) == (rows, Decimal(fte))


@pytest.mark.parametrize("plan", [facts, fact_days, fact_periods])
def test_fte_overflow_raises_only_when_assigned_to_a_fact(spark, plan):
    def run(day):
        two_slots = [(1, "A", 1, 480, 960), (1, "A", day, 480, 540)]
        tables = make_one_child_tables(
            spark,
            **valid(jan(1), jan(2)),
            schedule_detail=two_slots,
            fte_bands=[(8.0, 8.0, 9.994), (1.0, 1.0, 9.995)],
        )
        return plan(tables).collect()

    assert len(run(day=3)) == 1
    with pytest.raises(Exception, match="fte does not fit"):
        run(day=2)


def test_unused_columns_are_pruned(spark, sample_folder):
    plan = executed_plan(daily_fte(spark, sample_folder))
    assert not any(
        name in plan for name in ("school_name", "start_date", "day_of_week")
    )
