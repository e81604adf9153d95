"""Evaluate models and sketches against held-out ground truth."""

from datetime import date, datetime

import duckdb
import numpy as np
import pandas as pd
import pytest

from slotbook import schemas
from slotbook.definitions import load_sql_definition
from slotbook.models.forecast import school_fte_forecast
from slotbook.models.imputation import slot_end_imputation
from slotbook.models.leavers import early_leaver_risk
from slotbook.models.patterns import weekly_pattern_clusters
from slotbook.plans.presence import WEEKDAY_MINUTES
from slotbook.reports.summaries import approx_children_served
from slotbook.sources.tables import Tables
from tests.support import row_multiset, jan, make_one_child_tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def exact(folder):
    """Return a function that runs DuckDB SQL on the sample tables and the derived ``facts``."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    connection.sql(load_sql_definition("daily_fte")).create("facts")
    return lambda sql: connection.sql(sql).fetchall()


def test_forecast_does_not_use_future_data(spark):
    def run_forecast(last_day):
        tables = make_one_child_tables(
            spark, schedules=[(1, 1, 10, "A", jan(1), jan(last_day))]
        )
        forecast = school_fte_forecast(spark, tables, run_ts=jan(22), days=2)
        return [row[3:] for row in forecast.orderBy("service_date").collect()]

    assert run_forecast(last_day=21) == [(0, 1.0), (0, 0.0)]
    assert run_forecast(last_day=31) == [(1, 1.0), (0, 0.0)]


def test_early_leavers_get_higher_risk_scores(spark, folder):
    pdf = pd.DataFrame(
        row.asDict() for row in early_leaver_risk(spark, folder).collect()
    )
    leaver_risk = pdf.risk[pdf.left_early].to_numpy()
    stayer_risk = pdf.risk[~pdf.left_early].to_numpy()
    assert len(pdf) >= 500 and pdf.risk.between(0, 1).all()
    assert (np.sign(leaver_risk[:, None] - stayer_risk).mean() + 1) / 2 >= 0.62


def test_left_early_requires_non_null_end_dates_within_90_days(spark):
    enrollment = [
        (1, "A", jan(1, 8), datetime(2024, 3, 31, 7)),
        (2, "A", jan(1, 8), datetime(2024, 3, 31, 8)),
        (3, "A", jan(1), jan(5)),
        (3, "A", jan(9), None),
        (4, "A", None, jan(5)),
        (5, None, jan(1), jan(5)),
    ]
    result = early_leaver_risk(
        spark, make_one_child_tables(spark, enrollment=enrollment)
    )
    assert row_multiset(
        result.select("child_school_id", "left_early", "risk")
    ) == row_multiset([(1, True, 0.5), (2, False, 0.5), (3, False, 0.5)])


def test_six_clusters_explain_most_of_the_variance(spark, folder):
    pdf = pd.DataFrame(
        row.asDict() for row in weekly_pattern_clusters(spark, folder).collect()
    )
    minutes = pdf[list(WEEKDAY_MINUTES)]
    inertia = (
        ((minutes - minutes.groupby(pdf.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(pdf.cluster_id) == set(range(6))
    assert inertia <= 0.45 * ((minutes - minutes.mean()) ** 2).to_numpy().sum()
    assert pdf.groupby(list(WEEKDAY_MINUTES)).cluster_id.nunique().max() == 1


def test_weekday_minutes_match_brute_force(spark, awkward_folder):
    covered_minutes = {}
    for slot in (
        Tables.from_folder(spark, awkward_folder).schedule_detail.dropna().collect()
    ):
        if 1 <= slot.day_number <= 7 and 0 <= slot.in_minute < slot.out_minute <= 1440:
            week = covered_minutes.setdefault(
                (slot.source_db, slot.schedule_key_id), [set() for _ in range(7)]
            )
            week[slot.day_number - 1].update(range(slot.in_minute, slot.out_minute))
    result = weekly_pattern_clusters(spark, awkward_folder).drop("cluster_id")
    assert row_multiset(result) == row_multiset(
        (*key, *map(len, week)) for key, week in covered_minutes.items()
    )


def test_clustering_handles_single_schedule(spark):
    assert weekly_pattern_clusters(spark, make_one_child_tables(spark)).collect() == [
        ("A", 1, 480, *[0] * 7)
    ]


def test_imputation_excludes_held_out_end_times_from_training(spark):
    slots = {
        (18, "A", 1, 480, 500): 960,
        (18, "A", 2, 480, 960): None,
        (18, "A", 3, 490, None): 970,
        (None, None, None, 1439, None): 1440,
        (18, "A", 4, 1440, None): None,
        (18, "A", 1, 480, 60): None,
    }
    result = slot_end_imputation(
        spark, make_one_child_tables(spark, schedule_detail=list(slots))
    )
    assert row_multiset(result) == row_multiset(
        (*slot, predicted) for slot, predicted in slots.items() if predicted
    )
