"""Test helpers for building small DataFrames and comparing results as multisets of rows."""

import re
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotbook import schemas
from slotbook.functions.dates import FRENCH_WEEKDAYS
from slotbook.sources.tables import Tables

RUN_TS = datetime(2024, 2, 1, 2, 30)
TODAY = RUN_TS.date()
YESTERDAY = TODAY - timedelta(days=1)

# The bands overlap at exactly 3 hours and have a gap between 7 and 7.5 hours.
BANDS = [(0.5, 3.0, 0.25), (3.0, 5.0, 0.5), (5.01, 7.0, 0.75), (7.5, 12.0, 1.0)]
BAND_HEADER = "MinDailyHour;MaxDailyHour;Correspondance ETP\n"
BAND_FILE_TEXT = BAND_HEADER + "".join(
    f"{low};{high};{fte}\n" for low, high, fte in BANDS
)


def jan(day: int, hour: int = 0) -> datetime:
    """Return a datetime in January 2024. January 1 is a Monday."""
    return datetime(2024, 1, day, hour)


def calendar_row(timestamp: datetime) -> tuple:
    return (
        timestamp,
        timestamp.isoweekday() % 7 + 1,
        FRENCH_WEEKDAYS[timestamp.weekday()],
    )


JANUARY = [calendar_row(jan(day)) for day in range(1, 32)]

ONE_CHILD_ROWS = {
    "schools": [(1, "S1", "First", "A")],
    "child_school": [(10, 100, 1)],
    "type_codes": [(10, "A")],
    "enrollment": [(10, "A", jan(1), datetime(2024, 12, 31))],
    "schedules": [(1, 1, 10, "A", jan(1), jan(15))],
    "schedule_detail": [(1, "A", 1, 480, 960)],
    "calendar_days": JANUARY,
    "fte_bands": BANDS,
}


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    df_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df_schema = schemas.to_dataframe_schema(df_schema)
    return spark.createDataFrame(make_arrow_table(df_schema, rows), df_schema)


def make_one_child_tables(spark: SparkSession, **overrides: list[tuple]) -> Tables:
    """Build tables for one child booked for eight hours on each of three Mondays.

    Each keyword argument replaces the rows of the table with that name.
    """
    rows = {**ONE_CHILD_ROWS, **overrides}
    return Tables(lambda name: make_df(spark, schemas.TABLES[name], rows.get(name, [])))


def make_fact(
    day: int, extract_date: date | None = TODAY, fte: str = "1.00", tenant: str = "A"
) -> tuple:
    """Build the expected fact row for ``make_one_child_tables`` on a day in January."""
    return (
        jan(day).date(),
        jan(day).isoweekday(),
        tenant,
        100,
        1,
        Decimal(fte),
        extract_date,
    )


def edit(
    change_id: int, op: str, offset_minutes: int, key: int | None, last_day: int = 31
) -> tuple:
    """Build a schedule change record for ``make_one_child_tables``.

    The change is timestamped ``offset_minutes`` after ``RUN_TS``.
    """
    changed_at = RUN_TS + timedelta(minutes=offset_minutes)
    if op == "D":
        return change_id, op, changed_at, changed_at, key, None, None, "A", None, None
    return change_id, op, changed_at, changed_at, key, 1, 10, "A", jan(1), jan(last_day)


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, rounding doubles to ten significant digits."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            f"{value + 0.0:.10g}" if isinstance(value, float) else value
            for value in row
        )
        for row in collected
    )


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert row_multiset(result) == row_multiset(expected.fetchall())


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect``, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert the plan has no Cartesian or nested loop join, Python UDF or unpartitioned window."""
    plan = executed_plan(df)
    assert not re.findall(
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.findall(
        r"Sort \[.*\n(?:.*(?:Stage|Read).*\n)*.*Exchange SinglePartition", plan
    )
