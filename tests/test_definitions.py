"""Check that queries expressible in plain SQL match their reference SQL definitions."""

import pytest

from slotbook.cli.commands import available_queries
from slotbook.definitions import SQL_LIBRARY_DIR, load_sql_definition
from slotbook.jobs.exports import extract_csv_export
from slotbook.plans.edits import edited_schedules
from slotbook.sources.tables import Tables
from tests.support import assert_matches_sql

SQL_QUERY_NAMES = {path.stem for path in SQL_LIBRARY_DIR.glob("*/sql/*.sql")}
QUERIES = [*available_queries().values(), extract_csv_export]


def test_edited_schedules_match_sql_definition(spark, awkward_folder):
    tables = Tables.from_folder(spark, awkward_folder)
    result = edited_schedules(tables.schedules, tables.schedule_changes)
    assert_matches_sql(result, load_sql_definition("edited_schedules"), awkward_folder)
