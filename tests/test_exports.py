"""Tests for tenant export files. All records, including the malformed ones, are synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from slotbook import schemas
from slotbook.jobs import exports
from slotbook.sinks.exports import read_export, write_export
from slotbook.sinks.parquet import ParquetTable, ParquetTarget
from slotbook.sources.delimited import csv_scan
from slotbook.sources.exports import (
    EXPORT_HEADERS,
    infer_column_types,
    landing_name,
    parse_exports,
    read_lines,
)
from tests.support import (
    BAND_HEADER,
    BANDS,
    RUN_TS,
    row_multiset,
    make_fact,
    make_df,
    jan,
    make_one_child_tables,
)


@pytest.fixture
def inbox(tmp_path):
    def write_files(**files: list[str]) -> str:
        folder = tmp_path / "inbox"
        folder.mkdir(exist_ok=True)
        for name, lines in files.items():
            (folder / name).write_text(
                "".join(f"{line}\r\n" for line in lines), encoding="utf-8"
            )
        return str(folder)

    return write_files


@pytest.fixture
def quarantine(spark, tmp_path):
    return ParquetTable(spark, tmp_path / "quarantine")


def test_columns_are_mapped_by_header_per_file(spark, inbox, quarantine):
    folder = inbox(
        first=[
            "PersonID;Database;Note;PersonID",
            '1;"a;""b""";x;9',
            "",
            "2; pad ;;9",
            "2; pad ;;9",
        ],
        **{"second one+é": ['"HoursWorked";PersonID', '7.5;"-03"', '"";']},
    )
    result = exports.scan_exports(spark, folder, quarantine)
    assert row_multiset(
        result.select("file_name", "person_id", "source_db", "hours_worked")
    ) == row_multiset(
        [
            ("first", 1, 'a;"b"', None),
            ("first", 2, " pad ", None),
            ("first", 2, " pad ", None),
            ("second one+é", -3, None, 7.5),
            ("second one+é", None, None, None),
        ]
    )
    assert quarantine.read().isEmpty()


def test_rejected_lines_are_quarantined_with_reason(spark, inbox, quarantine):
    header = "DayNumber;HoursWorked;StartDate"
    reasons = {
        "1;7,5;": "bad_hours_worked",
        "1;1e1;": "bad_hours_worked",
        " 1;;": "bad_day_number",
        "2147483648;;": "bad_day_number",
        "1;;2023-02-29 00:00:00": "bad_start_date",
        "1;;2024-01-01": "bad_start_date",
        '1;"2;': "broken_quoting",
        '1;"2"3;': "broken_quoting",
        "1;2": "field_count",
        " ": "field_count",
        header: "bad_hours_worked",
    }
    assert exports.scan_exports(
        spark, inbox(f=[header, *reasons]), quarantine
    ).isEmpty()
    assert row_multiset(quarantine.read()) == row_multiset(
        ("f", line, reason) for line, reason in reasons.items()
    )


def test_files_spark_would_skip_are_read_with_escaped_names(spark, inbox, quarantine):
    names = [
        "_north.csv",
        ".x.csv",
        "a.csv",
        "12:30 +%41.csv",
        "b._COPYING_",
        landing_name("_a"),
    ]
    folder = inbox(
        _SUCCESS=[], **{landing_name(name): ["PersonID", "1"] for name in names}
    )
    result = exports.scan_exports(spark, folder, quarantine)
    assert row_multiset(result.select("file_name")) == row_multiset(
        (name,) for name in names
    )


@pytest.mark.parametrize("name", ["_north.csv", ".x.csv"])
def test_hidden_file_raises_error(spark, inbox, name):
    with pytest.raises(ValueError, match=f"rename {name} to"):
        read_lines(spark, inbox(a=["PersonID"], **{name: ["PersonID", "1"]}))


def test_bare_carriage_return_does_not_split_line(spark, inbox, quarantine):
    result = exports.scan_exports(
        spark, inbox(f=["PersonID;Database", "3;a\rb"]), quarantine
    )
    assert row_multiset(result.select("person_id", "source_db")) == row_multiset(
        [(3, "a\rb")]
    )


def test_rerun_overwrites_quarantined_lines_per_file(spark, inbox, quarantine):
    other_file_row = ("earlier", "x", "field_count")
    quarantine.append(
        make_df(spark, "file_name string, line string, reason string", [other_file_row])
    )
    for _ in range(2):
        exports.scan_exports(spark, inbox(f=["PersonID", "x", "x"]), quarantine)
    assert row_multiset(quarantine.read()) == row_multiset(
        [other_file_row] + [("f", "x", "bad_person_id")] * 2
    )
    exports.scan_exports(spark, inbox(f=["PersonID", "1"]), quarantine)
    assert row_multiset(quarantine.read()) == row_multiset([other_file_row])


def test_header_applies_to_all_partitions_of_split_file(spark, inbox, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    note = '"' + 'a;""' * 3000 + '"'
    lines = read_lines(
        spark,
        inbox(big=["Note;PersonID", f"{note};0", *(f";{n}" for n in range(1, 900))]),
    )
    assert lines.rdd.getNumPartitions() > 4
    assert row_multiset(
        parse_exports(lines).accepted.select("person_id")
    ) == row_multiset((n,) for n in range(900))


def test_column_types_are_inferred_from_all_values(spark, inbox):
    folder = inbox(
        f=[
            "a;b;c;d;e;f",
            "1;1;1;2024-01-01 00:00:00;1;",
            "-2;2147483648;9223372036854775808;;2024-01-01 00:00:00;",
            "cut;short",
        ],
        g=["a"],
    )
    result = infer_column_types(read_lines(spark, folder)).orderBy(
        "file_name", "column_no"
    )
    assert [tuple(row)[2:] for row in result.collect()] == [
        ("a", 2, "int"),
        ("b", 2, "bigint"),
        ("c", 2, "double"),
        ("d", 1, "timestamp"),
        ("e", 2, "string"),
        ("f", 0, "string"),
        ("a", 0, "string"),
    ]


def test_every_exported_slot_gets_exactly_one_fte(
    spark, inbox, band_file, quarantine, caplog
):
    folder = inbox(f=["HoursWorked;PersonID", "3;1", "7.25;2", ";3"])
    banded = exports.assign_export_bands(spark, folder, band_file, quarantine)
    assert row_multiset(banded.select("person_id", "fte")) == row_multiset(
        [(1, 0.25), (2, None), (3, None)]
    )
    Path(band_file).write_text(BAND_HEADER)
    unbanded = exports.assign_export_bands(spark, folder, band_file, quarantine)
    assert row_multiset(unbanded.select("fte")) == row_multiset([(None,)] * 3)
    assert "has no rows" in caplog.text


def test_facts_exceeding_column_limits_are_rejected_without_truncation(
    spark, inbox, quarantine, tmp_path
):
    header = "Database;HoursWorked;PersonID;SchoolID;DayNumber;StartAppliesTo;EndAppliesTo;ExtractDate"
    common_fields = f"100;1;1;{jan(1)};{jan(7)};{RUN_TS}"
    lines = [
        f"{'é' * 40};8;{common_fields}",
        f"{'x' * 41};8;{common_fields}",
        f"A;20;{common_fields}",
        f"A;huit;{common_fields}",
    ]
    target = ParquetTarget(spark, tmp_path / "facts")
    rejected = ParquetTable(spark, tmp_path / "unfit")
    tables = make_one_child_tables(spark, fte_bands=[*BANDS, (13.0, 24.0, 10.0)])
    exports.append_export_facts(
        spark, inbox(f=[header, *lines]), tables, target, quarantine, rejected
    )
    assert row_multiset(target.read()) == row_multiset([make_fact(1, tenant="é" * 40)])
    assert row_multiset(
        rejected.read().select("source_db", "fte", "reason")
    ) == row_multiset(
        [("x" * 41, 1.0, "source_db_too_long"), ("A", 10.0, "fte_overflow")]
    )
    assert quarantine.read().count() == 1


def test_export_overwrites_previous_output_and_round_trips(spark, tmp_path, quarantine):
    def make_slot(tenant, hours):
        return (
            1,
            None,
            2**40,
            tenant,
            hours,
            datetime(1900, 1, 1),
            None,
            1,
            jan(1),
            jan(2, 8),
            1,
            RUN_TS,
        )

    rows = [
        make_slot(' a;"é"\\ ', 301 / 60),
        make_slot(None, None),
        make_slot("B", (2**32 - 1) / 60),
    ]
    path = tmp_path / "export"
    write_export(make_df(spark, schemas.EXTRACT, [make_slot("old", 1.0)]), path)
    folder = write_export(make_df(spark, schemas.EXTRACT, rows), path)
    first_lines = {
        file.read_text("utf-8").splitlines()[0] for file in Path(folder).glob("*.csv")
    }
    assert first_lines == {";".join(EXPORT_HEADERS)}
    assert sorted(read_export(spark, path).collect(), key=str) == sorted(
        make_df(spark, schemas.EXTRACT, rows).collect(), key=str
    )
    assert row_multiset(
        exports.scan_exports(spark, path, quarantine).drop("file_name")
    ) == row_multiset(rows)


def test_export_preserves_embedded_line_breaks(spark, tmp_path):
    texts = ["a\nb", "a\rb", "a\r\nb", "\n", "#", '"', " "]
    rows = [(1, 1, 1, text, *[None] * 8) for text in texts] + [(None,) * 12]
    write_export(make_df(spark, schemas.EXTRACT, rows), tmp_path / "export")
    assert row_multiset(read_export(spark, tmp_path / "export")) == row_multiset(rows)


def test_csv_scan_infers_types_or_applies_schema_by_header(spark, inbox):
    folder = inbox(f=["b c;a", "0.5;1", ";2"])
    assert csv_scan(spark, folder).dtypes == [("b c", "double"), ("a", "int")]
    schema = schemas.build_schema(**{"a": schemas.ID, "b c": schemas.DOUBLE})
    assert row_multiset(csv_scan(spark, folder, schema=schema)) == row_multiset(
        [(1, 0.5), (2, None)]
    )
