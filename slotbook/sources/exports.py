"""Parse slot exports from external tenants: semicolon-delimited files, each with its own header.

Spark's CSV reader applies one header to a whole folder and tolerates malformed quoting. The files
are therefore read as lines of text, which also lets a large file be split across tasks.
"""

import re
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    try_url_decode,
    when,
    zeroifnull,
)

from slotbook import schemas
from slotbook.folders import Folder
from slotbook.operators.frames import repeat_rows, union_all
from slotbook.operators.joins import broadcast_if_small, splittable_join
from slotbook.scratch import materialize
from slotbook.sources.delimited import parse_field, split_fields

# Maps export header names to extract column names.
EXPORT_HEADERS = {
    "ScheduleKeyID": "schedule_key_id",
    "PersonID": "person_id",
    "SchoolID": "school_id",
    "Database": "source_db",
    "HoursWorked": "hours_worked",
    "StartAppliesTo": "applies_from",
    "EndAppliesTo": "applies_to",
    "DayNumber": "day_number",
    "StartDate": "start_date",
    "EndDate": "end_date",
    "ScheduleID": "schedule_id",
    "ExtractDate": "extract_ts",
}

# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = {
    "int": schemas.INT,
    "bigint": schemas.ID,
    "double": schemas.DOUBLE,
    "timestamp": schemas.TIME,
}

_ESCAPE_PREFIX = "escaped~"


class ParsedExports(NamedTuple):
    """The input files, their typed rows, and the rejected lines with a ``reason``."""

    files: DataFrame
    accepted: DataFrame
    rejected: DataFrame


def landing_name(name: str) -> str:
    """Return a Spark-safe name for an incoming file. Results still report the original ``name``.

    Spark silently skips some file names and cannot open others, so these are escaped.
    """
    needs_escaping = re.search(rf"^([_.]|{_ESCAPE_PREFIX})|[:/]|_COPYING_$|^$", name)
    return f"{_ESCAPE_PREFIX}{quote(name, safe='')}~" if needs_escaping else name


def check_no_hidden_files(spark: SparkSession, folder: str) -> None:
    """Fail if the folder has hidden files Spark would skip, except ``_SUCCESS`` and checksums."""
    hidden_files = [
        name
        for name in Folder(spark, folder).matching("[_.]*")
        if name != "_SUCCESS" and not name.endswith(".crc")
    ]
    if hidden_files:
        raise ValueError(
            f"{len(hidden_files)} hidden file(s) in {folder} would not be read;"
            f" for a start, rename {hidden_files[0]} to {landing_name(hidden_files[0])}"
        )


def file_lines(text_df: DataFrame) -> DataFrame:
    """Add source file metadata to text lines split only on LF, and strip a trailing CR."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_name AS encoded_name",
        "_metadata.file_block_start = 0 AS in_first_split",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a folder as ``file_lines``, failing if any are hidden."""
    check_no_hidden_files(spark, folder)
    return file_lines(spark.read.text(str(folder), lineSep="\n"))


def parse_exports(lines: DataFrame) -> ParsedExports:
    """Parse ``file_lines`` into typed rows, mapping each file's columns by its own header.

    Unknown columns are ignored, missing columns are null, and empty lines are skipped. A line is
    rejected for malformed quoting, a wrong field count, or a value that is invalid for its type.
    """
    headers = _extract_headers(lines)
    positions_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in EXPORT_HEADERS
    )
    columns = schemas.EXTRACT.fields
    raw_columns = {
        f"{c.name}_text": expr(f"get(fields, positions[{i}])")
        for i, c in enumerate(columns)
    }
    typed_columns = {c.name: parse_field(f"{c.name}_text", c.dataType) for c in columns}
    invalid_value_cases = " ".join(
        f"WHEN {name} IS NULL AND {name}_text <> '' THEN 'bad_{name}'"
        for name in typed_columns
    )
    parsed = materialize(
        _split_lines_into_fields(
            lines, headers.selectExpr("*", f"array({positions_sql}) AS positions")
        )
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .withColumn(
            "reason", expr(f"coalesce(shape_fault, CASE {invalid_value_cases} END)")
        )
        .selectExpr(
            "file_path",
            "file_name",
            *typed_columns,
            "reason",
            "if(reason IS NULL, NULL, line) AS line",
            "repeats_header",
        ),
        "export-lines",
    )
    header_counts = parsed.where("repeats_header").groupBy(*parsed.columns).count()
    duplicate_headers = repeat_rows(header_counts, "count - 1").drop("count")
    data_rows = parsed.where("NOT repeats_header").union(duplicate_headers)
    return ParsedExports(
        files=headers.select("file_name"),
        accepted=data_rows.where("reason IS NULL").select("file_name", *typed_columns),
        rejected=data_rows.where("reason IS NOT NULL").select(
            "file_name", "line", "reason"
        ),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and column in ``file_lines``.

    Lines with malformed quoting or a wrong field count are excluded.
    """
    headers = _extract_headers(lines)
    type_checks = (
        bool_and(parse_field("cell", dtype).isNotNull()).alias(f"fits_{name}")
        for name, dtype in INFERRED_TYPES.items()
    )
    column_stats = (
        _split_lines_into_fields(lines, headers)
        .selectExpr(
            "file_path",
            "repeats_header",
            "posexplode(if(shape_fault IS NULL, fields, NULL)) AS (position, cell)",
        )
        .where("cell <> ''")
        .groupBy("file_path", "position", "repeats_header")
        .agg(expr("count(*) - int(repeats_header) AS filled"), *type_checks)
        .where("filled > 0")
    )
    column_names = headers.selectExpr(
        "file_path", "file_name", "posexplode(header) AS (position, name)"
    )
    candidate_types = (when(bool_and(f"fits_{name}"), name) for name in INFERRED_TYPES)
    return (
        union_all([column_names, column_stats])
        .groupBy("file_path", "position")
        .agg(
            F.max("file_name").alias("file_name"),
            (col("position") + 1).alias("column_no"),
            F.max("name").alias("column_name"),
            zeroifnull(F.sum("filled")).alias("filled_values"),
            coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        )
        .drop("file_path", "position")
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Materialize one row per file with its name, first line and parsed ``header`` fields."""
    first_lines = (
        lines.where("in_first_split")
        .withColumn("order", monotonically_increasing_id())
        .groupBy("encoded_name", "file_path")
        .agg(min_by("line", "order").alias("header_line"))
    )
    stored_name = expr("url_decode(replace(encoded_name, '+', '%2B'))")
    escape_matches = regexp_extract_all(stored_name, lit(f"^{_ESCAPE_PREFIX}(.*)~$"))
    headers = first_lines.select(
        "file_path",
        coalesce(try_url_decode(get(escape_matches, 0)), stored_name).alias(
            "file_name"
        ),
        "header_line",
        split_fields("header_line").alias("header"),
    )
    return materialize(headers, "export-headers")


def _split_lines_into_fields(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each non-empty line to its file's header and add ``fields`` and ``shape_fault``.

    Input splits have no line numbers, so ``repeats_header`` flags the header itself as well as
    any duplicates of it. The caller must exclude one flagged line per file.
    """
    format_error = expr(
        "CASE WHEN header IS NULL THEN 'broken_header' WHEN fields IS NULL THEN 'broken_quoting'"
        " WHEN size(fields) <> size(header) THEN 'field_count' END"
    )
    file_count, max_length = headers.selectExpr(
        "count(*)", "coalesce(max(length(header_line)), 0)"
    ).first()
    header_lookup = broadcast_if_small(
        headers, file_count, row_bytes=512 + 4 * max_length
    )
    return (
        splittable_join(lines.where("line <> ''"), header_lookup, ["file_path"])
        .withColumns(
            {
                "fields": split_fields("line"),
                "repeats_header": expr("line = header_line"),
            }
        )
        .withColumn("shape_fault", format_error)
    )
