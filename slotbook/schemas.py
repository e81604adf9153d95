"""Schemas for the input tables, the slot extract and the fact table.

The source systems have no key or NOT NULL constraints, so any column may be null and any row may
be duplicated. ``source_db`` identifies the tenant: the source database a row was staged from.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

ID = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
FTE = DecimalType(3, 2)
FTE_SUM = DecimalType(18, 2)

SCHEDULE_KEY = ("source_db", "schedule_key_id")
PLACEMENT_KEY = ("source_db", "child_school_id")
SCHOOL_KEY = ("source_db", "school_id")
CHILD_KEY = (*SCHOOL_KEY, "person_id")


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


def to_dataframe_type(dtype: DataType) -> DataType:
    """Convert a storage type to its DataFrame type, mapping VARCHAR to an unbounded string."""
    return TEXT if isinstance(dtype, VarcharType) else dtype


def to_dataframe_schema(schema: StructType) -> StructType:
    """Convert a storage schema to its DataFrame equivalent."""
    return build_schema(
        **{field.name: to_dataframe_type(field.dataType) for field in schema}
    )


FACTS = build_schema(
    service_date=DATE,
    day_number=INT,
    source_db=VarcharType(40),
    person_id=ID,
    school_id=ID,
    fte=FTE,
    extract_date=DATE,
)

EXTRACT = build_schema(
    schedule_key_id=ID,
    person_id=ID,
    school_id=ID,
    source_db=TEXT,
    hours_worked=DOUBLE,
    applies_from=TIME,
    applies_to=TIME,
    day_number=INT,
    start_date=TIME,
    end_date=TIME,
    schedule_id=ID,
    extract_ts=TIME,
)

SCHEDULES = build_schema(
    schedule_key_id=ID,
    schedule_id=ID,
    child_school_id=ID,
    source_db=TEXT,
    applies_from=TIME,
    applies_to=TIME,
)

SLOTS = build_schema(
    schedule_key_id=ID, source_db=TEXT, day_number=INT, in_minute=INT, out_minute=INT
)

CHANGES = StructType(
    [
        *build_schema(change_id=ID, op=TEXT, changed_at=TIME, received_at=TIME),
        *SCHEDULES,
    ]
)

FILE_LINES = build_schema(file_name=TEXT, line_no=INT, line=TEXT)

STAGING = {
    "schedules": SCHEDULES,
    "schedule_detail": SLOTS,
    "type_codes": build_schema(type_id=ID, source_db=TEXT),
    "enrollment": build_schema(
        child_school_id=ID, source_db=TEXT, start_date=TIME, end_date=TIME
    ),
    "child_school": build_schema(child_school_id=ID, person_id=ID, school_id=ID),
    "schools": build_schema(school_id=ID, code=TEXT, school_name=TEXT, source_db=TEXT),
}

BANDS = build_schema(min_hours=DOUBLE, max_hours=DOUBLE, fte=DOUBLE)

# Staging tables that new tenants append to. In each row, columns from the other tables are null.
INCOMING_TABLES = ("schedules", "schedule_detail", "type_codes", "enrollment")
INCOMING_ROWS = build_schema(
    table_name=TEXT,
    **{f.name: f.dataType for name in INCOMING_TABLES for f in STAGING[name]}
)

TABLES = {
    **STAGING,
    "calendar_days": build_schema(cal_date=TIME, day_of_week=INT, day_name=TEXT),
    "fte_bands": BANDS,
    "fte_history": to_dataframe_schema(FACTS),
    "schedule_changes": CHANGES,
    "band_files": FILE_LINES,
    "extract_files": FILE_LINES,
    "incoming_rows": INCOMING_ROWS,
    "incoming_bands": BANDS,
}
