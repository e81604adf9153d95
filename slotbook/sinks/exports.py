"""Read and write the slot extract as semicolon-delimited CSV, the tenant exchange format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from slotbook import schemas
from slotbook.sinks.publishing import CommitLog
from slotbook.sources.delimited import SEPARATOR, TIME_FORMAT
from slotbook.sources.exports import EXPORT_HEADERS

# Quoted fields can span lines, so files are not splittable. Cap their size to suit a single task.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Java formats very large and very small doubles in scientific notation, which readers reject.
_FORMAT_HOURS_SQL = (
    "if(hours_worked <> 0 AND abs(hours_worked) NOT BETWEEN 0.001 AND 9999999,"
    " string(CAST(hours_worked AS DECIMAL(38, 24))), string(hours_worked))"
)


def write_export(extract: DataFrame, path: str) -> str:
    """Write the extract, replacing any previous export at ``path``, and return the output folder.

    Every file includes the header. Nulls and empty strings are both written as empty fields, and
    timestamps are truncated to whole seconds.
    """
    commit_log = CommitLog(extract.sparkSession, path)
    base_commit = commit_log.begin()
    folder = commit_log.fresh_folder()
    formatted = extract.withColumn("hours_worked", expr(_FORMAT_HOURS_SQL))
    (
        formatted.selectExpr(
            *(f"{name} AS {header}" for header, name in EXPORT_HEADERS.items())
        )
        .write.options(**_CSV_OPTIONS, emptyValue="", timestampNTZFormat=TIME_FORMAT)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .csv(commit_log.folder / folder)
    )
    commit_log.publish(base_commit, {"folder": folder})
    return commit_log.folder / folder


def export_folder(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest export committed to ``path``, falling back to ``path``."""
    commit_log = CommitLog(spark, path)
    commit = commit_log.latest()
    return commit_log.folder / commit.content["folder"] if commit.number else str(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export written to ``path``, failing on malformed lines."""
    types = {
        header: schemas.EXTRACT[name].dataType
        for header, name in EXPORT_HEADERS.items()
    }
    reader = spark.read.schema(schemas.build_schema(**types)).options(**_CSV_OPTIONS)
    df = reader.csv(
        export_folder(spark, path), multiLine=True, lineSep="\n", mode="FAILFAST"
    )
    return df.toDF(*EXPORT_HEADERS.values())
