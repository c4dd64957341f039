"""Staged CSV files: whole exports and one folder per trade day.

A staged day lives at ``<root>/trades_<yyyy-MM-dd>.csv``. It may be a single
file or a folder of part files, as Spark writes it; the reader accepts both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeflow import schemas
from tradeflow.sources.long_csv import has_broken_lines, has_long_files, read_in_splits

# CSV options shared by every reader and writer here: values keep their
# surrounding spaces; NULL is written as an empty field and "" as a quoted
# empty field.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
# Reading: only an unquoted empty field is NULL. The reader replaces such a
# field with ``nullValue`` before comparing, so a marker that never occurs in
# data keeps a quoted "" as an empty string.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def day_file_name(day: dt.date | str) -> str:
    """Name of the staged file of one trade date."""
    return f"trades_{_iso(day)}.csv"


def day_path(root: str, day: dt.date | str) -> str:
    return f"{root.rstrip('/')}/{day_file_name(day)}"


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None, file: str | None = None) -> DataFrame:
    """Read headed CSV files. With no schema the types are inferred, which costs an extra pass.

    Quoted values may hold line breaks. A file of up to one split is read whole; a larger one is read by many tasks.
    ``file`` names a column for the path of each row's file.
    """
    broken, long = True, has_long_files(spark, path)
    if long:
        broken = has_broken_lines(spark, path)
    reader = spark.read.options(**CSV_READ_OPTIONS, multiLine=broken)
    rows = reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", "true").csv(path)
    if long and broken:
        rows = read_in_splits(spark, path, rows.schema, CSV_READ_OPTIONS)
        return rows.withColumnRenamed("file", file) if file else rows.drop("file")
    return rows.select("*", F.col("_metadata.file_path").alias(file)) if file else rows


def scan_day(spark: SparkSession, root: str, day: dt.date | str) -> DataFrame:
    """Read the staged trades of one date; the time column stays text."""
    return scan_csv(spark, day_path(root, day), schemas.DAILY_FILE)


def scan_day_or_empty(spark: SparkSession, root: str, day: dt.date | str) -> tuple[DataFrame, bool]:
    """Read one staged date, telling a missing file apart from an empty one.

    Returns ``(rows, found)``. A date with no file is not an error: the rows are
    an empty typed frame and ``found`` is False. Any other failure propagates.
    """
    try:
        df = scan_day(spark, root, day)
        df.schema  # resolves the path now, so a missing file shows up here
        return df, True
    except AnalysisException as exc:
        if _is_missing_path(exc):
            return spark.createDataFrame([], schemas.DAILY_FILE), False
        raise


def scan_staged_days(spark: SparkSession, root: str) -> DataFrame:
    """Read every staged day under ``root`` with its date taken from the folder name."""
    pattern = f"{root.rstrip('/')}/trades_*.csv"
    df = scan_csv(spark, pattern, schemas.DAILY_FILE, file="_file")
    stage_date = F.to_date(F.regexp_extract(F.col("_file"),
                                            r"trades_(\d{4}-\d{2}-\d{2})\.csv", 1))
    return df.select(stage_date.alias("stage_date"), *schemas.DAILY_FILE.fieldNames())


def _is_missing_path(exc: AnalysisException) -> bool:
    condition = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    name = condition() if condition else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


def _iso(day: dt.date | str) -> str:
    return day.isoformat() if isinstance(day, dt.date) else str(day)
