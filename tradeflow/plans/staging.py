"""Staged daily trade files and the staging table.

The daily flow stages one CSV folder per trade date (``trades_<date>.csv``) and
loads it into the staging table. Two load modes exist:

* ``append``: the staging table grows by the file's rows; a rerun duplicates them.
* ``replace``: the table is partitioned by file date and loading a date
  replaces exactly that partition, so a rerun changes nothing.

A date with no file is a successful no-op in both modes; an existing but empty
file clears the date in ``replace`` mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.operators import aggregates, daily
from tradeflow.session import path_kind, workspace
from tradeflow.sinks.files import (append_parquet, replace_partition, stage_days, write_parquet,
                                   write_partitioned)
from tradeflow.sources import tables
from tradeflow.sources.files import scan_day_or_empty, scan_staged_days

def staging_rows(day_rows: DataFrame) -> DataFrame:
    """The four staging columns, copied unchanged; volume widened to BIGINT."""
    return day_rows.select("symbol", "price", F.col("volume").cast("bigint").alias("volume"), "trade_time")


def load_day(day_rows: DataFrame, target: str, day: dt.date, mode: str = "append") -> None:
    """Load the rows of one staged file into the staging table at ``target``."""
    rows = staging_rows(day_rows)
    if mode == "append":
        append_parquet(rows, target)
    elif mode == "replace":
        replace_partition(rows.withColumn("stage_date", F.lit(day)), target, "stage_date", day)
    else:
        raise ValueError(f"unknown load mode {mode!r}")


def daily_load(spark: SparkSession, staged_root: str, day: dt.date, target: str, mode: str = "append") -> bool:
    """Load the staged file of ``day`` from ``staged_root``. Returns False when it has no file."""
    rows, found = scan_day_or_empty(spark, staged_root, day)
    if not found:
        return False
    load_day(rows, target, day, mode)
    return True


def file_of(daily_table: DataFrame, day: dt.date) -> DataFrame:
    """The rows of one date's file from a table of staged trades (the filter reaches the scan)."""
    return daily_table.where(F.col("stage_date") == F.lit(day))


def load_day_from_table(daily_table: DataFrame, day: dt.date, target: str, mode: str = "append") -> bool:
    """Load one date from a table of staged trades; a date with no rows has no file."""
    rows = file_of(daily_table, day)
    if rows.limit(1).count() == 0:
        return False
    load_day(rows, target, day, mode)
    return True


def backfill(daily_table: DataFrame, target: str) -> None:
    """Load every staged date with replace semantics in one write.

    Only the partitions of dates present in the input are replaced, so the
    backfill can be rerun, whole or for some dates, without changing the table.
    """
    rows = daily_table.select("stage_date", *staging_rows(daily_table).columns)
    rows = rows.withColumn("volume", F.col("volume").cast("bigint"))
    write_partitioned(rows, target, "stage_date", dynamic=True)


def backfill_from_staged(spark: SparkSession, staged_root: str, target: str) -> None:
    """Backfill from the staged CSV folders under ``staged_root`` (``trades_<date>.csv``).

    Each row takes its file date from its folder name; dates without a folder
    are left untouched in the table.
    """
    backfill(scan_staged_days(spark, staged_root), target)


def read_staging(spark: SparkSession, target: str, by_date: bool = False) -> DataFrame:
    """Read the staging table back with its declared types."""
    if by_date:
        if path_kind(spark, target) is None:  # no day with a file has been loaded yet
            return spark.createDataFrame([], schemas.STAGING_BY_DATE)
        df = spark.read.schema(schemas.STAGING_BY_DATE).option("basePath", target).parquet(target)
        return df.select(*schemas.STAGING_BY_DATE.fieldNames())
    return spark.read.schema(schemas.STAGING_TRADES).parquet(target)


def stage_all_days(spark: SparkSession, daily_table: DataFrame, root: str, scratch: str) -> None:
    """Write every date of ``daily_table`` as its own CSV folder under ``root``.

    A partitioned write names its folders ``stage_date=<date>``, not
    ``trades_<date>.csv``, so each date is its own write job (several run at a
    time), straight into its final folder with no renames (renames are copies
    on object stores). The input is first laid out by date under ``scratch``,
    so each date's job reads only its own partition; the loop runs over the
    dates, a list bounded by the calendar.
    """
    write_partitioned(daily_table, scratch, "stage_date")
    by_date = spark.read.schema(schemas.DAILY_TRADES).option("basePath", scratch).parquet(scratch)
    days = [r[0] for r in by_date.select("stage_date").distinct().orderBy("stage_date").collect()]
    stage_days(by_date, root, days)


def earliest_stage_date(daily_table: DataFrame) -> dt.date | None:
    return daily_table.agg(F.min("stage_date")).first()[0]


# ---- runners over a folder of tables -------------------------------------------------------

def run_daily_load_append(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Append the earliest staged day to an empty staging table."""
    source = tables.daily_trades(spark, root)
    day = day or earliest_stage_date(source)
    target = workspace(spark, "staging-append")
    write_parquet(spark.createDataFrame([], schemas.STAGING_TRADES), target)
    load_day_from_table(source, day, target, "append")
    return read_staging(spark, target)


def run_daily_load_replace(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Load the earliest staged day twice with replace semantics (the rerun changes nothing)."""
    source = tables.daily_trades(spark, root)
    day = day or earliest_stage_date(source)
    target = workspace(spark, "staging-replace")
    for _ in range(2):  # the second load must change nothing
        load_day_from_table(source, day, target, "replace")
    return read_staging(spark, target, by_date=True)


def run_daily_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Load every staged day into the date-partitioned staging table."""
    target = workspace(spark, "staging-backfill")
    backfill(tables.daily_trades(spark, root), target)
    return read_staging(spark, target, by_date=True)


def run_stage_daily_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every staged day as a trades_<date>.csv folder and read them all back."""
    base = workspace(spark, "staged-days")
    stage_all_days(spark, tables.daily_trades(spark, root), f"{base}/files", f"{base}/by-date")
    return scan_staged_days(spark, f"{base}/files")


def run_daily_symbol_averages(spark: SparkSession, root: str) -> DataFrame:
    """Trades and plain mean price and volume per staged file date and symbol."""
    return aggregates.daily_symbol_averages(tables.daily_trades(spark, root))


def run_normalize_daily_trade_time(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows with their unpadded time typed as a local timestamp."""
    return daily.normalize_trade_time(tables.daily_trades(spark, root))


def run_daily_trades_canonical(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows as canonical trades with typed time and trade date."""
    return daily.canonical_daily(tables.daily_trades(spark, root))


def run_late_daily_trades(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows that arrived in a later file than their trade date, with days late."""
    return daily.late_rows(tables.daily_trades(spark, root))


def validate_for_loading(daily_table: DataFrame, quarantine: str) -> DataFrame:
    """Write the rows that fail a check, with their reasons, to ``quarantine``; return the rest.

    The returned rows are a plan over the input, ready for a loader; only the
    quarantine is written here.
    """
    good, bad = daily.split_valid(daily_table)
    write_parquet(bad, quarantine)
    return good


def run_validate_daily_trades(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows failing a check, with all their faults, set aside; the others load into the staging table."""
    target = workspace(spark, "daily-checked")
    good = validate_for_loading(tables.daily_trades(spark, root), f"{target}/quarantine")
    backfill(good, f"{target}/staging")
    return spark.read.parquet(f"{target}/quarantine")


def run_staging_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """One line per staged file date: rows, bad times, late rows, NULL prices, symbols, volume."""
    return daily.load_audit(tables.daily_trades(spark, root))


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

# A strict parse of the unpadded staged time, as DuckDB text: the pattern, hour
# 0-23, minute and second 0-59, and a date that exists.
_DAILY_RE = r"'^(\d{4}-\d{2}-\d{2}) (\d{1,2}):(\d{1,2}):(\d{2})$'"
DAILY_TS_SQL = (
    "CASE WHEN regexp_matches(trade_time, " + _DAILY_RE + ") "
    "AND TRY_CAST(regexp_extract(trade_time, " + _DAILY_RE + ", 2) AS INTEGER) BETWEEN 0 AND 23 "
    "AND TRY_CAST(regexp_extract(trade_time, " + _DAILY_RE + ", 3) AS INTEGER) BETWEEN 0 AND 59 "
    "AND TRY_CAST(regexp_extract(trade_time, " + _DAILY_RE + ", 4) AS INTEGER) BETWEEN 0 AND 59 "
    "THEN CAST(TRY_CAST(regexp_extract(trade_time, " + _DAILY_RE + ", 1) AS DATE) AS TIMESTAMP) "
    "+ to_seconds(TRY_CAST(regexp_extract(trade_time, " + _DAILY_RE + ", 2) AS INTEGER) * 3600 "
    "+ TRY_CAST(regexp_extract(trade_time, " + _DAILY_RE + ", 3) AS INTEGER) * 60 "
    "+ TRY_CAST(regexp_extract(trade_time, " + _DAILY_RE + ", 4) AS INTEGER)) END"
)

DAILY_FILE_OF_EARLIEST_SQL = """
SELECT symbol, price, CAST(volume AS BIGINT) AS volume, trade_time FROM daily_trades
WHERE stage_date = (SELECT min(stage_date) FROM daily_trades)
"""

DAILY_PARTITION_OF_EARLIEST_SQL = """
SELECT stage_date, symbol, price, CAST(volume AS BIGINT) AS volume, trade_time FROM daily_trades
WHERE stage_date = (SELECT min(stage_date) FROM daily_trades)
"""

DAILY_BACKFILL_SQL = """
SELECT stage_date, symbol, price, CAST(volume AS BIGINT) AS volume, trade_time FROM daily_trades
"""

STAGED_FILES_SQL = """
SELECT stage_date, symbol, price, volume, trade_time FROM daily_trades
"""

DAILY_SYMBOL_AVERAGES_SQL = """
SELECT stage_date, symbol, CAST(count(*) AS BIGINT) AS trades, avg(price) AS avg_price,
       CAST(avg(volume) AS DOUBLE) AS avg_volume
FROM daily_trades GROUP BY stage_date, symbol
"""

NORMALIZED_DAILY_TIME_SQL = f"""
SELECT stage_date, symbol, price, volume, trade_time, {DAILY_TS_SQL} AS trade_ts FROM daily_trades
"""

DAILY_CANONICAL_SQL = f"""
WITH t AS (SELECT *, {DAILY_TS_SQL} AS ts FROM daily_trades)
SELECT CAST(NULL AS BIGINT) AS trade_id, symbol, price, volume, CAST(ts AS DATE) AS trade_date, ts AS trade_time
FROM t
"""

LATE_DAILY_TRADES_SQL = f"""
WITH t AS (SELECT *, CAST({DAILY_TS_SQL} AS DATE) AS trade_date FROM daily_trades)
SELECT stage_date, symbol, price, volume, trade_time, trade_date,
       CAST(stage_date - trade_date AS INTEGER) AS days_late
FROM t WHERE trade_date IS NOT NULL AND trade_date <> stage_date
"""

VALIDATE_DAILY_TRADES_SQL = f"""
WITH t AS (
  SELECT *, list_filter([
    CASE WHEN symbol IS NULL THEN 'symbol_null' END,
    CASE WHEN length(symbol) > 10 THEN 'symbol_too_long' END,
    CASE WHEN price IS NULL THEN 'price_null' END,
    CASE WHEN price <= 0 THEN 'price_not_positive' END,
    CASE WHEN volume IS NULL THEN 'volume_null' END,
    CASE WHEN volume <= 0 THEN 'volume_not_positive' END,
    CASE WHEN ({DAILY_TS_SQL}) IS NULL THEN 'time_unparseable' END], lambda x: x IS NOT NULL) AS reasons
  FROM daily_trades)
SELECT stage_date, symbol, price, volume, trade_time, reasons FROM t WHERE len(reasons) > 0
"""

STAGING_LOAD_AUDIT_SQL = f"""
WITH t AS (SELECT *, {DAILY_TS_SQL} AS ts FROM daily_trades)
SELECT stage_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS bad_time_rows,
       CAST(count(*) FILTER (WHERE ts IS NOT NULL AND CAST(ts AS DATE) <> stage_date) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_price_rows,
       CAST(count(DISTINCT symbol) AS BIGINT) AS symbols,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM t GROUP BY stage_date
"""
