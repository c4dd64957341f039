"""Parquet and CSV writers.

Partitioned writes are preceded by a rebalance on the partition column:
adaptive execution then sizes the write tasks from the real data, splitting a
date that holds a large share of the rows over several tasks instead of
writing it from one, while each task still writes few files.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.sources.files import CSV_OPTIONS, day_path

DAILY_FILE_COLUMNS = ["symbol", "price", "volume", "trade_time"]


def write_parquet(df: DataFrame, uri: str) -> None:
    """Replace whatever ``uri`` held with ``df`` as unpartitioned Parquet (any Hadoop URI)."""
    df.write.mode("overwrite").parquet(uri)


def append_parquet(df: DataFrame, uri: str) -> None:
    """Append ``df`` to the Parquet table at ``uri``, creating it when absent."""
    df.write.mode("append").parquet(uri)


def write_partitioned(df: DataFrame, uri: str, column: str, mode: str = "overwrite",
                      dynamic: bool = False, arranged: bool = False) -> None:
    """Write Parquet partitioned by ``column`` (NULLs get their own partition).

    ``dynamic=True`` replaces only the partitions present in ``df`` and keeps the rest.
    ``arranged=True`` writes the rows from the tasks they are in, for rows that lie together by ``column``.
    """
    writer = (df if arranged else df.hint("rebalance", column)).write.mode(mode).partitionBy(column)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(uri)


def replace_partition(df: DataFrame, uri: str, column: str, value) -> None:
    """Replace the single partition ``column=value`` of a table with ``df`` (``column`` excluded).

    Writing straight into the partition folder replaces it even when ``df`` is
    empty, which a dynamic overwrite would not do; other partitions stay.
    """
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    df.drop(column).write.mode("overwrite").parquet(f"{uri.rstrip('/')}/{column}={text}")


def replace_day(df: DataFrame, uri: str, day: dt.date | str, column: str = "stage_date") -> None:
    """Load one date into a date-partitioned table so that a rerun changes nothing."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    rows = df.where(F.col(column) == F.lit(d)) if column in df.columns else df.withColumn(column, F.lit(d))
    replace_partition(rows, uri, column, d)


def write_csv(df: DataFrame, uri: str) -> None:
    """Export as headed CSV without an index column, replacing earlier output.

    Surrounding spaces are kept, NULL is written as an empty field and an empty
    string as ``""``, so reading back with the same options restores both.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", 1_000_000).csv(uri)


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> None:
    """Print the first ``n`` rows; ``order_by`` makes the selection repeatable."""
    (df.orderBy(*order_by) if order_by else df).show(n, truncate=False)


def stage_day(df: DataFrame, root: str, day: dt.date | str, date_col: str = "stage_date") -> None:
    """Write one date's trades as the CSV folder ``<root>/trades_<date>.csv``, replacing only it."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    rows = df.where(F.col(date_col) == F.lit(d)) if date_col in df.columns else df
    write_csv(rows.select(*DAILY_FILE_COLUMNS), day_path(root, d))


def stage_days(df: DataFrame, root: str, days: list[dt.date], date_col: str = "stage_date",
               parallelism: int = 8) -> None:
    """Write one CSV folder per date in ``days``, several dates at a time.

    ``df`` should be partitioned by ``date_col`` on storage (see
    :func:`write_partitioned`) so each date's write reads only its partition.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(lambda d: stage_day(df, root, d, date_col), days))
