"""Read the trade tables stored as ``<root>/<name>.parquet`` with declared schemas.

Reading with a declared schema keeps types fixed and lets Catalyst prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the trade warehouse inputs by name."""
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def trade_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_history")


def daily_trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_trades")


def trade_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_messages")


def company_observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "company_observations")


def market_holidays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_holidays")


def with_source_position(df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``source_row``: where each row sits in its Parquet file.

    The pair identifies a row for as long as the files are unchanged, so keys
    derived from it are repeatable on a rerun and need no shuffle. ``df`` must be
    a Parquet scan (metadata columns are only visible there).
    """
    return df.select("*", F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.row_index").alias("source_row"))
