"""Jobs over the historical trade export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow import schemas
from tradeflow.operators import aggregates
from tradeflow.session import workspace
from tradeflow.sinks.files import preview, write_csv, write_parquet, write_partitioned
from tradeflow.sources import tables
from tradeflow.sources.files import scan_csv


def read_history(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Read a trade history (Parquet or headed CSV) with the declared schema."""
    if fmt == "csv":
        return scan_csv(spark, source, schemas.TRADE_HISTORY)
    return spark.read.schema(schemas.TRADE_HISTORY).parquet(source)


def historical_report(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
                      show: bool = True) -> DataFrame:
    """Per-symbol plain average price and volume, written as Parquet that replaces ``target``.

    Reads with a declared schema (no inference pass), prints the first 20 rows
    of the report and writes the report once. Returns the written report.
    """
    report = aggregates.symbol_averages(read_history(spark, source, fmt))
    write_parquet(report, target)
    written = spark.read.parquet(target)
    if show:
        preview(written, 20)
    return written


def export_history_csv(history: DataFrame, target: str) -> None:
    """Export every history row as headed CSV (no index column), replacing ``target``."""
    write_csv(history.select(*schemas.TRADE_HISTORY.fieldNames()), target)


def history_to_lake(history: DataFrame, target: str) -> None:
    """Store the history as Parquet partitioned by trade date, replacing ``target``."""
    write_partitioned(history, target, "trade_date")


def read_lake(spark: SparkSession, target: str) -> DataFrame:
    """Read the partitioned history back with its original column types and order."""
    df = spark.read.schema(schemas.TRADE_HISTORY).option("basePath", target).parquet(target)
    return df.select(*schemas.TRADE_HISTORY.fieldNames())


# ---- runners over a folder of tables -------------------------------------------------------

def run_historical_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol plain average price and volume over the history, written as Parquet and shown."""
    return historical_report(spark, tables.table_path(root, "trade_history"),
                             workspace(spark, "historical-report"))


def run_symbol_total_volume(spark: SparkSession, root: str) -> DataFrame:
    """Total volume per symbol over the history."""
    return aggregates.symbol_volume(tables.trade_history(spark, root))


def run_monthly_symbol_averages(spark: SparkSession, root: str) -> DataFrame:
    """Trades and plain mean price and volume per symbol and calendar month."""
    return aggregates.monthly_symbol_averages(tables.trade_history(spark, root))


def run_history_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Trade numbers of the history that are NULL or repeated, with their row counts."""
    return aggregates.key_violations(tables.trade_history(spark, root), "trade_id")


def run_non_trading_day_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades and volume per history date on which the exchange is closed."""
    return aggregates.closed_day_trades(tables.trade_history(spark, root), tables.market_holidays(spark, root))


def run_redelivered_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per trade date: rows, distinct trade numbers and surplus re-delivered copies."""
    return aggregates.redelivered_copies(tables.trade_history(spark, root))


def run_export_history_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the history as headed CSV and read it back."""
    target = workspace(spark, "history-csv")
    export_history_csv(tables.trade_history(spark, root), target)
    return scan_csv(spark, target, schemas.TRADE_HISTORY)


def run_history_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """Store the history as Parquet partitioned by trade date and read it back."""
    target = workspace(spark, "history-lake")
    history_to_lake(tables.trade_history(spark, root), target)
    return read_lake(spark, target)


# ---- reference SQL (DuckDB, tables registered as views under their names) ------------------

SYMBOL_AVERAGES_SQL = """
SELECT symbol, avg(price) AS avg_price, CAST(avg(volume) AS DOUBLE) AS avg_volume
FROM trade_history GROUP BY symbol
"""

SYMBOL_TOTAL_VOLUME_SQL = """
SELECT symbol, CAST(sum(volume) AS BIGINT) AS total_volume FROM trade_history GROUP BY symbol
"""

MONTHLY_SYMBOL_AVERAGES_SQL = """
SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, CAST(month(trade_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS trades, avg(price) AS avg_price, CAST(avg(volume) AS DOUBLE) AS avg_volume
FROM trade_history GROUP BY ALL
"""

HISTORY_KEY_VIOLATIONS_SQL = """
SELECT trade_id, CAST(count(*) AS BIGINT) AS rows FROM trade_history
GROUP BY trade_id HAVING count(*) > 1 OR trade_id IS NULL
"""

NON_TRADING_DAY_TRADES_SQL = """
WITH days AS (
  SELECT trade_date, CAST(count(*) AS BIGINT) AS trades, CAST(sum(volume) AS BIGINT) AS total_volume
  FROM trade_history WHERE trade_date IS NOT NULL GROUP BY trade_date),
hol AS (SELECT DISTINCT holiday_date FROM market_holidays WHERE holiday_date IS NOT NULL)
SELECT d.trade_date, CAST(isodow(d.trade_date) AS INTEGER) AS day_of_week,
       h.holiday_date IS NOT NULL AS is_holiday, d.trades, d.total_volume
FROM days d LEFT JOIN hol h ON h.holiday_date = d.trade_date
WHERE isodow(d.trade_date) >= 6 OR h.holiday_date IS NOT NULL
"""

HISTORY_ROWS_SQL = """
SELECT trade_id, symbol, price, volume, trade_date FROM trade_history
"""

REDELIVERED_COPIES_SQL = """
SELECT trade_date, CAST(count(*) AS BIGINT) AS trades, CAST(count(DISTINCT trade_id) AS BIGINT) AS distinct_trade_ids,
       CAST(count(trade_id) - count(DISTINCT trade_id) AS BIGINT) AS copies
FROM trade_history GROUP BY trade_date
"""
