"""Staged daily trades: typing times, canonical rows, validation and audit.

A staged row belongs to the file (``stage_date``) it arrived in; its own trade
date comes from ``trade_time`` and can be earlier (a late row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.functions.timeparse import parse_daily_time

DAILY_COLUMNS = schemas.DAILY_TRADES.fieldNames()

def checks() -> list[tuple[str, Column]]:
    """``(name, failed)`` per row check of a staged trade, in the order checks are reported."""
    return [
        ("symbol_null", F.col("symbol").isNull()),
        ("symbol_too_long", F.char_length("symbol") > schemas.SYMBOL_MAX),
        ("price_null", F.col("price").isNull()),
        ("price_not_positive", F.col("price") <= 0),
        ("volume_null", F.col("volume").isNull()),
        ("volume_not_positive", F.col("volume") <= 0),
        ("time_unparseable", parse_daily_time("trade_time").isNull()),
    ]


def normalize_trade_time(daily: DataFrame) -> DataFrame:
    """Add ``trade_ts``: the local time ``trade_time`` names, NULL when it does not parse."""
    return daily.withColumn("trade_ts", parse_daily_time("trade_time"))


def canonical_daily(daily: DataFrame) -> DataFrame:
    """Staged rows as canonical trades (no trade number; date from the parsed time)."""
    ts = parse_daily_time("trade_time")
    return daily.select(F.lit(None).cast("bigint").alias("trade_id"), "symbol", "price", "volume",
                        F.to_date(ts).alias("trade_date"), ts.alias("trade_time"))


def late_rows(daily: DataFrame) -> DataFrame:
    """Rows whose parsed trade date differs from the file date, with ``days_late``."""
    trade_date = F.to_date(parse_daily_time("trade_time"))
    return (daily.select(*DAILY_COLUMNS, trade_date.alias("trade_date"))
            .where(F.col("trade_date").isNotNull() & (F.col("trade_date") != F.col("stage_date")))
            .withColumn("days_late", F.datediff("stage_date", "trade_date")))


def with_faults(daily: DataFrame) -> DataFrame:
    """Add ``reasons``: every failed check in check order (empty for a valid row)."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks()]
    return daily.withColumn("reasons", F.array_compact(F.array(*flags)))


def split_valid(daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: rows passing every check, and failing rows with ``reasons``."""
    checked = with_faults(daily.select(*DAILY_COLUMNS))
    bad = checked.where(F.size("reasons") > 0)
    good = checked.where(F.size("reasons") == 0).drop("reasons")
    return good, bad


def load_audit(daily: DataFrame) -> DataFrame:
    """One line per file date: rows, unparseable times, late rows, NULL prices, symbols, volume."""
    ts = parse_daily_time("trade_time")
    typed = daily.select("stage_date", "symbol", "price", "volume", ts.alias("_ts"))
    return (typed.groupBy("stage_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("_ts").isNull()).alias("bad_time_rows"),
                 F.count_if(F.col("_ts").isNotNull() & (F.to_date("_ts") != F.col("stage_date"))).alias("late_rows"),
                 F.count_if(F.col("price").isNull()).alias("null_price_rows"),
                 F.count_distinct("symbol").alias("symbols"),
                 F.sum(F.col("volume").cast("bigint")).alias("total_volume")))
