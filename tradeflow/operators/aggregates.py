"""Grouped summaries of trades.

Symbols group as exact text (case and spaces matter) and all NULL symbols form
one group. Means are plain, unweighted and unrounded, each over the group's
non-NULL values. Every aggregation here is decomposable, so Spark combines
partial results in the scan stage and a symbol holding a large share of the
trades costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.calendar import iso_day_of_week


def symbol_averages(trades: DataFrame) -> DataFrame:
    """``symbol, avg_price, avg_volume`` per symbol."""
    return trades.groupBy("symbol").agg(F.avg("price").alias("avg_price"),
                                        F.avg("volume").cast("double").alias("avg_volume"))


def symbol_volume(trades: DataFrame) -> DataFrame:
    """``symbol, total_volume``: the sum of non-NULL volumes, NULL when a group has none."""
    return trades.groupBy("symbol").agg(F.sum(F.col("volume").cast("bigint")).alias("total_volume"))


def monthly_symbol_averages(trades: DataFrame) -> DataFrame:
    """Trades and plain means per symbol and calendar month; NULL dates form their own group."""
    return (trades.groupBy("symbol", F.year("trade_date").alias("year"), F.month("trade_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("trades"), F.avg("price").alias("avg_price"),
                 F.avg("volume").cast("double").alias("avg_volume")))


def daily_symbol_averages(daily: DataFrame) -> DataFrame:
    """Trades and plain means per staged file date and symbol."""
    return (daily.groupBy("stage_date", "symbol")
            .agg(F.count(F.lit(1)).alias("trades"), F.avg("price").alias("avg_price"),
                 F.avg("volume").cast("double").alias("avg_volume")))


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that repeat, plus NULL when present, with how many rows carry each."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .where((F.col("rows") > 1) | F.col(key).isNull()))


def closed_day_trades(trades: DataFrame, holidays: DataFrame) -> DataFrame:
    """Trades per closed day (weekend or holiday) with at least one trade.

    Trades are first reduced to one row per date, so the holiday lookup joins
    two tables of calendar size.
    """
    per_day = (trades.where(F.col("trade_date").isNotNull()).groupBy("trade_date")
               .agg(F.count(F.lit(1)).alias("trades"),
                    F.sum(F.col("volume").cast("bigint")).alias("total_volume")))
    marks = (holidays.select(F.col("holiday_date").alias("trade_date")).where(F.col("trade_date").isNotNull())
             .distinct().withColumn("is_holiday", F.lit(True)))
    flagged = (per_day.join(marks, "trade_date", "left")
               .withColumn("is_holiday", F.coalesce("is_holiday", F.lit(False)))
               .withColumn("day_of_week", iso_day_of_week("trade_date")))
    return (flagged.where((F.col("day_of_week") >= 6) | F.col("is_holiday"))
            .select("trade_date", "day_of_week", "is_holiday", "trades", "total_volume"))


def redelivered_copies(trades: DataFrame) -> DataFrame:
    """Per trade date: trades, distinct trade numbers and surplus copies of repeated numbers.

    Copies of one trade share its number and date, so the distinct count per
    date needs no global deduplication; ``copies`` is ``trades`` minus the
    distinct numbers (rows with a NULL number are counted as trades only).
    """
    per_day = trades.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_distinct("trade_id").alias("distinct_trade_ids"),
        F.count("trade_id").alias("_numbered"))
    return per_day.select("trade_date", "trades", "distinct_trade_ids",
                          (F.col("_numbered") - F.col("distinct_trade_ids")).alias("copies"))
