"""Prices over time: sessions of the history, hourly bars of the stream, staged trades against the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.timeparse import EXCHANGE_OFFSET_SECONDS, parse_daily_time
from tradeflow.operators.daily import DAILY_COLUMNS
from tradeflow.operators.messages import complete_trades
from tradeflow.plans.messages import DECODED_MESSAGES_SQL, EVENT_TIME_SQL
from tradeflow.plans.staging import DAILY_TS_SQL
from tradeflow.sources import tables

#: Groups that rows without a usable time or symbol are spread over.
SPREAD = 64


def symbol_price_trend(history: DataFrame, sessions: int = 20) -> DataFrame:
    """Per symbol and trade date: mean price, its ratio to the session before, and the mean of the last ``sessions``.

    The trades are aggregated first, so the windows hold one row per symbol and day.
    """
    days = (history.where("symbol IS NOT NULL AND price IS NOT NULL AND trade_date IS NOT NULL")
            .groupBy("symbol", "trade_date").agg(F.avg("price").alias("avg_price")))
    by_day = Window.partitionBy("symbol").orderBy("trade_date")
    recent = by_day.rowsBetween(1 - sessions, 0)
    return days.select("symbol", "trade_date", "avg_price",
                       (F.col("avg_price") / F.nullif(F.lag("avg_price").over(by_day), F.lit(0.0))).alias("change_ratio"),
                       F.when(F.count("*").over(recent) == sessions, F.avg("avg_price").over(recent)).alias("moving_avg"))


def price_bars(messages: DataFrame, seconds: int = 3600) -> DataFrame:
    """Open, high, low, close, volume and trades per symbol and bar of exchange-local time, of a table or stream."""
    trades = complete_trades(messages)
    into_bar = F.pmod(F.unix_seconds("event_time") + EXCHANGE_OFFSET_SECONDS, F.lit(seconds))
    order = F.struct("trade_time", "broker_time", "partition", "offset")
    return (trades.groupBy("symbol", F.timestamp_add("SECOND", -into_bar, F.col("trade_time")).alias("bar_start"))
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"), F.sum(F.col("volume").cast("long")).alias("volume"),
                 F.count("*").alias("trades")))


def with_live_price(daily: DataFrame, messages: DataFrame) -> DataFrame:
    """Every staged trade with the last streamed price of its symbol at its own time (an as-of join).

    Trades and prices meet by symbol and hour, so a busy symbol is many groups. What
    earlier hours leave behind comes from one row per symbol and hour.
    """
    quote = F.struct("trade_time", "broker_time", "partition", "offset", "price")
    live = complete_trades(messages).select("symbol", F.col("trade_time").alias("ts"), quote.alias("quote"))
    trades = daily.select("symbol", parse_daily_time("trade_time").alias("ts"), F.struct(*DAILY_COLUMNS).alias("row"))
    usable = F.col("ts").isNotNull() & F.col("symbol").isNotNull()
    hour = F.when(usable, F.substring(F.col("ts").cast("string"), 1, 13)) \
        .otherwise(F.concat(F.lit("none"), F.pmod(F.xxhash64("row"), F.lit(SPREAD)).cast("string")))
    both = trades.unionByName(live, allowMissingColumns=True).withColumn("hour", hour)
    by_hour = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (both.groupBy("symbol", "hour").agg(F.max("quote").alias("quote"))
               .select("symbol", "hour", F.max("quote").over(by_hour).alias("earlier")).where("earlier IS NOT NULL"))
    # At one time, prices (without a row) come before trades.
    so_far = (Window.partitionBy("symbol", "hour").orderBy("ts", F.col("row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.when(F.col("ts").isNotNull(), F.coalesce("latest", "earlier"))
    return (both.withColumn("latest", F.max("quote").over(so_far)).where("row IS NOT NULL")
            .join(earlier, ["symbol", "hour"], "left").select("row.*", last.alias("_last"))
            .select(*DAILY_COLUMNS, F.col("_last.price").alias("live_price"), F.col("_last.trade_time").alias("live_time"),
                    (F.col("price") / F.nullif(F.col("_last.price"), F.lit(0.0))).alias("price_ratio")))


# ---- runners over a folder of tables -------------------------------------------------------

def run_symbol_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean price per symbol and session, its change, and its 20-session moving average."""
    return symbol_price_trend(tables.trade_history(spark, root))


def run_staged_trades_vs_live_price(spark: SparkSession, root: str) -> DataFrame:
    """Every staged trade beside the last streamed price of its symbol at that moment."""
    return with_live_price(tables.daily_trades(spark, root), tables.trade_messages(spark, root))


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

SYMBOL_PRICE_TREND_SQL = """
WITH days AS (
  SELECT symbol, trade_date, avg(price) AS avg_price FROM trade_history
  WHERE symbol IS NOT NULL AND price IS NOT NULL AND trade_date IS NOT NULL GROUP BY ALL)
SELECT symbol, trade_date, avg_price, avg_price / nullif(lag(avg_price) OVER w, 0) AS change_ratio,
       CASE WHEN row_number() OVER w >= 20
            THEN avg(avg_price) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING) END AS moving_avg
FROM days WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
"""

LIVE_PRICES_SQL = f"""
d AS ({DECODED_MESSAGES_SQL}),
live AS (
  SELECT symbol, price, volume, broker_time, partition, "offset",
         CAST(date_trunc('second', timezone('UTC', {EVENT_TIME_SQL}) + INTERVAL 330 MINUTE) AS TIMESTAMP) AS live_time
  FROM d WHERE is_object AND symbol IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL AND {EVENT_TIME_SQL} IS NOT NULL)
"""

STAGED_TRADES_VS_LIVE_PRICE_SQL = f"""
WITH {LIVE_PRICES_SQL},
quotes AS (
  SELECT symbol, live_time, last(price ORDER BY broker_time, partition, "offset") AS live_price FROM live GROUP BY ALL),
staged AS (SELECT *, {DAILY_TS_SQL} AS ts FROM daily_trades)
SELECT s.stage_date, s.symbol, s.price, s.volume, s.trade_time, q.live_price, q.live_time,
       s.price / nullif(q.live_price, 0) AS price_ratio
FROM staged s ASOF LEFT JOIN quotes q ON s.symbol = q.symbol AND s.ts >= q.live_time
"""
