"""Reconciling the two trade feeds: staged daily files against the message stream.

Both feeds carry the same trades for the days they overlap. Comparing trades
and volume per trade date and symbol shows days where one feed lost or
repeated trades. Each side is reduced to one row per (date, symbol) in its own
scan stage before the two small tables are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.daily import canonical_daily
from tradeflow.operators.messages import canonical_messages
from tradeflow.plans.messages import MESSAGES_CANONICAL_SQL
from tradeflow.plans.staging import DAILY_CANONICAL_SQL
from tradeflow.sources import tables


def _per_day(trades: DataFrame, prefix: str) -> DataFrame:
    # The symbol is split into (is NULL, text) so that the join below is a plain
    # equi-join on the grouping columns: the aggregation's partitioning is reused
    # and NULL symbols still meet each other.
    return (trades.where(F.col("trade_date").isNotNull())
            .groupBy("trade_date", F.col("symbol").isNull().alias("_null_symbol"),
                     F.coalesce("symbol", F.lit("")).alias("_symbol_text"))
            .agg(F.count(F.lit(1)).alias(f"{prefix}_trades"),
                 F.sum(F.col("volume").cast("bigint")).alias(f"{prefix}_volume")))


def staged_stream_reconciliation(daily: DataFrame, messages: DataFrame) -> DataFrame:
    """Per trade date and symbol: staged trades and volume, streamed trades and volume, and the gap.

    Staged rows count on the date of their own trade time (late rows included);
    messages on their exchange-local date. Rows whose time does not parse are
    left out of both sides. Symbols compare as exact text; NULL symbols form one
    group. ``volume_gap`` is staged minus streamed volume, a missing side counting 0.
    """
    keys = ["trade_date", "_null_symbol", "_symbol_text"]
    joined = _per_day(canonical_daily(daily), "staged").join(
        _per_day(canonical_messages(messages), "message"), keys, "full")
    gap = F.coalesce("staged_volume", F.lit(0)) - F.coalesce("message_volume", F.lit(0))
    return joined.select("trade_date",
                         F.when(~F.col("_null_symbol"), F.col("_symbol_text")).alias("symbol"),
                         F.coalesce("staged_trades", F.lit(0)).alias("staged_trades"),
                         "staged_volume",
                         F.coalesce("message_trades", F.lit(0)).alias("message_trades"),
                         "message_volume", gap.alias("volume_gap"))


def run_staged_stream_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Staged against streamed trades and volume per trade date and symbol."""
    return staged_stream_reconciliation(tables.daily_trades(spark, root), tables.trade_messages(spark, root))


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

STAGED_STREAM_RECONCILIATION_SQL = f"""
WITH s AS (
  SELECT trade_date, symbol, CAST(count(*) AS BIGINT) AS staged_trades, CAST(sum(volume) AS BIGINT) AS staged_volume
  FROM ({DAILY_CANONICAL_SQL}) WHERE trade_date IS NOT NULL GROUP BY ALL),
m AS (
  SELECT trade_date, symbol, CAST(count(*) AS BIGINT) AS message_trades, CAST(sum(volume) AS BIGINT) AS message_volume
  FROM ({MESSAGES_CANONICAL_SQL}) WHERE trade_date IS NOT NULL GROUP BY ALL)
SELECT coalesce(s.trade_date, m.trade_date) AS trade_date,
       CASE WHEN s.trade_date IS NOT NULL THEN s.symbol ELSE m.symbol END AS symbol,
       coalesce(s.staged_trades, 0) AS staged_trades, s.staged_volume,
       coalesce(m.message_trades, 0) AS message_trades, m.message_volume,
       coalesce(s.staged_volume, 0) - coalesce(m.message_volume, 0) AS volume_gap
FROM s FULL OUTER JOIN m ON s.trade_date = m.trade_date AND s.symbol IS NOT DISTINCT FROM m.symbol
"""
