"""Cleaning the raw trade history: each trade once, under its listed symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow import schemas
from tradeflow.operators.joins import maybe_broadcast
from tradeflow.session import workspace
from tradeflow.sources import tables

TRADE_COLUMNS = schemas.TRADE_HISTORY.fieldNames()


def check_history(history: DataFrame, observations: DataFrame) -> DataFrame:
    """Each trade once, with ``symbol_repaired`` and ``reasons``, the faults that reject it.

    A symbol that no observation lists is replaced by its trimmed upper-case form
    if that one is listed. ``reasons`` is empty for a clean trade. Rejected trades
    keep their symbol as it came.
    """
    listed = maybe_broadcast(observations.select(F.col("symbol").alias("_listed")).where("_listed IS NOT NULL").distinct())
    trades = history.select(*TRADE_COLUMNS).dropDuplicates(["trade_id"])
    found = (trades.join(listed, F.col("symbol") == F.col("_listed"), "left").withColumnRenamed("_listed", "_exact")
             .join(listed, F.upper(F.trim("symbol")) == F.col("_listed"), "left"))
    finite = ~F.isnan("price") & (F.col("price") < float("inf"))
    faults = [("symbol_null", F.col("symbol").isNull()),
              ("symbol_unlisted", F.col("symbol").isNotNull() & F.coalesce("_exact", "_listed").isNull()),
              ("price_null", F.col("price").isNull()),
              ("price_not_positive", ~(finite & (F.col("price") > 0))),
              ("volume_null", F.col("volume").isNull()),
              ("volume_not_positive", F.col("volume") <= 0),
              ("date_null", F.col("trade_date").isNull())]
    reasons = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in faults]))
    return found.select("trade_id", F.coalesce("_exact", "_listed", "symbol").alias("symbol"), "price", "volume", "trade_date",
                        (F.col("_exact").isNull() & F.col("_listed").isNotNull()).alias("symbol_repaired"), reasons.alias("reasons"))


def clean_trade_history(history: DataFrame, observations: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean and the rejected trades under ``target``, replacing earlier output, and read both back.

    One pass writes both: they are the two partitions of one table.
    """
    checked = check_history(history, observations).withColumn("rejected", F.size("reasons") > 0)
    checked.write.mode("overwrite").partitionBy("rejected").parquet(target)
    written = history.sparkSession.read.schema(checked.schema).parquet(target)
    return (written.where("NOT rejected").drop("rejected", "reasons"),
            written.where("rejected").drop("rejected", "symbol_repaired"))


def run_clean_trade_history(spark: SparkSession, root: str) -> DataFrame:
    """The clean trade history, written beside the rejected trades and their reasons."""
    return clean_trade_history(tables.trade_history(spark, root), tables.company_observations(spark, root),
                               workspace(spark, "clean-history"))[0]


CLEAN_TRADE_HISTORY_SQL = """
WITH listed AS (SELECT DISTINCT symbol FROM company_observations WHERE symbol IS NOT NULL),
once AS (SELECT DISTINCT ON (trade_id) * FROM trade_history),
repaired AS (
  SELECT trade_id, CASE WHEN symbol IN (SELECT symbol FROM listed) THEN symbol ELSE upper(trim(symbol)) END AS symbol,
         price, volume, trade_date, symbol NOT IN (SELECT symbol FROM listed) AS symbol_repaired
  FROM once WHERE symbol IS NOT NULL)
SELECT * FROM repaired
WHERE symbol IN (SELECT symbol FROM listed) AND price > 0 AND isfinite(price) AND volume > 0 AND trade_date IS NOT NULL
"""
