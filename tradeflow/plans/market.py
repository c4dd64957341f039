"""Market reports over time: closing prices, sector indices, related companies and implausible prices.

Each report first reduces trades to one row per company and day, so that what follows is
bounded by the number of companies and the calendar, whatever the number of trades.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.timeparse import parse_daily_time
from tradeflow.operators.daily import split_valid
from tradeflow.operators.joins import maybe_broadcast
from tradeflow.plans.cleaning import CLEAN_TRADE_HISTORY_SQL, clean_trade_history
from tradeflow.plans.staging import DAILY_TS_SQL
from tradeflow.plans.warehouse import COMPANY_DIMENSION_CTES, company_dimension
from tradeflow.session import workspace
from tradeflow.sinks.files import write_parquet
from tradeflow.sources import tables

#: Companies whose days one task compares with those of as many others.
BLOCK = 256


def listed_days(dim_company: DataFrame, days: DataFrame) -> DataFrame:
    """``symbol``, ``sector`` and ``trade_date``: every company on each of ``days`` (trade_date) on which it has a version."""
    last = F.lit(days.agg(F.max("trade_date")).first()[0]).cast("date")
    until = F.least(F.coalesce(F.date_sub("end_date", 1), last), last)
    return (dim_company.where(F.col("start_date") <= until).select("symbol", "sector", F.explode(F.sequence("start_date", until)).alias("trade_date"))
            .join(F.broadcast(days), "trade_date", "left_semi"))


def closing_prices(daily: DataFrame, dim_company: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every listed company on every trading day of the staged range, with its last price so far and the day's volume.

    A trade counts at its own time. Trades at one time share their mean price.
    """
    valid = split_valid(daily)[0].withColumn("ts", parse_daily_time("trade_time"))
    at_once = valid.groupBy("symbol", "ts").agg(F.avg("price").alias("price"), F.sum(F.col("volume").cast("long")).alias("volume"))
    traded = (at_once.groupBy("symbol", F.to_date("ts").alias("trade_date"))
              .agg(F.max(F.struct("ts", "price")).alias("last"), F.sum("volume").alias("volume")))
    span = daily.agg(F.min("stage_date").alias("a"), F.max("stage_date").alias("b")).where("a IS NOT NULL")
    days = (span.select(F.explode(F.sequence("a", "b")).alias("trade_date")).where(F.weekday("trade_date") < 5)
            .join(holidays.select(F.col("holiday_date").alias("trade_date")), "trade_date", "left_anti"))
    listed = listed_days(dim_company, days).select("symbol", "trade_date", F.lit(True).alias("listed"))
    so_far = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return (listed.join(traded, ["symbol", "trade_date"], "full").withColumn("last", F.last("last", ignorenulls=True).over(so_far)).where("listed")
            .select("symbol", "trade_date", F.col("last.price").alias("close_price"), F.col("last.ts").alias("last_trade_time"),
                    F.coalesce("volume", F.lit(0)).alias("volume")))


def monthly_medians(trades: DataFrame) -> DataFrame:
    """The exact median price of each symbol and month. Equal prices are counted first, so no group is held in memory."""
    group = ["symbol", "month"]
    counted = trades.groupBy("symbol", F.trunc("trade_date", "month").alias("month"), "price").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy("price"))
    total = F.sum("n").over(Window.partitionBy(*group))
    ranked = counted.select(*group, "price", "n", upto.alias("upto"), total.alias("total"))
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    holds = lambda rank: F.max(F.when((F.col("upto") >= rank) & (F.col("upto") - F.col("n") < rank), F.col("price")))
    return ranked.groupBy(*group).agg(((holds(low) + holds(high)) / 2).alias("median_price"))


def implausible_prices(trades: DataFrame, limit: float = 0.4) -> DataFrame:
    """Trades priced more than ``limit`` above or below the median of their symbol and month."""
    medians = maybe_broadcast(monthly_medians(trades))
    ratio = F.col("price") / F.col("median_price")
    return (trades.withColumn("month", F.trunc("trade_date", "month")).join(medians, ["symbol", "month"])
            .select("trade_id", "symbol", "trade_date", "price", "median_price", ratio.alias("price_ratio"))
            .where((F.col("price_ratio") > 1 + limit) | (F.col("price_ratio") < 1 - limit)))


def daily_changes(trades: DataFrame) -> DataFrame:
    """Per symbol and day with trades: the mean price divided by that of its previous such day (null on the first)."""
    before = F.lag("price").over(Window.partitionBy("symbol").orderBy("trade_date"))
    days = trades.groupBy("symbol", "trade_date").agg(F.avg("price").alias("price"))
    return days.select("symbol", "trade_date", (F.col("price") / before).alias("change"))


def sector_price_index(trades: DataFrame, dim_company: DataFrame) -> DataFrame:
    """A daily index per sector from 100, chained from the geometric mean of its companies' price changes.

    A company without trades on a day keeps its price. It counts from the day after its first trade.
    """
    changes = daily_changes(trades)
    days = changes.select("trade_date").distinct()
    first = changes.groupBy("symbol").agg(F.min("trade_date").alias("first"))
    members = listed_days(dim_company.where("sector IS NOT NULL"), days).join(first, "symbol").where("trade_date > first")
    factors = (members.join(changes, ["symbol", "trade_date"], "left").groupBy("sector", "trade_date")
               .agg(F.count("*").alias("companies"), F.avg(F.coalesce(F.ln("change"), F.lit(0.0))).alias("step")))
    so_far = Window.partitionBy("sector").orderBy("trade_date")
    return factors.select("sector", "trade_date", "companies", (100 * F.exp(F.sum("step").over(so_far))).alias("index_value"))


def related_companies(trades: DataFrame, peers: int = 10, least_days: int = 60) -> DataFrame:
    """For each symbol, the ``peers`` others whose daily changes correlate most, over at least ``least_days`` common days.

    Symbols are dealt into blocks, and every two blocks meet in one task: sums over common days are products of matrices.
    A task passes on only the best peers of each symbol.
    """
    series = (daily_changes(trades).where("change IS NOT NULL").groupBy("symbol")
              .agg(F.collect_list(F.datediff("trade_date", F.lit("1970-01-01"))).alias("days"), F.collect_list("change").alias("changes")))
    blocks = -(-trades.select("symbol").distinct().count() // BLOCK) or 1
    cells = (series.withColumn("block", F.pmod(F.hash("symbol"), F.lit(blocks))).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .select("symbol", "days", "changes", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol", key=lambda s: s.str.encode("utf-8"), ignore_index=True)
        start = min(d.min() for d in rows.days)
        value = np.full((len(rows), max(d.max() for d in rows.days) - start + 1), np.nan)
        for i, (days, changes) in enumerate(zip(rows.days, rows.changes, strict=True)):
            value[i, days - start] = changes
        there = ~np.isnan(value)
        # Correlations do not depend on the mean, and sums of small numbers lose less.
        x, m = np.where(there, value - np.nanmean(value, axis=1, keepdims=True), 0), there.astype(float)
        n = m @ m.T
        with np.errstate(invalid="ignore", divide="ignore"):
            total, square = x @ m.T / n, (x**2) @ m.T / n
            spread = np.maximum(square - total**2, 0)
            r = ((x @ x.T) / n - total * total.T) / np.sqrt(spread * spread.T)
        r = np.clip(np.triu(r, 1) + np.triu(r, 1).T, -1, 1)  # the same from either side
        counts = (n >= least_days) & ~np.eye(len(rows), dtype=bool)
        if rows.a[0] != rows.b[0]:
            counts &= rows.block.to_numpy()[:, None] != rows.block.to_numpy()
        for i, j in zip(*np.nonzero(counts & (spread < 1e-12)), strict=True):  # may be all equal, but for rounding
            common = value[i, there[i] & there[j]]
            if (common == common[0]).all():
                counts[i, j] = counts[j, i] = False
        found = []
        for i in range(len(rows)):
            others = np.flatnonzero(counts[i])
            best = others[np.argsort(-r[i, others], kind="stable")[:peers]]
            found += [(rows.symbol[i], rows.symbol[j], int(n[i, j]), float(r[i, j])) for j in best]
        return pd.DataFrame(found, columns=["symbol", "peer", "common_days", "correlation"])

    best = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer")
    return (cells.groupBy("a", "b").applyInPandas(compare, "symbol string, peer string, common_days long, correlation double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= peers).select("symbol", "rank", "peer", "common_days", "correlation"))


# ---- runners over a folder of tables -------------------------------------------------------

def clean_trades(spark: SparkSession, root: str) -> DataFrame:
    return clean_trade_history(tables.trade_history(spark, root), tables.company_observations(spark, root), workspace(spark, "clean-history"))[0]


def written(rows: DataFrame, label: str) -> DataFrame:
    """Write a report and read it back."""
    target = workspace(rows.sparkSession, label)
    write_parquet(rows, target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def run_closing_prices(spark: SparkSession, root: str) -> DataFrame:
    """The closing price list of every trading day of the staged range."""
    return written(closing_prices(tables.daily_trades(spark, root), company_dimension(spark, root), tables.market_holidays(spark, root)), "closing-prices")


def run_implausible_prices(spark: SparkSession, root: str) -> DataFrame:
    """History trades priced over 40 percent away from their company's median price of the month."""
    return written(implausible_prices(clean_trades(spark, root)), "implausible-prices")


def run_sector_price_index(spark: SparkSession, root: str) -> DataFrame:
    """The daily price index of every sector over the trade history."""
    return sector_price_index(clean_trades(spark, root), company_dimension(spark, root))


def run_related_companies(spark: SparkSession, root: str) -> DataFrame:
    """The ten companies that moved most like each company."""
    return related_companies(clean_trades(spark, root))


# ---- reference SQL (DuckDB) -----------------------------------------------------------------

CLOSING_PRICES_SQL = f"""
WITH {COMPANY_DIMENSION_CTES},
typed AS (SELECT *, {DAILY_TS_SQL} AS ts FROM daily_trades),
valid AS (SELECT * FROM typed WHERE length(symbol) <= 10 AND price > 0 AND volume > 0 AND ts IS NOT NULL),
closes AS (SELECT symbol, ts, avg(price) AS price FROM valid GROUP BY ALL),
volumes AS (SELECT symbol, CAST(ts AS DATE) AS trade_date, CAST(sum(volume) AS BIGINT) AS volume FROM valid GROUP BY ALL),
days AS (
  SELECT CAST(unnest(generate_series(min(stage_date), max(stage_date), INTERVAL 1 DAY)) AS DATE) AS trade_date FROM daily_trades),
listed AS (
  SELECT c.symbol, d.trade_date FROM days d JOIN dim_company c
    ON c.start_date <= d.trade_date AND (c.end_date IS NULL OR d.trade_date < c.end_date)
  WHERE isodow(d.trade_date) <= 5 AND d.trade_date NOT IN (SELECT holiday_date FROM market_holidays WHERE holiday_date IS NOT NULL))
SELECT l.symbol, l.trade_date, c.price AS close_price, c.ts AS last_trade_time, coalesce(v.volume, 0) AS volume
FROM (SELECT *, CAST(trade_date AS TIMESTAMP) + INTERVAL 86399999999 MICROSECOND AS day_end FROM listed) l
ASOF LEFT JOIN closes c ON l.symbol = c.symbol AND l.day_end >= c.ts
LEFT JOIN volumes v ON v.symbol = l.symbol AND v.trade_date = l.trade_date
"""

IMPLAUSIBLE_PRICES_SQL = f"""
WITH clean AS ({CLEAN_TRADE_HISTORY_SQL}),
usual AS (SELECT symbol, date_trunc('month', trade_date) AS month, median(price) AS median_price FROM clean GROUP BY ALL)
SELECT c.trade_id, c.symbol, c.trade_date, c.price, u.median_price, c.price / u.median_price AS price_ratio
FROM clean c JOIN usual u ON u.symbol = c.symbol AND u.month = date_trunc('month', c.trade_date)
WHERE c.price / u.median_price > 1.4 OR c.price / u.median_price < 0.6
"""

_DAILY_CHANGES_SQL = f"""
clean AS ({CLEAN_TRADE_HISTORY_SQL}),
means AS (SELECT symbol, trade_date, avg(price) AS price FROM clean GROUP BY ALL),
changes AS (SELECT *, price / lag(price) OVER (PARTITION BY symbol ORDER BY trade_date) AS change FROM means)
"""

SECTOR_PRICE_INDEX_SQL = f"""
WITH {COMPANY_DIMENSION_CTES}, {_DAILY_CHANGES_SQL},
days AS (SELECT DISTINCT trade_date FROM clean),
firsts AS (SELECT symbol, min(trade_date) AS first FROM clean GROUP BY ALL),
members AS (
  SELECT c.sector, d.trade_date, coalesce(ln(x.change), 0) AS step
  FROM dim_company c JOIN days d ON c.start_date <= d.trade_date AND (c.end_date IS NULL OR d.trade_date < c.end_date)
  JOIN firsts f ON f.symbol = c.symbol AND f.first < d.trade_date
  LEFT JOIN changes x ON x.symbol = c.symbol AND x.trade_date = d.trade_date
  WHERE c.sector IS NOT NULL),
factors AS (SELECT sector, trade_date, count(*) AS companies, avg(step) AS step FROM members GROUP BY ALL)
SELECT sector, trade_date, companies, 100 * exp(sum(step) OVER (PARTITION BY sector ORDER BY trade_date)) AS index_value FROM factors
"""

RELATED_COMPANIES_SQL = f"""
WITH {_DAILY_CHANGES_SQL},
compared AS (
  SELECT a.symbol, b.symbol AS peer, count(*) AS common_days, corr(a.change, b.change) AS correlation
  FROM changes a JOIN changes b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
  WHERE a.change IS NOT NULL AND b.change IS NOT NULL GROUP BY ALL
  HAVING count(*) >= 60 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change))
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer) AS INTEGER) AS rank, peer, common_days, correlation
FROM compared QUALIFY rank <= 10
"""
